"""Jobs that incrementally update a warehouse from the payment and rate feeds."""
