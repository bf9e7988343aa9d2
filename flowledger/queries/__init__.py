"""Predefined queries. Each takes (spark, source_dir), reads the source tables there and returns a DataFrame.

Queries that write tables accept a `warehouse_dir`, defaulting to a new warehouse in the
shared scratch directory, and return data read back from that warehouse. Their `settings`
specify the period and whether the tables are written in strict mode.

Read-only queries take a `period`. To run several of them on the same source data, build a
warehouse once and pass its tables to the functions in `flowledger.reports`.
"""
