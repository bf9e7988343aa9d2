"""Batch jobs: the steps that write each warehouse layer, and the build that orchestrates them."""
