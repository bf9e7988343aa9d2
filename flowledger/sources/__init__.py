"""Readers for the source data, and the Parquet warehouse that jobs write to."""
