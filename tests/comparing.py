"""Order-insensitive DataFrame assertions with floating-point tolerance."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flowledger.queries import sql
from flowledger.sources.tables import SCHEMAS, table_path


def run_sql(source_dir: str, statement: str) -> list[dict]:
    return _query_duckdb(source_dir, statement).to_pylist()


def _query_duckdb(source_dir: str, statement: str):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(table_path(source_dir, name))).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _normalise_value(column: str, value):
    """Canonicalise JSON formatting and drop time zones, since all timestamps are UTC."""
    if column.endswith("_json") and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def assert_matches_sql(result_df: DataFrame, source_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named SQL query run in DuckDB."""
    actual = result_df.toArrow()
    expected = _query_duckdb(source_dir, sql.statement(query_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            [
                [_normalise_value(*item) for item in row.items()]
                for row in table.to_pylist()
            ]
            for table in (actual, expected)
        )
    )
