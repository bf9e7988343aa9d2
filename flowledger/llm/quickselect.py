"""Distributed quickselect: find the k-th smallest key in a DataFrame without a global sort.

Each iteration samples a few random pivot keys and, in one pass, computes exact counts of the rows before, at and
after each pivot. The target rank either falls on a pivot, which ends the search, or between two pivots, which narrows
the search to the rows between them. Only the pivots and their counts leave the executors; no input rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, xxhash64

from flowledger.errors import UsageError
from flowledger.llm.frames import checkpoint_scope

# Each iteration retains roughly 2 / NUM_PIVOTS of its rows.
NUM_PIVOTS = 63

SortKey = tuple[int, ...]


def select_kth_key(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    num_pivots: int = NUM_PIVOTS,
    seed: int = 0,
) -> SortKey:
    """Return the key of the `k`-th row (1-based) when `df` is ordered by `columns`.

    The columns must contain non-null integers. Any proportion of duplicate keys is fine, as ties are only counted.
    """
    remaining = df.select(*columns)
    with checkpoint_scope(df.sparkSession) as checkpoint:
        for iteration in count():
            randomized = remaining.orderBy(
                xxhash64(*columns, monotonically_increasing_id(), lit(seed + iteration))
            )
            pivots = sorted(set(map(tuple, randomized.limit(num_pivots).collect())))
            if k < 1 or not pivots:
                raise UsageError("the place lies outside the table")
            bucket_col = expr(_pivot_bucket_sql(columns, pivots))
            bucket_counts, bucket = (
                dict(remaining.groupBy(bucket_col).count().collect()),
                0,
            )
            while bucket < 2 * len(pivots) and k > bucket_counts.get(bucket, 0):
                k, bucket = k - bucket_counts.get(bucket, 0), bucket + 1
            if bucket % 2:
                return pivots[bucket // 2]
            remaining = checkpoint(remaining.filter(bucket_col == bucket))


def key_comparison_sql(columns: Sequence[str], op: str, key: SortKey) -> str:
    """Build a SQL predicate comparing a row's key to `key` with `<` or `<=`, in a form that allows Parquet pushdown."""
    (column, *remaining_columns), (value, *remaining_values) = columns, key
    if not remaining_columns:
        return f"{column} {op} {value}"
    return f"({column} < {value} or {column} = {value} and {key_comparison_sql(remaining_columns, op, remaining_values)})"


def _pivot_bucket_sql(
    columns: Sequence[str], pivots: Sequence[SortKey], offset: int = 0
) -> str:
    """Build a SQL binary search that returns 2i + 1 for a key equal to pivot i, and 2i between pivots i - 1 and i."""
    if not pivots:
        return str(2 * offset)
    middle = len(pivots) // 2
    return f"""case when {key_comparison_sql(columns, "<", pivots[middle])} then {_pivot_bucket_sql(columns, pivots[:middle], offset)}
                    when {key_comparison_sql(columns, "<=", pivots[middle])} then {2 * (offset + middle) + 1}
                    else {_pivot_bucket_sql(columns, pivots[middle + 1 :], offset + middle + 1)} end"""
