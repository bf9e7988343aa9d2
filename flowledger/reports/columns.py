"""Generic table profiling: column statistics, value counts, key uniqueness and referential integrity.

The profilers take named DataFrames and scan each one once.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, expr, inline, isnull, lit, struct

from flowledger.operators.joins import union_by_name
from flowledger.operators.ranking import top_n_per_group
from flowledger.sources.scratch import create_small_dataframe
from flowledger.sources.stored import quoted

SAMPLE_VALUES = 3
SAMPLE_WIDTH = 70
# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error at low cardinality.
SKETCH_PRECISION = 14

Tables = Mapping[str, DataFrame]


def find_column_order_differences(
    first_df: DataFrame, second_df: DataFrame
) -> DataFrame:
    """Return the positions at which a positional union would misalign columns, with both column names."""
    name_pairs = enumerate(zip_longest(first_df.columns, second_df.columns))
    differences = [
        (position, left, right)
        for position, (left, right) in name_pairs
        if left != right
    ]
    return create_small_dataframe(
        first_df.sparkSession,
        differences,
        "position int, first_name string, second_name string",
    )


def _build_column_catalogue(tables: Tables) -> DataFrame:
    """List the columns of all tables with their data types, numbered sequentially."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    entries = (
        (column_no, table, name, dtype.removesuffix("_ntz"))
        for column_no, (table, name, dtype) in enumerate(columns)
    )
    spark = next(iter(tables.values())).sparkSession
    return create_small_dataframe(
        spark,
        entries,
        "column_no int, table_name string, column_name string, data_type string",
    )


def _count_column_values(tables: Tables) -> DataFrame:
    """Count rows per `column_no` and `column_value`, with values cast to string. Null counts as a value."""
    unpivoted_dfs, column_offset = [], 0
    for df in tables.values():
        # Adding zero normalises -0.0 to 0.0, so these equal values cast to the same string.
        cast_exprs = (
            f"string({quoted(name)}{' + 0' if dtype == 'double' else ''})"
            for name, dtype in df.dtypes
        )
        exploded_df = df.selectExpr(
            f"posexplode(array({', '.join(cast_exprs)})) as (position, column_value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"position + {column_offset} as column_no", "column_value"
            )
        )
        column_offset += len(df.columns)
    return (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", "column_value")
        .agg(expr("count(*) as row_count"))
    )


def value_counts(tables: Tables) -> DataFrame:
    """Count the rows for each non-null value of every column."""
    frequencies = _count_column_values(tables).filter("column_value is not null")
    return frequencies.join(_build_column_catalogue(tables), "column_no").select(
        "table_name", "column_name", "column_value", "row_count"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return every column's type, non-null count, null percentage, exact distinct count and sample values."""
    frequencies = _count_column_values(tables)
    counts = frequencies.groupBy("column_no").agg(
        expr("sum(row_count) as row_count"),
        expr("sum(if(column_value is null, 0, row_count)) as non_null"),
        expr("count(column_value) as distinct_count"),
    )
    frequency_order = [isnull("column_value"), desc("row_count"), "column_value"]
    samples = (
        top_n_per_group(
            frequencies, ["column_no"], frequency_order, SAMPLE_VALUES, "place"
        )
        .groupBy("column_no")
        .agg(
            expr("array_join(array_sort(collect_list(column_value)), ', ') as samples")
        )
    )
    profile_df = (
        _build_column_catalogue(tables)
        .join(counts, "column_no", "left")
        .join(samples, "column_no", "left")
    )
    return profile_df.fillna(
        {"row_count": 0, "non_null": 0, "distinct_count": 0, "samples": ""}
    ).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "non_null",
        "100 * (row_count - non_null) / greatest(row_count, 1) as null_pct",
        "distinct_count",
        f"if(length(samples) > {SAMPLE_WIDTH}, left(samples, {SAMPLE_WIDTH}) || '…', samples) as sample_values",
    )


def profile_columns_approx(tables: Tables) -> DataFrame:
    """Return every column's exact non-null count and approximate distinct count. Only sketches are shuffled."""

    def build_column_stats(name: str) -> Column:
        # Hashing first lets the sketch accept any type, and count the empty string as a value.
        hash_expr = f"if({quoted(name)} is null, null, xxhash64({quoted(name)}))"
        return struct(
            lit(name).alias("column_name"),
            expr("count(*) as row_count"),
            expr(f"count({quoted(name)}) as non_null"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_PRECISION})) as approx_distinct"
            ),
        )

    return union_by_name(
        df.agg(array(*map(build_column_stats, df.columns)).alias("columns")).select(
            lit(table).alias("table_name"), inline("columns")
        )
        for table, df in tables.items()
    )


def check_key_uniqueness(key_dfs: Tables) -> DataFrame:
    """Check whether each source's key, given as a single-column DataFrame, is non-null and unique."""
    return union_by_name(
        key_df.toDF("key")
        .groupBy("key")
        .agg(expr("count(*) as key_rows"))
        .agg(
            lit(source).alias("source"),
            expr("coalesce(sum(key_rows), 0) as row_count"),
            expr("coalesce(sum(if(key is null, key_rows, 0)), 0) as null_keys"),
            expr("count(key) as distinct_keys"),
            expr("coalesce(sum(key_rows - 1), 0) as duplicate_rows"),
        )
        for source, key_df in key_dfs.items()
    ).selectExpr("*", "row_count = distinct_keys as is_clean_key")


def count_keys_by_side(**sides: DataFrame) -> DataFrame:
    """Count the rows on each side for every `key` found in any of the single-column DataFrames.

    Uses one aggregation instead of a join: partial aggregation reduces a hot key to one row per task.
    """
    tagged_df = union_by_name(
        df.toDF("key").selectExpr("key", f"{side} as side")
        for side, df in enumerate(sides.values())
    )
    return tagged_df.groupBy("key").agg(
        *(expr(f"count_if(side = {side}) as {name}") for side, name in enumerate(sides))
    )


def check_referential_integrity(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count null, matched and orphan rows and ids for each relationship, given as (foreign keys, referenced keys)."""
    is_matched = "key is not null and targets > 0"
    is_orphan = "key is not null and targets = 0"
    conditions = {
        "null_rows": "key is null",
        "matched_rows": is_matched,
        "orphan_rows": is_orphan,
    }
    return union_by_name(
        count_keys_by_side(referrers=foreign_keys, targets=referenced_keys)
        .filter("referrers > 0")
        .agg(
            lit(link_name).alias("link_name"),
            *(
                expr(f"coalesce(sum(if({condition}, referrers, 0)), 0) as {name}")
                for name, condition in conditions.items()
            ),
            expr(f"count_if({is_matched}) as matched_ids"),
            expr(f"count_if({is_orphan}) as orphan_ids"),
        )
        for link_name, (foreign_keys, referenced_keys) in relationships.items()
    )
