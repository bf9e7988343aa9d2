"""Skew-safe ranks, running totals and medians that never gather a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, row_number

from flowledger.operators.joins import footprint, lookup
from flowledger.sources.scratch import checkpoint, measured_checkpoint

# Up to this limit, Spark keeps only each task's top N rows per group before the shuffle.
PARTIAL_TOP_LIMIT = 1000
MEDIAN_SKETCH_ACCURACY = 1000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int | None,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group (all if None), numbered from 1 in the int column `output_col`."""
    if limit is not None and limit <= PARTIAL_TOP_LIMIT:
        ranked_df = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(df, keys, order, output_col).withColumn(
            output_col, expr(f"int({output_col})")
        )
    return ranked_df if limit is None else ranked_df.filter(f"{output_col} <= {limit}")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row. `keys` may be empty.

    The rows are range-partitioned evenly, regardless of group skew. Each partition computes a local
    running total, and a group that began in earlier partitions has their total added as an offset.
    """
    keyed_df = df.selectExpr(
        "*", f"struct({', '.join(keys) or 'true as everything'}) as _group"
    )
    # Range bounds are sampled, so checkpoint to give both uses below the same partitioning.
    ranged_df = checkpoint(
        keyed_df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() as _range"
        )
    )
    offset_window = "partition by _group order by _range rows between unbounded preceding and 1 preceding"
    offsets = (
        ranged_df.groupBy("_group", "_range")
        .agg(expr(f"sum({weight}) as _weight"))
        .selectExpr(
            "_group", "_range", f"sum(_weight) over ({offset_window}) as _carried"
        )
        .filter("_carried is not null")
    )
    local_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can have begun earlier, so this broadcasts at most one row per shuffle partition.
    return (
        ranged_df.withColumn("_own", F.sum(expr(weight)).over(local_window))
        .join(broadcast(offsets), ["_group", "_range"], "left")
        .selectExpr(
            "* except (_group, _range, _own, _carried)",
            f"_own + coalesce(_carried, 0) as {output_col}",
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. `order` must have no ties within a group."""
    return with_running_total(df, keys, order, "1", output_col)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `value_count`, exact `median` and `maximum` of each group. The `keys` columns must not be null.

    Approximate percentiles bound each group's median. Clamping the values to those bounds preserves the
    median and leaves few distinct values, whose cumulative counts then locate it exactly.
    """
    margin = 2 / MEDIAN_SKETCH_ACCURACY
    bounds_expr = f"percentile_approx({value_col}, array({0.5 - margin}, {0.5 + margin}), {MEDIAN_SKETCH_ACCURACY})"
    group_stats, metrics = measured_checkpoint(
        df.groupBy(*keys).agg(
            count(value_col).alias("value_count"),
            F.max(value_col).alias("maximum"),
            expr(bounds_expr).alias("_bracket"),
        ),
        size=footprint(*keys),
    )
    histogram = (
        lookup(
            df.filter(f"{value_col} is not null"),
            group_stats,
            keys,
            metrics["size"],
            "inner",
        )
        .groupBy(
            *keys,
            "value_count",
            expr(f"least(greatest({value_col}, _bracket[0]), _bracket[1]) as _value"),
        )
        .agg(expr("count(*) as _times"))
    )

    def value_at(position: str) -> str:
        return f"min(if(_reached >= {position}, _value, null))"

    median_expr = f"{value_at('(value_count + 1) div 2')} / 2 + {value_at('value_count div 2 + 1')} / 2 as median"
    medians = (
        with_running_total(histogram, keys, ["_value"], "_times", "_reached")
        .groupBy(*keys)
        .agg(expr(median_expr))
    )
    return group_stats.join(medians, list(keys), "left").drop("_bracket")
