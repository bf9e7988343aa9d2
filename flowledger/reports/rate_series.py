"""Data quality reports on each currency's rate time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowledger.functions.instants import to_utc_date
from flowledger.operators.asof import START_DAY, AsOfIndex, with_next_point
from flowledger.operators.rates import EXPORT_ORDER, NO_RATE_POINT
from flowledger.sources.scratch import checkpoint

MAX_EPOCH_MS = 2**63 - 1


def _with_next_rate_point(points: DataFrame) -> DataFrame:
    return with_next_point(
        points,
        "currency",
        ["valid_from_ms", *EXPORT_ORDER],
        carry=["rate_id"],
        block=START_DAY,
    )


def summarise_rate_series(points: DataFrame) -> DataFrame:
    """Summarise each currency's point count, date and rate ranges, gaps, overlaps, and whether it arrived sorted."""
    series_stats = (
        _with_next_rate_point(points)
        .groupBy("currency")
        .agg(
            expr("count(*) as points"),
            to_utc_date("min(valid_from_ms)").alias("first_date"),
            to_utc_date("max(valid_till_ms)").alias("last_date"),
            expr("min(rate) as rate_min"),
            expr("max(rate) as rate_max"),
            expr("count_if(next.valid_from_ms > valid_till_ms) as gaps"),
            expr("count_if(next.valid_from_ms < valid_till_ms) as `overlaps`"),
        )
    )
    points_in_export_order = with_next_point(
        points, "currency", EXPORT_ORDER, carry=["valid_from_ms"], block="doc_id"
    )
    is_sorted = expr("count_if(next.valid_from_ms < valid_from_ms) = 0 as pre_sorted")
    return series_stats.join(
        points_in_export_order.groupBy("currency").agg(is_sorted), "currency"
    )


def summarise_facts_in_rate_gaps(
    points: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return the count and total amount of quarantined facts for each rate gap that contains any.

    A gap runs from the end of the last point starting before it (`from_ms`) to the start of the next
    point (`till_ms`). Both are null before a currency's first point; `till_ms` is null after its last.
    """
    # Make each point open-ended so that the as-of join matches it until the next point starts.
    gaps = _with_next_rate_point(points).selectExpr(
        "* except (valid_till_ms)",
        "greatest(valid_from_ms, valid_till_ms) as from_ms",
        "next.valid_from_ms as till_ms",
        f"{MAX_EPOCH_MS}L as valid_till_ms",
    )
    gap_index = AsOfIndex.index(
        checkpoint(gaps), "currency", ["from_ms", "till_ms"], EXPORT_ORDER
    )
    facts_without_rate = quarantined.filter(col("quarantine_reason") == NO_RATE_POINT)
    return (
        gap_index.join(facts_without_rate, "currency", "fx_instant_ms")
        .groupBy("currency", "from_ms", "till_ms")
        .agg(expr("count(*) as fact_count"), expr("sum(amount_ccy) as amount_ccy"))
    )


def find_gaps_and_overlaps(points: DataFrame) -> DataFrame:
    """Return the rate points that do not end exactly where the next point for the same currency starts."""
    return (
        _with_next_rate_point(points)
        .filter("next.valid_from_ms != valid_till_ms")
        .selectExpr(
            "currency",
            *EXPORT_ORDER,
            "rate_id",
            "next.rate_id as next_rate_id",
            "if(next.valid_from_ms > valid_till_ms, 'gap', 'overlap') as issue",
            "least(valid_till_ms, next.valid_from_ms) as from_ms",
            "greatest(valid_till_ms, next.valid_from_ms) as till_ms",
        )
    )
