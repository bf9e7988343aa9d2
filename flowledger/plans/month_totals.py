"""Monthly totals of feed facts. Late-arriving facts can still revise a month for a few days after it closes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowledger.operators.facts import FEED
from flowledger.operators.joins import union_by_name
from flowledger.sources.warehouse import Warehouse

TOTALS_TABLE = "data_mart.month_total"
TOO_LATE_TABLE = "data_mart.too_late_fact"
LATE_WINDOW_METADATA_KEY = "feed:late_window"
LATE_WINDOW_DAYS = 7

# Measure column -> SQL expression for one fact's contribution to it.
_MEASURE_EXPRS = {
    "on_time_count": "bigint(arrival = 'on_time')",
    "revision_count": "bigint(arrival = 'revision')",
    "correction_count": "bigint(arrival = 'revision' and corrects_id is not null)",
    "too_late_count": "bigint(arrival = 'too_late')",
    "gbp_at_close": "if(arrival = 'on_time', gbp_amount, 0)",
    "gbp_final": "if(arrival != 'too_late', gbp_amount, 0)",
    "gbp_too_late": "if(arrival = 'too_late', gbp_amount, 0)",
}


def enable_month_totals(warehouse: Warehouse, late_window_days: int) -> None:
    """Store the late window, so that every subsequent job that changes feed facts also updates the totals."""
    warehouse.enter({LATE_WINDOW_METADATA_KEY: {"days": late_window_days}})


def _with_arrival_status(
    warehouse: Warehouse, facts: DataFrame, date_column: str
) -> DataFrame:
    """Add an `arrival` column that classifies lateness by each message's own arrival time.

    A watermark would silently drop late facts, and would make the totals depend on batch boundaries.
    """
    days_after_month_end = f"datediff(date(received_at), last_day(date({date_column})))"
    late_window = warehouse.entry(LATE_WINDOW_METADATA_KEY)
    return facts.selectExpr(
        "*",
        f"""case when {days_after_month_end} <= 0 then 'on_time'
                 when {days_after_month_end} <= {late_window["days"]} then 'revision'
                 when {days_after_month_end} > {late_window["days"]} then 'too_late' end as arrival""",
    )


def too_late(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Return the messages that arrived after their month's late window closed."""
    return (
        _with_arrival_status(warehouse, messages, FEED.layout.date)
        .filter("arrival = 'too_late'")
        .drop("arrival")
    )


def update_month_totals(warehouse: Warehouse, promoted: Sequence[DataFrame]) -> None:
    """Apply signed, conformed facts to the totals, if enabled. Sheet facts have no arrival time and are ignored."""
    feed_dfs = [facts for facts in promoted if "received_at" in facts.columns]
    if not feed_dfs or not warehouse.has(LATE_WINDOW_METADATA_KEY):
        return
    delta_exprs = (
        f"sign * {expr} as {column}" for column, expr in _MEASURE_EXPRS.items()
    )
    classified_df = _with_arrival_status(
        warehouse, union_by_name(feed_dfs), "fact_date"
    )
    partial_totals = [
        classified_df.selectExpr(
            "fact_kind", "trunc(fact_date, 'month') as month", *delta_exprs
        )
    ]
    if warehouse.has(TOTALS_TABLE):
        partial_totals.append(warehouse.read(TOTALS_TABLE))
    totals = (
        union_by_name(partial_totals)
        .groupBy("fact_kind", "month")
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_EXPRS))
    )
    warehouse.write(
        TOTALS_TABLE,
        totals.filter("on_time_count + revision_count + too_late_count > 0"),
    )
