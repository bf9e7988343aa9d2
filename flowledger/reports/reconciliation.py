"""Monthly reconciliation of a warehouse, with or without feed data, to detect lost or duplicated facts and amounts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from flowledger.errors import ReconciliationError
from flowledger.functions.instants import month_label
from flowledger.functions.money import sum_columns_match
from flowledger.operators.facts import FEED
from flowledger.operators.flows import sum_measures
from flowledger.operators.joins import union_by_name
from flowledger.plans import gold
from flowledger.plans.silver import get_priced_streams
from flowledger.sources.scratch import checkpoint
from flowledger.sources.warehouse import Warehouse

COUNT_COLUMNS = [
    f"{name}_count"
    for name in (
        "sheet",
        "feed",
        "dropped",
        "quarantined",
        "promoted",
        "unmatched",
        "published",
    )
]
AMOUNT_COLUMNS = ["gbp_promoted", "gbp_unmatched", "gbp_published"]
# Control totals, computed only to reconcile the flow table with the edge table.
_CONTROL_COUNT_COLUMNS = ["published_rows", "flow_rows", "flow_count"]
_CONTROL_AMOUNT_COLUMNS = ["gbp_flow"]


def _aggregate_table_metrics(
    rows: DataFrame, date_col: str, **figures: str
) -> DataFrame:
    """Sum the given metrics by stream and `date_col`, then label each row with its month slice.

    Aggregating first means that only the totals are labelled and later widened to the full set of metrics.
    """
    totals = rows.groupBy("stream", date_col).agg(
        *(expr(f"sum({sql})").alias(name) for name, sql in figures.items())
    )
    month = col(date_col) if date_col == "month_slice" else month_label(date_col)
    month_slice = when(col("stream") == "fee", "all").otherwise(
        coalesce(month, lit("undated"))
    )
    return totals.select("stream", month_slice.alias("month_slice"), *figures)


def _iter_table_metrics(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield each table's metrics by stream and month. Every metric is computed independently from its own table."""
    read = warehouse.read
    date_col = "fact_date"
    month_col = "month"
    for stream in get_priced_streams(warehouse):
        live, quarantined, promoted = (
            stream.conform(read(table))
            for table in (
                stream.live_table,
                stream.quarantine_table,
                stream.promoted_table,
            )
        )
        yield _aggregate_table_metrics(
            live, date_col, **{"feed_count" if stream is FEED else "sheet_count": "1L"}
        )
        yield _aggregate_table_metrics(quarantined, date_col, quarantined_count="1L")
        yield _aggregate_table_metrics(
            promoted, date_col, promoted_count="1L", gbp_promoted="gbp_amount"
        )
        if stream is not FEED:
            yield _aggregate_table_metrics(
                stream.tag(read(stream.dropped_table)),
                "month_slice",
                dropped_count="dropped_copies",
            )
    yield _aggregate_table_metrics(
        gold.read_unmatched(warehouse),
        month_col,
        unmatched_count="1L",
        gbp_unmatched="gbp_amount",
    )
    unpivot_expr = """
        stack(2, if(direction = 'inflow', 'deposit', 'withdrawal'), row_count, txn_count, gbp_volume,
                 'fee', 0L, 0L, gbp_fee_revenue) as (stream, stored, transactions, gbp)"""
    for name, table in (("flow", gold.FLOW_TABLE), ("published", gold.EDGE_TABLE)):
        metric_exprs = {
            f"{name}_rows": "stored",
            f"{name}_count": "transactions",
            f"gbp_{name}": "gbp",
        }
        totals = sum_measures(
            read(table), ["direction", "month"], expr("count(*) as row_count")
        )
        yield _aggregate_table_metrics(
            totals.selectExpr("month", unpivot_expr), month_col, **metric_exprs
        )


def reconcile_by_month(warehouse: Warehouse) -> DataFrame:
    """Reconcile counts and amounts from the live facts through to the edges, without modifying any table.

    Returns one row per stream and month that has facts; fees use the single slice 'all'.

    Raises ReconciliationError, listing the failing slices, unless every fact is dropped, quarantined
    or promoted, every promoted fact is published or unmatched, and the edge totals match the flow totals.
    """
    table_metrics = union_by_name(_iter_table_metrics(warehouse.snapshot()))
    zero_literals = dict.fromkeys(
        COUNT_COLUMNS + _CONTROL_COUNT_COLUMNS, "0L"
    ) | dict.fromkeys(AMOUNT_COLUMNS + _CONTROL_AMOUNT_COLUMNS, "0.0D")
    sum_exprs = (
        expr(
            f"coalesce(sum({name if name in table_metrics.columns else zero}), {zero})"
        ).alias(name)
        for name, zero in zero_literals.items()
    )
    counts_match = expr(
        """
        sheet_count + feed_count = dropped_count + quarantined_count + promoted_count
        and (stream = 'fee' or published_count + unmatched_count = promoted_count)
        and published_rows = flow_rows and published_count = flow_count and published_rows <= promoted_count"""
    )
    amounts_match = sum_columns_match(
        "gbp_published + gbp_unmatched", "gbp_promoted"
    ) & sum_columns_match("gbp_published", "gbp_flow")
    totals = table_metrics.groupBy("stream", "month_slice").agg(*sum_exprs)
    totals = checkpoint(totals.withColumn("conserved", counts_match & amounts_match))
    if (
        failed_slices := totals.filter("not conserved")
        .selectExpr("concat(stream, ' ', month_slice) as name")
        .collect()
    ):
        raise ReconciliationError(
            f"not conserved: {', '.join(sorted(row.name for row in failed_slices))}"
        )
    return (
        totals.filter("sheet_count + feed_count > 0")
        .withColumn(
            "published_count", expr("if(stream = 'fee', null, published_count)")
        )
        .select("stream", "month_slice", *COUNT_COLUMNS, *AMOUNT_COLUMNS, "conserved")
    )
