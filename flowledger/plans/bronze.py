"""The raw and live layers: ingest source sheets into monthly partitions, then consolidate them. Values are unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from flowledger.errors import ContractError
from flowledger.functions.instants import month_label
from flowledger.operators.facts import FactStream
from flowledger.plans.accounting import StageReport, reconcile
from flowledger.session import run_concurrently
from flowledger.settings import Period, Settings
from flowledger.sources.scratch import get_parquet_write_options
from flowledger.sources.stored import StorageLayout
from flowledger.sources.tables import conform_to_schema, require_columns
from flowledger.sources.warehouse import Warehouse, transactional

COUNTERPARTY_TABLE = "live.counterparty"
BY_MONTH_SLICE = StorageLayout(["month_slice"])


def _split_by_period(
    rows: DataFrame, stream: FactStream, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Split rows into in-period and out-of-period by date. The source month label is often wrong, so it is ignored."""
    require_columns(rows, stream.layout.columns, stream.source)
    date_col = stream.layout.date
    in_period = rows.filter(period.contains(date_col)).withColumn(
        "month_slice", month_label(date_col)
    )
    out_of_period = rows.filter(~period.contains(date_col) | rows[date_col].isNull())
    return in_period, out_of_period.selectExpr(
        "*",
        f"if({date_col} is null, 'missing_date', 'out_of_period') as set_aside_reason",
    )


@transactional
def ingest_monthly_partitions(
    warehouse: Warehouse, stream: FactStream, source: DataFrame, settings: Settings
) -> StageReport:
    """Write a transaction stream partitioned by month, and quarantine out-of-period rows in a separate table."""
    in_period, out_of_period = _split_by_period(source, stream, settings.period)
    settings.stop_if_strict(out_of_period, f"{stream.source} lie outside the period")
    rows_in, write_metrics, quarantine_metrics = run_concurrently(
        warehouse.spark,
        source.count,
        lambda: warehouse.write(stream.raw_table, in_period, BY_MONTH_SLICE),
        lambda: warehouse.write(stream.out_of_period_table, out_of_period),
    )
    return StageReport(
        f"bronze.{stream.raw_table}",
        rows_in,
        write_metrics["rows"],
        quarantine_metrics["rows"],
    ).verified()


@transactional
def overwrite_month_partition(
    warehouse: Warehouse,
    stream: FactStream,
    month: date,
    delivery: DataFrame,
    settings: Settings,
) -> StageReport:
    """Overwrite one month's raw partition with a corrected delivery. Other partitions are left untouched."""
    table = stream.raw_table
    partition = f"{month:%Y-%m}"
    in_period, out_of_period = _split_by_period(
        delivery, stream, Period.of_months(month, month)
    )
    settings.stop_if_strict(
        out_of_period, f"restated {stream.source} lie outside {partition}"
    )
    schema_df = warehouse.read(table, slices=())
    aligned_df = schema_df.unionByName(in_period, allowMissingColumns=True)
    if changed_dtypes := set(schema_df.dtypes) - set(aligned_df.dtypes):
        raise ContractError(
            f"restated {stream.source} change the type of {sorted(changed_dtypes)}"
        )
    rows_in, write_metrics, quarantine_metrics = run_concurrently(
        warehouse.spark,
        delivery.count,
        lambda: warehouse.write(table, aligned_df, BY_MONTH_SLICE, [partition]),
        lambda: warehouse.write(
            f"{table}_restated_{month:%Y_%m}_out_of_month", out_of_period
        ),
    )
    return StageReport(
        f"bronze.{table}.{partition}",
        rows_in,
        write_metrics["rows"],
        quarantine_metrics["rows"],
    ).verified()


@transactional
def write_live(warehouse: Warehouse, table: str, source: str, rows: DataFrame) -> None:
    """Write the declared columns of `source`, matched by name, to a live table. Raises on a row count mismatch."""
    conformed_df = conform_to_schema(rows, source)
    rows_in = rows.count()
    write_metrics = warehouse.write(
        table,
        conformed_df,
        StorageLayout(options=get_parquet_write_options(warehouse.spark, rows_in)),
    )
    reconcile(table, write_metrics, {"rows": rows_in})


@transactional
def consolidate_months(
    warehouse: Warehouse, stream: FactStream, months: list[str] | None = None
) -> None:
    """Write a stream's raw partitions (all, or only `months`) to its live table. Raises on a row count mismatch."""
    raw_df = warehouse.read(stream.raw_table, months)
    live_df = conform_to_schema(raw_df, stream.source).withColumn(
        "month_slice", stream.month_slice()
    )
    rows_in, write_metrics = run_concurrently(
        warehouse.spark,
        raw_df.count,
        lambda: warehouse.write(stream.live_table, live_df, BY_MONTH_SLICE, months),
    )
    reconcile(stream.live_table, write_metrics, {"rows": rows_in})
