"""Ingestion of source sheets from Parquet tables or CSV extracts, and schema validation of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from flowledger.operators.facts import (
    FEES,
    TRANSACTION_LAYOUT,
    TRANSACTION_STREAMS,
    FactStream,
)
from flowledger.operators.joins import union_by_name
from flowledger.plans import bronze, silver
from flowledger.plans.drop import SHEETS, Drop
from flowledger.plans.extract_load import load_extracts, fail_on_rejected_files
from flowledger.reports.rate_documents import validate_rate_metadata
from flowledger.session import map_concurrently, scratch_path, run_concurrently
from flowledger.settings import Settings
from flowledger.sources import extracts
from flowledger.sources.documents import EXPORTS, RATES, check_documents, read_documents
from flowledger.sources.tables import read_with_schema
from flowledger.sources.warehouse import Warehouse


def bronze_raw_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest raw deposits and withdrawals, partitioned by month so each month can be read or overwritten independently.

    Returns the row count and distinct id count of each written partition. Rows without a date or
    outside the period are written to a separate table and reported under 'out_of_period'.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = Drop(spark, source_dir).delivered(
        [stream.source for stream in TRANSACTION_STREAMS]
    )

    def ingest_stream(stream: FactStream) -> DataFrame:
        bronze.ingest_monthly_partitions(
            warehouse, stream, sheets[stream.source], settings
        )
        in_period_df = warehouse.read(stream.raw_table).select(
            "transaction_id", "month_slice"
        )
        out_of_period_df = warehouse.read(stream.out_of_period_table).selectExpr(
            "transaction_id", "'out_of_period'"
        )
        return stream.tag(in_period_df.union(out_of_period_df))

    ingested_df = union_by_name(
        map_concurrently(spark, ingest_stream, TRANSACTION_STREAMS)
    )
    return ingested_df.groupBy("stream", "month_slice").agg(
        expr("count(*) as row_count"),
        expr("count(distinct transaction_id) as distinct_ids"),
    )


def bronze_live(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Union the monthly partitions into live tables by column name, and ingest fees and counterparties.

    Returns every live deposit and withdrawal, including duplicates, with its calendar date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = Drop(spark, source_dir).delivered(SHEETS)

    def ingest_and_consolidate(stream: FactStream) -> None:
        bronze.ingest_monthly_partitions(
            warehouse, stream, sheets[stream.source], settings
        )
        bronze.consolidate_months(warehouse, stream)

    run_concurrently(
        spark,
        lambda: map_concurrently(spark, ingest_and_consolidate, TRANSACTION_STREAMS),
        lambda: bronze.write_live(
            warehouse, FEES.live_table, FEES.source, sheets[FEES.source]
        ),
        lambda: bronze.write_live(
            warehouse,
            bronze.COUNTERPARTY_TABLE,
            "counterparties",
            sheets["counterparties"],
        ),
    )
    live_df = union_by_name(
        stream.tag(warehouse.read(stream.live_table)) for stream in TRANSACTION_STREAMS
    )
    return live_df.withColumn(
        TRANSACTION_LAYOUT.date, to_date(TRANSACTION_LAYOUT.date)
    ).drop("month_slice")


def extract_column_contract(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect schema drift in the CSV extracts before loading them.

    One row per file, with its missing and extra columns and whether the columns are in the expected
    order. A file is accepted if its header contains each of its sheet's columns exactly once.
    """
    header_checks_df = extracts.check_headers(
        read_with_schema(spark, source_dir, "sheet_extracts")
    )
    fail_on_rejected_files(header_checks_df.filter("not accepted"), settings)
    return header_checks_df


def _load_archived_extract(
    spark: SparkSession,
    source_dir: str,
    extract: extracts.ExtractTable,
    warehouse_dir: str | None,
    settings: Settings,
) -> DataFrame:
    archive_df = read_with_schema(spark, source_dir, "sheet_extracts")
    extract_dir = scratch_path(spark, "extracts")
    extracts.unpack_extracts(
        archive_df.filter(col("sheet").isin(*extract.sheets)), extract_dir
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.read(load_extracts(warehouse, extract_dir, extract, settings))


def extract_load_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the deposit and withdrawal CSV files into one typed table, regardless of column order.

    Unparseable dates and amounts become null, and ids saved as numbers are normalised to digit strings.
    Rejected files and records with the wrong field count are written separately.
    """
    transactions_df = _load_archived_extract(
        spark, source_dir, extracts.TRANSACTION_EXTRACT, warehouse_dir, settings
    )
    return transactions_df.selectExpr(
        "file_id",
        "if(sheet = 'Deposit', 'deposit', 'withdrawal') as stream",
        "* except (file_id, sheet)",
    )


def extract_load_fees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the fee CSV files into a typed table, parsing dates and normalising link ids to match transaction ids."""
    return _load_archived_extract(
        spark, source_dir, extracts.FEE_EXTRACT, warehouse_dir, settings
    ).drop("sheet")


def extract_load_counterparties(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the counterparty CSV files as strings, preserving leading zeros ('007') and multiline descriptions."""
    return _load_archived_extract(
        spark, source_dir, extracts.COUNTERPARTY_EXTRACT, warehouse_dir, settings
    ).drop("sheet")


def document_contract(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Validate the schema of every JSON export, so that upstream changes fail here rather than in the network.

    One row per document, with its status and its declared and actual record counts.
    A count mismatch is reported but does not reject the document.
    """
    validation_dfs = []
    for export in EXPORTS:
        documents_df = read_documents(spark, source_dir, export)
        silver.fail_on_rejected_documents(documents_df, export, settings)
        validation_dfs.append(check_documents(documents_df, export))
    return union_by_name(validation_dfs).drop("missing_keys")


def rate_metadata_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the metadata of each accepted rate document before its rates are used.

    A document passes if its base currency is GBP, its rates convert to the base currency, its tuples
    have all four fields, its declared currency count is correct and it has no series for GBP.
    """
    return validate_rate_metadata(read_documents(spark, source_dir, RATES))
