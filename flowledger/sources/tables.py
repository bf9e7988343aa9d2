"""Declared schemas and column contract checks for the source Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flowledger.errors import ContractError

TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "booking_entity": "string",
    "transaction_type": "string",
    "dc_id": "string",
    "account_id": "string",
    "tx_date": "timestamp_ntz",
    "tx_time": "string",
    "tx_currency": "string",
    "tx_value_ccy": "double",
    "counterparty_id": "string",
    "tx_month": "string",
    "scheme": "string",
}
FEE_SCHEMA = {
    "fee_id": "string",
    "fee_type": "string",
    "fee_date": "timestamp_ntz",
    "fee_detail": "string",
    "fee_amount_ccy": "double",
    "fee_currency": "string",
    "link_id": "string",
}
COUNTERPARTY_SCHEMA = dict.fromkeys(
    [
        "cp_id",
        "cp_name",
        "cp_vertical",
        "cp_website",
        "cp_business_desc",
        "group_id",
        "dc_id",
    ],
    "string",
)
EXPORT_SCHEMA = {"doc_id": "bigint", "doc_text": "string"}
EXTRACT_SCHEMA = {"file_id": "bigint", "sheet": "string", "csv_text": "string"}
PAYMENT_FEED_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "fact_kind": "string",
    "fact_id": "string",
    "occurred_at": "timestamp_ntz",
    "currency": "string",
    "amount_ccy": "double",
    "dc_id": "string",
    "counterparty_id": "string",
    "fee_type": "string",
    "link_id": "string",
    "corrects_id": "string",
}
RATE_FEED_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "currency": "string",
    "rate_id": "bigint",
    "valid_from_ms": "bigint",
    "valid_till_ms": "bigint",
    "rate_str": "string",
}

SCHEMAS = {
    "deposits": TRANSACTION_SCHEMA,
    "withdrawals": TRANSACTION_SCHEMA,
    "restated_deposits": TRANSACTION_SCHEMA,
    "fees": FEE_SCHEMA,
    "counterparties": COUNTERPARTY_SCHEMA,
    "company_exports": EXPORT_SCHEMA,
    "group_exports": EXPORT_SCHEMA,
    "rate_exports": EXPORT_SCHEMA,
    "sheet_extracts": EXTRACT_SCHEMA,
    "payment_feed": PAYMENT_FEED_SCHEMA,
    "rate_feed": RATE_FEED_SCHEMA,
}


def schema_to_ddl(schema: dict[str, str]) -> str:
    """Convert a declared schema to a DDL string for Spark's readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def table_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a folder of them."""
    return f"{source_dir}/{table_name}.parquet"


def require_columns(
    df: DataFrame, expected_columns: Iterable[str], source_name: str
) -> DataFrame:
    """Raise `ContractError` if an expected column is missing. Extra columns and column order are ignored."""
    missing = [column for column in expected_columns if column not in df.columns]
    if missing:
        raise ContractError(
            f"{source_name} is missing expected columns: {', '.join(missing)}"
        )
    return df


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select a source's declared columns by name, in schema order, and cast them to their declared types."""
    schema = SCHEMAS[table_name]
    casts = (
        f"cast({column} as {data_type}) as {column}"
        for column, data_type in schema.items()
    )
    return require_columns(df, schema, table_name).selectExpr(*casts)


def read_with_schema(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(schema_to_ddl(SCHEMAS[table_name])).parquet(
        table_path(source_dir, table_name)
    )


def read_raw_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table as is, and validate that it has every declared column."""
    return require_columns(
        spark.read.parquet(table_path(source_dir, table_name)),
        SCHEMAS[table_name],
        table_name,
    )
