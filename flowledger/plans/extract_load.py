"""Load a folder of CSV extracts into typed tables, or a folder of all source files into a drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowledger.errors import ContractError
from flowledger.operators.joins import union_by_name
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import Settings
from flowledger.sources import extracts
from flowledger.sources.documents import EXPORTS, read_document_files
from flowledger.sources.extracts import EXTRACTS, SOURCE_BY_SHEET, ExtractTable
from flowledger.sources.scratch import checkpoint, compute_metrics
from flowledger.sources.tables import conform_to_schema, table_path
from flowledger.sources.warehouse import Warehouse, transactional

# Target amount of CSV for one task to parse. Larger files are split by block.
TASK_BYTES = 16 * 2**20


def fail_on_rejected_files(rejected_files: DataFrame, settings: Settings) -> None:
    """In strict mode, raise `ContractError` for the first rejected file, reporting its sheet and the reason."""
    if settings.strict and (file := rejected_files.orderBy("file_id").first()):
        missing_columns_message = f"is missing expected columns: {file.missing_columns}"
        reason = (
            missing_columns_message
            if file.missing_columns
            else "repeats a column, or belongs to no known sheet"
        )
        raise ContractError(f"file {file.file_id} of sheet {file.sheet} {reason}")


@transactional
def load_extracts(
    warehouse: Warehouse,
    folder: str,
    extract: ExtractTable,
    settings: Settings = Settings(),
) -> str:
    """Overwrite an extract table with the records from its sheets' files, and return the table name.

    Rejected files and records with the wrong field count are written to separate tables, each with a reason.
    """
    table = f"raw.{extract.name}_extract"
    records = checkpoint(
        extracts.parse_records(
            _read_balanced_records(warehouse.spark, folder, extract), extract
        )
    )
    fail_on_rejected_files(extracts.get_rejected_files(records), settings)
    malformed_df = records.filter("reason is not null").select(
        "file_id", "sheet", "record_no", "record", "reason"
    )
    settings.stop_if_strict(malformed_df, "records have too few or too many fields")
    valid_df = records.filter("record_no is not null and reason is null")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            table, valid_df.select("file_id", "sheet", *extract.headings.values())
        ),
        lambda: warehouse.write(f"{table}_rejected_record", malformed_df),
        lambda: warehouse.write(
            f"{table}_rejected_file", extracts.get_rejected_files(records)
        ),
    )
    return table


def _read_balanced_records(
    spark: SparkSession, folder: str, extract: ExtractTable
) -> DataFrame:
    """Read the records into evenly sized partitions by coalescing small files and splitting large ones."""
    files = extracts.read_extract_files(spark, folder, extract.sheets)
    is_small = f"file_bytes <= {TASK_BYTES}"
    file_metrics = compute_metrics(
        files,
        small=f"coalesce(sum(if({is_small}, file_bytes, 0)), 0)",
        large=f"count_if(not {is_small})",
    )
    num_partitions = max(
        file_metrics["small"] // TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    record_dfs = [
        extracts.split_files_into_records(files.filter(is_small), extract).coalesce(
            num_partitions
        )
    ]
    if file_metrics["large"]:
        lines = extracts.read_extract_lines(spark, folder, extract.sheets)
        record_dfs.append(
            extracts.group_lines_into_records(lines.filter(f"not {is_small}"), extract)
        )
    return union_by_name(record_dfs).withColumn(
        "record_no", col("record_no").cast("bigint")
    )


def load_sheets(
    warehouse: Warehouse, folder: str, settings: Settings = Settings()
) -> dict[str, DataFrame]:
    """Load the files of all four sheets, and return one DataFrame per source table, conformed to its declared schema."""
    tables = map_concurrently(
        warehouse.spark,
        lambda extract: load_extracts(warehouse, folder, extract, settings),
        EXTRACTS,
    )
    source_dfs = {}
    for extract, table in zip(EXTRACTS, tables):
        for sheet in extract.sheets:
            source = SOURCE_BY_SHEET[sheet]
            source_dfs[source] = conform_to_schema(
                warehouse.read(table).filter(col("sheet") == sheet), source
            )
    return source_dfs


def build_source_tables(
    spark: SparkSession, folder: str, source_dir: str, settings: Settings = Settings()
) -> None:
    """Convert a folder of CSV sheets and JSON exports into the source tables of a new drop.

    Rejected files and records are kept, with reasons, under the drop's `_load` directory.
    """
    tables = load_sheets(Warehouse(spark, f"{source_dir}/_load"), folder, settings)
    tables |= {
        export.table: read_document_files(spark, folder, export) for export in EXPORTS
    }
    map_concurrently(
        spark,
        lambda name: tables[name].write.parquet(table_path(source_dir, name)),
        tables,
    )
