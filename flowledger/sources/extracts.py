"""Read sheets exported as CSV files, with schema drift between files.

Spark's CSV reader applies one column order to all files, cannot distinguish a short record from
one with empty fields when the column count is unknown, and rewrites line breaks inside quoted fields.
Instead, two regular expressions split files into records and records into fields. A small file is
split by a single task, and a large one block by block, as described in `csv_records`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_url_decode,
    when,
)

from flowledger.functions.parsing import normalize_id, parse_amount, parse_date
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import footprint, lookup
from flowledger.sources import csv_records
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import (
    get_parquet_write_options,
    measured_checkpoint,
    spool,
)

# CSV header -> column name, in the sheet's usual order.
DEPOSIT_HEADERS = {
    "Transaction ID": "transaction_id",
    "Booking Entity": "booking_entity",
    "Transaction Type": "transaction_type",
    "Deal ID/DC ID": "dc_id",
    "Account ID": "account_id",
    "Tx Date": "tx_date",
    "Tx Time": "tx_time",
    "Tx Currency": "tx_currency",
    "Tx Value (CCY)": "tx_value_ccy",
    "Counterparty": "counterparty_id",
    "Tx Month": "tx_month",
    "Scheme": "scheme",
}
WITHDRAWAL_HEADERS = (
    "Transaction ID",
    "Transaction Type",
    "Booking Entity",
    "Account ID",
    "Deal ID/DC ID",
    "Counterparty",
    "Tx Date",
    "Tx Time",
    "Tx Value (CCY)",
    "Tx Currency",
    "Scheme",
    "Tx Month",
)
FEE_HEADERS = {
    "FeeId": "fee_id",
    "Type": "fee_type",
    "Date": "fee_date",
    "FeeDetail": "fee_detail",
    "Fee amount (CCY)": "fee_amount_ccy",
    "Fee currency": "fee_currency",
    "Link Id": "link_id",
}
COUNTERPARTY_HEADERS = {
    "CP ID": "cp_id",
    "CP name": "cp_name",
    "CP vertical": "cp_vertical",
    "CP website": "cp_website",
    "CP business desc": "cp_business_desc",
    "Group ID": "group_id",
    "DC Id": "dc_id",
}
EXPECTED_HEADERS = {
    "Deposit": tuple(DEPOSIT_HEADERS),
    "Withdrawals": WITHDRAWAL_HEADERS,
    "Fees": tuple(FEE_HEADERS),
    "Counterparty": tuple(COUNTERPARTY_HEADERS),
}

_PARSERS_BY_TYPE = {"id": normalize_id, "date": parse_date, "amount": parse_amount}
_FILE_NAME_PATTERN = r"/(?:extract=)?+([^/]+?)-(-?\d+)\.csv(?:/part-[^/]+)?$"

# A field is an optional quoted part, then anything up to the next comma or line end. A file may end in a bare CR.
# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD_SPLIT_PATTERN = (
    rf"\G(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
)
_FIELD_SPLIT_PATTERN = rf"\G({_FIELD_PATTERN}),"


@dataclass(frozen=True)
class ExtractTable:
    """A typed table loaded from the files of one or more sheets. Columns not listed in `types` are strings."""

    name: str
    sheets: tuple[str, ...]
    headings: dict[str, str]
    types: dict[str, str]


TRANSACTION_EXTRACT = ExtractTable(
    "transaction",
    ("Deposit", "Withdrawals"),
    DEPOSIT_HEADERS,
    {
        "transaction_id": "id",
        "dc_id": "id",
        "tx_date": "date",
        "tx_value_ccy": "amount",
    },
)
FEE_EXTRACT = ExtractTable(
    "fee",
    ("Fees",),
    FEE_HEADERS,
    {"link_id": "id", "fee_date": "date", "fee_amount_ccy": "amount"},
)
COUNTERPARTY_EXTRACT = ExtractTable(
    "counterparty", ("Counterparty",), COUNTERPARTY_HEADERS, {}
)
EXTRACTS = (TRANSACTION_EXTRACT, FEE_EXTRACT, COUNTERPARTY_EXTRACT)
SOURCE_BY_SHEET = {
    "Deposit": "deposits",
    "Withdrawals": "withdrawals",
    "Fees": "fees",
    "Counterparty": "counterparties",
}


def unpack_extracts(extracts: DataFrame, directory: str) -> None:
    """Write archived extracts (file_id, sheet, csv_text) to files named `<sheet>-<file_id>.csv`.

    Each task writes its own rows. Files are written atomically under deterministic names, so retried and
    speculative tasks are idempotent. If the directory is not locally mounted, Spark's text writer is used with the
    session's credentials. Spark chooses its own file names, so each file is then under `extract=<sheet>-<file_id>.csv/`.
    """
    target = HadoopPath(extracts.sparkSession, directory)
    if not target.is_mounted():
        _unpack_with_text_writer(extracts, target.path)
        return
    target.make_folder()
    local_dir = target.mounted_path()

    def write_batches(batches):
        temp_file = local_dir / f"_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for extract in batch.to_pylist():
                # Spark skips zero-byte files, but an empty extract must be read so that it can be rejected.
                temp_file.write_bytes(extract["csv_text"].encode() or b"\n")
                temp_file.replace(
                    local_dir
                    / f"{quote(extract['sheet'], safe='')}-{extract['file_id']}.csv"
                )
            yield batch.select(["file_id"])

    extracts.mapInArrow(write_batches, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _unpack_with_text_writer(extracts: DataFrame, directory: str) -> None:
    """Write extracts with Spark's text writer. It appends a newline, so strip any existing one to avoid an empty record."""
    stripped_text = r"if(endswith(csv_text, '\n'), left(csv_text, length(csv_text) - 1), csv_text) as value"
    files = extracts.selectExpr(
        "sheet || '-' || file_id || '.csv' as extract", stripped_text
    )
    files.write.options(**get_parquet_write_options(extracts.sparkSession)).partitionBy(
        "extract"
    ).text(directory, "none", "\n")


def _load_sheet_files(
    spark: SparkSession,
    directory: str,
    sheets: tuple[str, ...],
    file_format: str,
    *content_columns: Column,
) -> DataFrame:
    patterns = ",".join([*(f"{sheet}-*.csv" for sheet in sheets), "part-*.txt"])
    reader = spark.read.format(file_format).options(
        pathGlobFilter=f"{{{patterns}}}", lineSep="\n"
    )
    file_path = try_url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    files = reader.load(directory).select(
        regexp_extract(file_path, _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("file_id"),
        try_url_decode(regexp_extract(file_path, _FILE_NAME_PATTERN, 1)).alias("sheet"),
        col("_metadata.file_size").alias("file_bytes"),
        *content_columns,
    )
    return files.filter("sheet != ''" if "*" in sheets else col("sheet").isin(*sheets))


def read_extract_files(
    spark: SparkSession, directory: str, sheets: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Read a directory's `<sheet>-<file_id>.csv` files as one row each: file_id, sheet, file_bytes, csv_text.

    A filter on `file_bytes` is pushed down to the file listing, so excluded files are never opened.
    """
    return _load_sheet_files(
        spark,
        directory,
        sheets,
        "binaryFile",
        col("content").cast("string").alias("csv_text"),
    )


def read_extract_lines(
    spark: SparkSession, directory: str, sheets: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Read extract files as one row per line, with its `text` and `block` start offset instead of `csv_text`."""
    block_start = col("_metadata.file_block_start").alias("block")
    return _load_sheet_files(
        spark, directory, sheets, "text", col("value").alias("text"), block_start
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_SPLIT_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    inside_quotes = field.substr(lit(2), length(field) - 2)
    return when(
        field.like('"%"'), replace(inside_quotes, lit('""'), lit('"'))
    ).otherwise(field)


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's `header`, the `expected` header for its sheet, and the header validation results."""
    first_record = regexp_extract("csv_text", _RECORD_SPLIT_PATTERN, 1)
    header = when(
        col("csv_text") != "", transform(_split_fields(first_record), _unquote_field)
    ).otherwise(array())
    expected_by_sheet = (
        when(col("sheet") == sheet, lit(list(names)))
        for sheet, names in EXPECTED_HEADERS.items()
    )
    recognised = F.filter("header", lambda name: array_contains("expected", name))
    is_valid = (size("expected") > 0) & (
        sort_array(recognised) == sort_array("expected")
    )
    validation_columns = {
        "missing_columns": array_join(
            sort_array(array_except("expected", "header")), "|"
        ),
        "extra_columns": array_join(
            sort_array(array_except("header", "expected")), "|"
        ),
        "same_order": col("header") == col("expected"),
        "accepted": is_valid,
    }
    return files.withColumns(
        {"header": header, "expected": coalesce(*expected_by_sheet, array())}
    ).withColumns(validation_columns)


def check_headers(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns. A file is accepted if every expected column occurs exactly once."""
    return _with_header(files).drop("csv_text", "header", "expected")


def _build_header_layout(table: ExtractTable) -> dict[str, Column]:
    return {
        "width": size("header"),
        "places": array(
            *(
                (array_position("header", name) - 1).cast("int")
                for name in table.headings
            )
        ),
        "header_fault": when(
            ~col("accepted"), struct("missing_columns", "extra_columns")
        ),
    }


def split_files_into_records(files: DataFrame, table: ExtractTable) -> DataFrame:
    """Return one row per data record of each accepted file, and one row with the `header_fault` per rejected file.

    A record has its `record_no`, its raw text, the header's column count (`width`), and the field index of each
    table column (`places`).
    """
    layout = _build_header_layout(table)
    records = when(
        col("accepted"), regexp_extract_all("csv_text", lit(_RECORD_SPLIT_PATTERN), 1)
    )
    return (
        _with_header(files)
        .withColumns(layout)
        .select(
            "file_id",
            "sheet",
            *layout,
            posexplode_outer(records).alias("record_no", "record"),
        )
        .filter("record_no is distinct from 0")
    )


def group_lines_into_records(lines: DataFrame, table: ExtractTable) -> DataFrame:
    """Build the same rows as `split_files_into_records` from the output of `read_extract_lines`.

    No task holds more than one block or record at a time.
    """
    lines = lines.select(struct("file_id", "sheet").alias("file"), "block", "text")
    line_states = spool(
        csv_records.with_quote_state(
            lines.withColumn("line", monotonically_increasing_id()), ["file"]
        )
    )
    block_states, metrics = measured_checkpoint(
        csv_records.compute_block_start_states(line_states, ["file"]),
        size=footprint("file.sheet"),
    )
    resolved_lines = lookup(
        line_states, block_states, ["file", "block"], metrics["size"]
    )
    layout = _build_header_layout(table)
    first_records = csv_records.assemble_records(
        resolved_lines.filter("records_before = 0"), ["file"]
    ).filter("record_no = 0")
    headers = _with_header(
        first_records.selectExpr("file", "file.sheet", r"record || '\r\n' as csv_text")
    )
    headers, metrics = measured_checkpoint(
        headers.withColumns(layout).select("file", *layout),
        size=footprint("header_fault.extra_columns"),
    )
    records = csv_records.assemble_records(resolved_lines, ["file"])
    with_layout = HotKeys(line_states, ["file"], spread_by=["record_no"]).lookup(
        records, headers, ["file"], metrics["size"]
    )
    return with_layout.filter("(header_fault is null) = (record_no > 0)").selectExpr(
        "file.*",
        *layout,
        "nullif(record_no, 0) as record_no",
        "if(record_no > 0, record, null) as record",
    )


def get_rejected_files(parsed_records: DataFrame) -> DataFrame:
    """Return the rejected files from the output of `parse_records`, with missing and extra columns and the `reason`."""
    reason = "if(header_fault.missing_columns = '', 'repeated_column', 'missing_columns') as reason"
    return parsed_records.filter("record_no is null").selectExpr(
        "file_id", "sheet", "header_fault.*", reason
    )


def parse_records(raw_records: DataFrame, table: ExtractTable) -> DataFrame:
    """Parse the output of `split_files_into_records` into typed columns. Empty fields, quoted or not, become null.

    `reason` is null if a record has as many fields as its header. Only malformed records keep their raw text.
    """
    # Wrapping the split in a generator evaluates it once per record, however many filters and columns use it.
    records = raw_records.withColumn(
        "fields", explode(array(_split_fields(col("record"))))
    )
    string_columns = (
        nullif(_unquote_field(get("fields", col("places")[index])), lit("")).alias(
            column
        )
        for index, column in enumerate(table.headings.values())
    )
    reason = expr("""
        case when array_size(fields) < width then 'too_few_fields'
             when array_size(fields) > width then 'too_many_fields' end as reason""")
    typed_columns = {
        column: _PARSERS_BY_TYPE[type_name](col(column))
        for column, type_name in table.types.items()
    }
    parsed = records.select(
        "file_id",
        "sheet",
        "header_fault",
        "record_no",
        "record",
        reason,
        *string_columns,
    )
    return parsed.withColumns(
        typed_columns | {"record": expr("if(reason is null, null, record)")}
    )
