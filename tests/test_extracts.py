"""The damaged and odd CSV files here are made up for the tests."""

import csv
import io
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from flowledger.errors import ContractError
from flowledger.plans.extract_load import load_extracts
from flowledger.queries import landing, network
from flowledger.settings import Settings
from flowledger.sources import extracts
from flowledger.sources.tables import SCHEMAS, table_path
from flowledger.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.drops import make_arrow_table, write_source_tables

FEE_HEADER = ",".join(extracts.FEE_HEADERS)
LOADERS = {
    "transaction": landing.extract_load_transactions,
    "fee": landing.extract_load_fees,
    "counterparty": landing.extract_load_counterparties,
}


@pytest.fixture(params=["whole", "in blocks"])
def either_cut(request, monkeypatch, configured):
    """Run a test twice: reading whole files, then reading splits of a few lines as if every file exceeded the task size."""
    if request.param == "whole":
        yield
        return
    monkeypatch.setattr("flowledger.plans.extract_load.TASK_BYTES", 1)
    with configured(
        {
            "spark.sql.files.minPartitionNum": "60",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        yield


def make_archive_rows(*files: tuple[str, str]) -> list[dict]:
    return [
        {"file_id": file_id, "sheet": sheet, "csv_text": text}
        for file_id, (sheet, text) in enumerate(files)
    ]


def parse_csv_records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def expected_header_validation(file: dict) -> tuple:
    header = next(iter(parse_csv_records(file["csv_text"])), [])
    expected = list(extracts.EXPECTED_HEADERS.get(file["sheet"], ()))
    missing, extra = (
        "|".join(sorted(set(a) - set(b)))
        for a, b in ((expected, header), (header, expected))
    )
    accepted = bool(expected) and all(header.count(name) == 1 for name in expected)
    return file["file_id"], file["sheet"], missing, extra, header == expected, accepted


def cast_value(text: str, value_type: str | None):
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    if value_type == "amount":
        return float(text) if is_number else None
    if value_type == "date":
        try:
            return datetime.fromisoformat(text).date()
        except ValueError:
            return None
    if (
        value_type == "id"
        and is_number
        and not text.isdigit()
        and Decimal(text) % 1 == 0
    ):
        return str(int(Decimal(text)))
    return text or None


def expected_rows(files: list[dict], table: extracts.ExtractTable):
    for file in files:
        if file["sheet"] in table.sheets and expected_header_validation(file)[-1]:
            header, *records = parse_csv_records(file["csv_text"])
            for fields in (
                dict(zip(header, record))
                for record in records
                if len(record) == len(header)
            ):
                yield file, {
                    name: cast_value(fields[heading], table.types.get(name))
                    for heading, name in table.headings.items()
                }


def read_stored_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(source_dir, name)).to_pylist()


def test_header_validation_matches_csv_module(spark, medium_tables, tmp_path):
    edge_case_files = make_archive_rows(
        ("Fees", ""),
        ("Fees", FEE_HEADER),
        ("Fees", FEE_HEADER + ",Type\n"),
        ("Fees", FEE_HEADER + ",\r\n"),
        (
            "Fees",
            FEE_HEADER.replace("Type", '"Type"') + ',"two\nlines, ""quoted""",é,Z\r\nx',
        ),
        ("Fees", FEE_HEADER.replace("Type", " Type").replace("Date", "date")),
        ("fees", FEE_HEADER),
        ("Other", ""),
    )
    files = edge_case_files + read_stored_rows(medium_tables, "sheet_extracts")
    actual_df = landing.extract_column_contract(
        spark, write_source_tables(tmp_path, sheet_extracts=files)
    )
    assert_same_rows(actual_df, map(expected_header_validation, files))


def test_strict_mode_error_reports_sheet_and_missing_columns(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path,
        sheet_extracts=make_archive_rows(
            ("Fees", FEE_HEADER.replace("Link Id", "Link"))
        ),
    )
    for query in (landing.extract_column_contract, landing.extract_load_fees):
        with pytest.raises(
            ContractError, match="sheet Fees is missing expected columns: Link Id"
        ):
            query(spark, source_dir, settings=Settings(strict=True))


@pytest.mark.parametrize("table", extracts.EXTRACTS, ids=lambda table: table.name)
def test_loaded_extracts_match_csv_module(spark, medium_tables, table):
    streams = {"Deposit": ["deposit"], "Withdrawals": ["withdrawal"]}
    expected = [
        (file["file_id"], *streams.get(file["sheet"], []), *row.values())
        for file, row in expected_rows(
            read_stored_rows(medium_tables, "sheet_extracts"), table
        )
    ]
    assert_same_rows(LOADERS[table.name](spark, medium_tables), expected)


def test_text_round_trips_with_any_column_order_quoting_and_line_ending(
    spark, tmp_path, either_cut
):
    rng = random.Random(4)
    tokens = [
        "",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "007",
        "1e5",
        "#N/A",
        "é",
        "😀",
        "\u2028",
        "x",
    ]
    headers = list(extracts.COUNTERPARTY_HEADERS)

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    def format_field(field: str) -> str:
        needs_quotes = rng.random() < 0.3 or re.search('[,"\r\n]', field)
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    def format_record(fields: list[str]) -> str:
        return ",".join(map(format_field, fields)) + rng.choice(["\n", "\r\n"])

    files, expected = [], []
    for file_id in range(12):
        column_order = rng.sample([*headers, "Note"], len(headers) + 1)
        rows = [
            {name: random_text() for name in column_order} for _ in range(file_id * 3)
        ]
        if file_id == 5:
            rows[0]["CP business desc"] = 'a "long" text,\n' * 20_000
        text = "".join(
            map(format_record, [column_order, *(list(row.values()) for row in rows)])
        )
        files.append(
            ("Counterparty", re.sub(r"\r?\n\Z", "", text) if file_id % 2 else text)
        )
        expected += [
            (file_id, *(row[name] or None for name in headers)) for row in rows
        ]
    actual_df = landing.extract_load_counterparties(
        spark, write_source_tables(tmp_path, sheet_extracts=make_archive_rows(*files))
    )
    assert_same_rows(actual_df, expected)


def test_rejected_records_and_files_are_stored_with_a_reason(
    spark, tmp_path, either_cut
):
    records = [
        'F1,Deposit,2025-02-30,5" pipe,"1,250.00",EUR,1.2E2',
        "F2,Deposit",
        "",
        "F3,,,,,,,",
        ",,,,,,",
    ]
    files = make_archive_rows(
        ("Fees", "\n".join([FEE_HEADER, *records])),
        ("Fees", "FeeId\nF9\n"),
        ("Fees", ""),
    )
    actual_df = landing.extract_load_fees(
        spark,
        write_source_tables(tmp_path / "in", sheet_extracts=files),
        tmp_path / "out",
    )
    assert_same_rows(
        actual_df,
        [(0, "F1", "Deposit", None, '5" pipe', None, "EUR", "120"), (0, *[None] * 7)],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    assert_same_rows(
        warehouse.read("raw.fee_extract_rejected_record").select(
            "record_no", "record", "reason"
        ),
        [
            (2, "F2,Deposit", "too_few_fields"),
            (3, "", "too_few_fields"),
            (4, "F3,,,,,,,", "too_many_fields"),
        ],
    )
    assert_same_rows(
        warehouse.read("raw.fee_extract_rejected_file").select("file_id", "reason"),
        [(1, "missing_columns"), (2, "missing_columns")],
    )


def test_extracts_load_identically_from_hadoop_and_mounted_filesystems(
    spark, tmp_path, monkeypatch, either_cut
):
    endings = ["", "\n", "\r\n", "\r", "\n\n", '\nF2,,,"never closed']
    files = [
        ("Fees", f'{FEE_HEADER}\nF1,Deposit,2025-07-01,"é\r\n",1,EUR,T{ending}')
        for ending in endings
    ]
    files += [
        ("Fees", ""),
        ("Fees", "FeeId\n"),
        ("Deposit", FEE_HEADER),
        ("a/b=c", FEE_HEADER),
    ]
    archive_df = spark.createDataFrame(
        make_arrow_table("sheet_extracts", make_archive_rows(*files))
    )

    def unpack_and_load(name: str) -> list:
        warehouse = Warehouse(spark, tmp_path / f"{name}-out")
        extracts.unpack_extracts(archive_df, str(tmp_path / name))
        table = load_extracts(warehouse, str(tmp_path / name), extracts.FEE_EXTRACT)
        return [
            warehouse.read(table + suffix)
            for suffix in ("", "_rejected_record", "_rejected_file")
        ]

    mounted_dfs = unpack_and_load("mounted")
    monkeypatch.setattr("flowledger.sources.files.MOUNTED_SCHEMES", ())
    for actual_df, expected_df in zip(unpack_and_load("remote"), mounted_dfs):
        assert_same_rows(actual_df, expected_df)
    assert [df.count() for df in mounted_dfs] == [6, 2, 2] and (
        tmp_path / "remote" / "extract=Fees-0.csv"
    ).is_dir()


def test_split_and_whole_file_reads_match_with_random_quoting(
    spark, tmp_path, configured
):
    rng = random.Random(6)
    tokens = ['"', '"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "x", "é"]
    for file_id in range(25):
        text = "".join(rng.choices(tokens, k=150)) + rng.choice(
            ["x", "\n", '\n"x\n""\n\nx']
        )
        (tmp_path / f"Fees-{file_id}.csv").write_bytes(f"{FEE_HEADER}\n{text}".encode())
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.maxPartitionNum": "8",
        }
    ):
        split_df = extracts.group_lines_into_records(
            extracts.read_extract_lines(spark, str(tmp_path)), extracts.FEE_EXTRACT
        )
    whole_file_df = extracts.split_files_into_records(
        extracts.read_extract_files(spark, str(tmp_path)), extracts.FEE_EXTRACT
    )
    assert_same_rows(split_df, whole_file_df)


def test_loads_file_larger_than_task_size_limit(
    spark, tmp_path, monkeypatch, configured
):
    records = (
        f'F{i},Deposit,2025-07-01,"two\r\nlines",{i},EUR,T\r\n' for i in range(30_000)
    )
    source_dir = write_source_tables(
        tmp_path,
        sheet_extracts=make_archive_rows(("Fees", f"{FEE_HEADER}\n{''.join(records)}")),
    )
    monkeypatch.setattr("flowledger.plans.extract_load.TASK_BYTES", 200_000)
    with configured(
        {
            "spark.sql.sources.binaryFile.maxLength": "200000",
            "spark.sql.files.maxPartitionBytes": "200000",
        }
    ):
        actual_df = landing.extract_load_fees(spark, source_dir).filter(
            "fee_id = 'F' || int(fee_amount_ccy)"
        )
    assert_same_rows(
        actual_df.groupBy("fee_detail").count(), [("two\r\nlines", 30_000)]
    )


def test_flows_with_extracts_match_flows_from_combined_sheets(
    spark, small_tables, tmp_path
):
    tables = {name: read_stored_rows(small_tables, name) for name in SCHEMAS}
    for table in extracts.EXTRACTS:
        for file, row in expected_rows(tables["sheet_extracts"], table):
            timestamps = {
                name: datetime(*value.timetuple()[:3])
                for name, value in row.items()
                if isinstance(value, date)
            }
            tables[extracts.SOURCE_BY_SHEET[file["sheet"]]].append(row | timestamps)
    combined_dir = write_source_tables(tmp_path, **tables)
    assert_matches_sql(
        network.flows_with_extracts(spark, small_tables),
        combined_dir,
        "mart_money_flow",
    )
