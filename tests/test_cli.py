"""End-to-end CLI tests, starting from raw CSV and JSON files."""

import csv

import pyarrow.parquet as pq
import pytest

from flowledger import cli
from flowledger.sources.documents import EXPORTS
from flowledger.sources.extracts import EXTRACTS, SOURCE_BY_SHEET
from tests.comparing import assert_same_rows
from tests.drops import (
    CLEAN_FACTS,
    DIMENSIONS,
    make_arrow_table,
    make_company,
    make_company_page,
    payment,
    rate_message,
    transaction,
)

# The clean source data has no quarantined rows, so these reports are tested after a feed merge adds some.
QUARANTINE_REPORTS = ("quarantine", "rate-gaps")
FEED_REPORTS = ("journal", "unmatched")


def run(*args) -> None:
    assert cli.main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    home = tmp_path_factory.mktemp("home")
    tables = DIMENSIONS | CLEAN_FACTS
    (home / "files").mkdir()
    for export in EXPORTS:
        (home / "files" / f"{export.source}-1.json").write_text(
            tables[export.table][0]["doc_text"]
        )
    for extract in EXTRACTS:
        for sheet in extract.sheets:
            rows = (
                [row.get(column) for column in extract.headings.values()]
                for row in tables[SOURCE_BY_SHEET[sheet]]
            )
            with open(home / "files" / f"{sheet}-1.csv", "w", newline="") as file:
                csv.writer(file).writerows([list(extract.headings), *rows])
    run("assemble", home / "files", home / "sources", "--strict")
    run("build", home / "sources", home / "warehouse", "--strict")
    return home


@pytest.fixture
def total_volume(home, capsys):
    def query_total_volume() -> float:
        capsys.readouterr()
        run("sql", home / "warehouse", "select sum(gbp_volume) from curated.edge")
        return float(capsys.readouterr().out.split("|")[3])

    return query_total_volume


@pytest.mark.parametrize(
    "name", sorted(set(cli.REPORTS) - {"flow-rank", *QUARANTINE_REPORTS, *FEED_REPORTS})
)
def test_reports_run_on_warehouse_tables(spark, home, tmp_path, name):
    run("report", home / "warehouse", name, "--output", tmp_path / "result")
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_inspection_commands_run_on_sources_and_network(home, capsys):
    run("profile", home / "sources", "keys")
    run("audit", home / "sources", home / "warehouse")
    run("drill", home / "warehouse")
    run("star-map", home / "warehouse", home / "map", "--month", "2025-07")
    assert "£120 · 2 txns · £6 fee" in capsys.readouterr().out


def test_failed_command_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["drill", str(tmp_path)]) == 1
    assert "curated.node has not been written" in capsys.readouterr().err


def test_corrections_and_feeds_propagate_to_network(spark, home, total_volume):
    def write_input(dir_name: str, table: str, rows: list[dict]):
        (home / dir_name).mkdir()
        pq.write_table(make_arrow_table(table, rows), home / dir_name / "1.parquet")
        return home / dir_name

    assert total_volume() == 135
    rate_gap_payment = payment(2, "deposit", "gap", 100.0, "EUR", "2025-08-15")
    payments_dir = write_input(
        "payments",
        "payment_feed",
        [
            payment(1, "deposit", "new", 1000.0),
            rate_gap_payment,
            payment(3, "fee", "stray"),
        ],
    )
    run("merge", home / "warehouse", payments_dir)
    assert total_volume() == 1135
    for name in QUARANTINE_REPORTS:
        run("report", home / "warehouse", name, "--output", home / name)
        quarantined_df = spark.read.parquet(str(home / name))
        assert_same_rows(
            quarantined_df.select("currency", "fact_count", "amount_ccy"),
            [("EUR", 1, 100.0)],
        )
    for name in FEED_REPORTS:
        run("report", home / "warehouse", name, "--output", home / name)
        assert spark.read.parquet(str(home / name)).count() == 1

    restated_dir = write_input(
        "again", "deposits", [transaction("T3", 9.0, day="2025-09-05")]
    )
    run("restate", home / "warehouse", "2025-09", restated_dir)
    assert total_volume() == 1136
    orphaned_company_dir = write_input(
        "later",
        "company_exports",
        [{"doc_id": 2, "doc_text": make_company_page(make_company("C2", "G9"))}],
    )
    run("refresh", home / "warehouse", "--companies", orphaned_company_dir)
    assert total_volume() == 1129

    run("build", home / "sources", home / "warehouse")
    late_rates_dir = write_input(
        "rates", "rate_feed", [rate_message(1, "2025-08-01", "2025-09-01", "0.6")]
    )
    run("live", home / "warehouse", payments_dir, late_rates_dir, "--batch-bytes", 1)
    assert total_volume() == 1195
    run("compact", home / "warehouse")
    run("unused", home / "warehouse")
    run("live", home / "warehouse", payments_dir, late_rates_dir)
    assert total_volume() == 1195
