"""Tests for the persisted rate index and for quarantined facts, both partitioned by month-currency cell."""

import random

import pytest

from flowledger import Drop, Warehouse
from flowledger.operators.facts import DEPOSITS, STREAMS
from flowledger.operators.rates import parse_rate_messages
from flowledger.plans import partial_builds, silver
from flowledger.plans.current_rates import (
    CURRENT_RATE_TABLE,
    CELL_METADATA_TABLE,
    load_current_rate_lookup,
    upsert_rates,
)
from flowledger.streaming.live import LateRateRepricingJob
from flowledger.streaming.rates import RateUpdates, reprice_facts
from tests.comparing import assert_same_rows
from tests.drops import (
    DIMENSIONS,
    make_document_rows,
    fee,
    ms,
    make_rate_document,
    rate_message,
    transaction,
    write_source_tables,
)
from tests.watching import track_replaced_partitions, count_input_rows

DAY_MS = 86_400_000
RATE_POINT_SCHEMA = "currency string, valid_from_ms bigint, valid_till_ms bigint, rate_id bigint, message_id bigint, rate double"


def test_incrementally_upserted_index_matches_latest_starting_point(
    spark, frame, tmp_path, either_size
):
    rng, july_ms = random.Random(8), ms("2025-07-01")

    def make_point(rate_id: int) -> tuple:
        start = rng.choice(
            [july_ms + rng.randrange(40) * 3 * DAY_MS] * 9
            + [-5 * DAY_MS, 2**62 + rate_id]
        )
        end = rng.choice(
            [start + days * DAY_MS for days in (-1, 0, 2, 70)] + [2**63 - 1]
        )
        return (
            rng.choice(["EUR", "EUR", "USD", "eur", "a/b"]),
            start,
            end,
            rate_id,
            rate_id,
            1.0,
        )

    points = list(map(make_point, range(90)))
    warehouse = Warehouse(spark, tmp_path / "out")
    partial_builds.build_rate_table(
        Drop(spark, write_source_tables(tmp_path / "in")), warehouse
    )
    for batch in (points[:70], points[70:89], points[89:]):
        upsert_rates(warehouse, frame(batch, RATE_POINT_SCHEMA))

    def find_effective_rate_id(currency: str, instant: int) -> int | None:
        candidates = [
            (start, rate_id, end)
            for code, start, end, rate_id, *_ in points
            if code == currency and start <= instant
        ]
        return (
            max(candidates)[1] if candidates and instant < max(candidates)[2] else None
        )

    instants = [
        -9 * DAY_MS,
        -DAY_MS,
        2**62 + 50,
        *(
            july_ms + day * DAY_MS - offset_ms
            for day in range(-2, 200)
            for offset_ms in (0, 1)
        ),
    ]
    facts = [
        (currency, instant)
        for currency in ("EUR", "USD", "eur", "a/b", "CHF")
        for instant in instants
    ]
    actual_df = load_current_rate_lookup(warehouse).match(
        frame(facts, "currency string, fx_instant_ms bigint"), "currency"
    )
    assert_same_rows(
        actual_df.select("currency", "fx_instant_ms", "fx_rate_id"),
        [(*fact, find_effective_rate_id(*fact)) for fact in facts],
    )


@pytest.fixture
def waiting(spark, tmp_path):
    """Build a warehouse whose non-GBP facts are quarantined for lack of a rate.

    Rates cover only the first day of four months. August has one EUR fee and one EUR deposit,
    and the many other fees fall in other month-currency cells.
    """
    month_starts = [ms(f"2025-{month:02}-01") for month in (7, 8, 9, 10)]
    series = {
        currency: [[1, start, start + DAY_MS, "2"] for start in month_starts]
        for currency in ("EUR", "USD")
    }
    other_cells = [
        ("USD", "2025-08-15"),
        ("EUR", "2025-07-15"),
        ("EUR", "2025-09-15"),
        ("GBP", "2025-08-15"),
    ] * 1000
    fees = [
        fee(f"F{i}", "T", currency=currency, day=day)
        for i, (currency, day) in enumerate(other_cells)
    ]
    facts = {
        "deposits": [transaction("T", 10.0, "EUR", "2025-08-15")],
        "fees": [*fees, fee("own", "T", 4.0, currency="EUR", day="2025-08-16")],
    }
    source = Drop(
        spark,
        write_source_tables(
            tmp_path / "in",
            rate_exports=make_document_rows(make_rate_document(series)),
            **facts,
        ),
    )
    return partial_builds.shape_and_rates(source, Warehouse(spark, tmp_path / "out"))


def test_late_rate_reads_and_rewrites_only_its_own_partition(
    spark, waiting, messages, tmp_path
):
    job = LateRateRepricingJob(waiting)
    job.apply(messages([rate_message(1, "2025-10-05", "2025-10-06", "3")], "rate_feed"))
    late_rate_df = messages(
        [rate_message(2, "2025-08-10", "2025-08-20", "0.5")], "rate_feed"
    )
    with track_replaced_partitions(waiting) as replaced_partitions:
        assert (
            count_input_rows(spark, lambda: job.apply(late_rate_df), tmp_path / "log")
            < 200
        )
    assert replaced_partitions == {
        CURRENT_RATE_TABLE: {"2025-08-EUR"},
        CELL_METADATA_TABLE: {""},
        "shape.deposit_quarantine": {"build-2025-08-EUR-gap"},
        "shape.fee_quarantine": {"build-2025-08-EUR-gap"},
    }
    released_df = silver.read_promoted(waiting, STREAMS).filter("currency != 'GBP'")
    assert_same_rows(
        released_df.select("fact_id", "gbp_amount"), [("T", 5.0), ("own", 2.0)]
    )
    assert silver.read_quarantined(waiting, STREAMS).count() == 3000


def test_rate_revision_reads_only_promoted_partitions_of_affected_months(
    spark, messages, tmp_path, monkeypatch
):
    deposits = [
        transaction(f"T{month}", 10.0, "EUR", f"2025-{month:02}-15")
        for month in (7, 9, 10, 11)
    ]
    source = Drop(
        spark, write_source_tables(tmp_path / "in", **DIMENSIONS, deposits=deposits)
    )
    warehouse = partial_builds.shape_and_rates(
        source, Warehouse(spark, tmp_path / "out")
    )
    partitions_read = set()

    def spy_read(table, slices=None):
        partitions_read.update(slices if table == DEPOSITS.promoted_table else ())
        return Warehouse.read(warehouse, table, slices)

    revision_df = parse_rate_messages(
        messages([rate_message(1, "2025-10-20", "2026-01-01", "2")], "rate_feed")
    )
    rate_updates = RateUpdates(revision_df, upsert_rates(warehouse, revision_df))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "read", spy_read)
        reprice_facts(warehouse, rate_updates, only_waiting=False)
    assert partitions_read == {"build-2025-10", "build-2025-11"}
    priced_df = warehouse.read(DEPOSITS.promoted_table).select(
        "transaction_id", "gbp_amount"
    )
    assert_same_rows(priced_df, [("T7", 5.0), ("T9", 8.0), ("T10", 8.0), ("T11", 20.0)])
