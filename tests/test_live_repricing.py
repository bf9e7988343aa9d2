"""Tests for the shuffle cost of a rate revision after many facts have been ingested from the feed."""

from pyspark.sql.functions import lit

from flowledger import Drop, Warehouse
from flowledger.operators.facts import FEED, price_facts
from flowledger.operators.rates import parse_rate_messages
from flowledger.plans import lots, partial_builds, silver
from flowledger.plans.current_rates import load_current_rate_lookup, upsert_rates
from flowledger.sources.scratch import spool
from flowledger.streaming.rates import RateUpdates, reprice_facts
from tests.comparing import assert_same_rows
from tests.drops import DIMENSIONS, payment, rate_message, write_source_tables
from tests.watching import count_shuffled_rows


def test_repricing_large_partition_does_not_shuffle_unchanged_facts(
    spark, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr(lots, "ONE_FILE_ROWS", 100)
    drop = Drop(spark, write_source_tables(tmp_path / "in", **DIMENSIONS))
    warehouse = partial_builds.build_rate_table(
        drop, Warehouse(spark, tmp_path / "out")
    )
    deposit_dates = {
        "revised": "2025-07-10",
        "withdrawn": "2025-07-25",
        "released": "2025-08-05",
        "waiting": "2025-08-25",
    }
    payments = [
        payment(i, "deposit", key, 10.0, "EUR", day)
        for i, (key, day) in enumerate(deposit_dates.items())
    ]
    payments += [
        payment(i, "fee", key, 1.0)
        for i, key in enumerate([*deposit_dates, *map(str, range(2000))], 10)
    ]
    priced_df = spool(
        lots.assign_partition(
            price_facts(
                messages(payments), FEED.layout, load_current_rate_lookup(warehouse)
            ),
            lit("payments-0"),
        )
    )
    warehouse.write(
        FEED.promoted_table,
        silver.select_promoted_rows(priced_df, FEED),
        lots.BY_PARTITION,
    )
    warehouse.write(
        FEED.quarantine_table,
        silver.select_quarantined_rows(priced_df, FEED),
        lots.BY_PARTITION,
    )

    late_rates = [
        rate_message(1, "2025-07-01", "2025-07-20", "2"),
        rate_message(2, "2025-08-01", "2025-08-20", "3"),
    ]
    revision_df = parse_rate_messages(messages(late_rates, "rate_feed"))
    rate_updates = RateUpdates(revision_df, upsert_rates(warehouse, revision_df))
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: reprice_facts(warehouse, rate_updates, only_waiting=False),
        tmp_path / "log",
    )

    promoted_df = warehouse.read(FEED.promoted_table).select(
        "fact_kind", "fact_id", "gbp_amount"
    )
    expected_fees = [
        ("fee", row["fact_id"], 1.0) for row in payments[len(deposit_dates) :]
    ]
    assert_same_rows(
        promoted_df,
        [("deposit", "revised", 20.0), ("deposit", "released", 30.0), *expected_fees],
    )
    assert_same_rows(
        warehouse.read(FEED.quarantine_table).select("fact_id"),
        [("withdrawn",), ("waiting",)],
    )
    assert shuffled_row_count < 100
