"""Tests that a feed job gives the same results whether it scans stored facts or uses its keyed state."""

from flowledger import Drop, Warehouse, build_warehouse
from flowledger.operators import joins
from flowledger.plans.change_log import ChangeLog
from flowledger.streaming import live
from tests import test_feeds
from tests.comparing import assert_same_rows
from tests.drops import DIMENSIONS, fee, payment, transaction, write_source_tables
from tests.test_feeds import JULY, read_flows

SCAN_LIMIT = "flowledger.streaming.memory.SCANNED_PER_MESSAGE"


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "if(id = 0, null, md5(string(id))) as key"
    )
    keys_df = df.filter("id < 1000").select("key")
    matched_ids = {
        row.id for row in joins.apply_bloom_filter(df, keys_df, 1000).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 2000
    monkeypatch.setattr(joins, "MOST_SIEVE_WORDS", 32)
    assert (
        joins.apply_bloom_filter(df, keys_df, 1000).filter("id < 1000").count() == 1000
    )


def test_large_scheduled_run_defers_state_bootstrap_to_first_small_run(
    spark, messages, tmp_path, monkeypatch
):
    facts = {
        "deposits": [transaction("T", 100.0), transaction("held", None)],
        "fees": [fee("F", "A", 2.0)],
    }
    warehouse = Warehouse(spark, tmp_path / "out")
    build_warehouse(
        Drop(spark, write_source_tables(tmp_path / "in", **DIMENSIONS, **facts)),
        warehouse,
    )
    payments = [
        payment(1, "deposit", "held", 999.0),
        payment(2, "deposit", "A", 10.0),
        payment(3, "fee", "G", 1.0, link_id="T"),
    ]
    payments += [
        payment(4, "fee", "early", 4.0, link_id="B"),
        payment(5, "deposit", "B", 20.0),
    ]
    payments += [
        payment(6, "deposit", "A", 999.0),
        payment(7, "deposit", "T", 999.0),
        payment(8, "fee", "H", 8.0, link_id="A"),
    ]
    job = live.FlowUpsertJob(warehouse)

    job.catch_up(messages(payments), up_to=4)
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 110.0, 2, 3.0)])
    assert ChangeLog.of(warehouse) is None

    monkeypatch.setattr(SCAN_LIMIT, 1)
    job.catch_up(messages(payments))
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 130.0, 3, 15.0)])
    assert ChangeLog.of(warehouse) is not None


def test_keyed_state_matches_stored_facts_after_repairs(
    spark, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr(SCAN_LIMIT, 0)
    test_feeds.test_repairs_to_a_fed_warehouse_neither_double_nor_skip_nor_replay_the_feed(
        spark, messages, tmp_path
    )


def test_keyed_state_matches_stored_facts_after_restarts_and_rebuilds(
    spark, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr(SCAN_LIMIT, 0)
    test_feeds.test_timer_runs_and_late_rates_continue_a_built_warehouse(
        spark, messages, tmp_path
    )
