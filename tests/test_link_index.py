"""The index through which repriced facts find their partners. All facts here are made up for the tests."""

import math
import random
from hashlib import md5

import pytest

from flowledger import Drop, Warehouse
from flowledger.operators.facts import FEED
from flowledger.operators.flows import (
    FACT_COLUMNS,
    attribute_facts,
    aggregate_money_flows,
)
from flowledger.plans import gold, lots, partial_builds, silver
from flowledger.plans.build import reset_feed_state
from flowledger.plans.publishing import publish_network
from flowledger.settings import Settings
from flowledger.streaming import link_index
from flowledger.streaming.link_index import (
    LINK_KEY,
    LINK_INDEX_TABLE,
    LinkIndex,
    lookup_candidate_facts,
    with_link_key,
)
from flowledger.streaming.live import LateRateRepricingJob
from tests.comparing import assert_same_rows
from tests.drops import (
    DIMENSIONS,
    fee,
    payment,
    rate_message,
    transaction,
    write_source_tables,
)
from tests.watching import count_input_rows

LINK_SCHEMA = "txn_id string, txn_stream string, is_fee boolean"


def md5_hex(value: object) -> str:
    return md5(str(value).encode()).hexdigest()


def write_promoted_facts(warehouse: Warehouse, facts_df, partition: str) -> None:
    promoted_df = facts_df.selectExpr(
        "*", "amount_ccy as gbp_amount", f"'{partition}' as lot"
    )
    warehouse.write(
        FEED.promoted_table, promoted_df.coalesce(2), lots.BY_PARTITION, [partition]
    )


def lookup_facts_by_index(warehouse: Warehouse, links_df) -> list:
    with lookup_candidate_facts(warehouse, links_df) as candidates_df:
        return candidates_df.collect()


def lookup_facts_by_full_scan(warehouse: Warehouse, links_df):
    return (
        with_link_key(silver.read_promoted(warehouse, [FEED]))
        .join(links_df, list(LINK_KEY), "left_semi")
        .select(*FACT_COLUMNS)
    )


def test_index_lookup_matches_full_scan_as_partitions_are_added_and_replaced(
    spark, frame, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr(link_index, "PAGE_ENTRIES", 1)
    monkeypatch.setattr(link_index, "HASHES_PER_LIST", 2)
    rng = random.Random(3)
    warehouse = Warehouse(spark, tmp_path / "a folder")
    ids = ["", "é'", "T1", "T2"]
    links_df = frame(
        [("", "deposit", True), ("é'", "deposit", False), ("T1", "withdrawal", True)]
        * 2,
        LINK_SCHEMA,
    )
    for partition, num_rows in [
        ("first", 200),
        ("second", 20),
        ("third", 20),
        ("second", 2),
        ("first", 30),
        ("third", 0),
    ]:
        facts = [
            payment(
                i,
                kind,
                rng.choice(ids),
                rng.random(),
                link_id=rng.choice([*ids, None]),
                fee_type=fee_type,
            )
            for i, kind in enumerate(
                rng.choices(["deposit", "withdrawal", "fee"], k=num_rows)
            )
            for fee_type in rng.sample(["Deposit", "Withdrawal", None], 1)
        ]
        write_promoted_facts(warehouse, messages(facts), partition)
        assert_same_rows(
            lookup_facts_by_full_scan(warehouse, links_df),
            lookup_facts_by_index(warehouse, links_df),
        )
        assert (
            warehouse.stored(LINK_INDEX_TABLE).slices == set(LinkIndex(warehouse).runs)
            and len(LinkIndex(warehouse).runs) < 3
        )
    reset_feed_state(warehouse)
    assert not warehouse.has(LINK_INDEX_TABLE) and not LinkIndex(warehouse).runs


def test_large_lookup_reads_at_most_one_page_per_link_and_skips_bulk_payment_fees(
    spark, frame, messages, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "out")
    num_links = 2000
    facts_df = messages(
        [payment(0, "deposit", "T"), payment(1, "fee", "F", link_id=md5_hex("T1"))]
    )
    exploded_df = facts_df.selectExpr("*", "explode(sequence(1, 600000)) as n")
    write_promoted_facts(
        warehouse,
        exploded_df.selectExpr("* except (fact_id, n)", "md5(fact_id || n) as fact_id"),
        "history",
    )
    links_df = frame(
        [(md5_hex(f"T{i + 1}"), "deposit", False) for i in range(num_links)],
        LINK_SCHEMA,
    )
    assert_same_rows(
        lookup_facts_by_full_scan(warehouse, links_df),
        lookup_facts_by_index(warehouse, links_df),
    )
    assert (
        count_input_rows(
            spark, lambda: lookup_facts_by_index(warehouse, links_df), tmp_path / "log"
        )
        <= num_links * link_index.PAGE_ENTRIES
    )
    with lookup_candidate_facts(
        warehouse, frame([(md5_hex("T1"), "deposit", True)], LINK_SCHEMA)
    ) as bulk_fees_df:
        assert bulk_fees_df.count() == 600_000
    monkeypatch.setattr(link_index, "MOST_LINKS", num_links - 1)
    with lookup_candidate_facts(warehouse, links_df) as all_facts_df:
        assert all_facts_df.count() == 1_200_000


@pytest.fixture
def built(spark, tmp_path):
    """Build a warehouse of about 60,000 facts with hashed IDs. Ten deposits and ten fees lack an August EUR rate."""
    txn_ids = [md5_hex(i) for i in range(30_000)]
    deposits = [transaction(key, 1.0) for key in txn_ids[10:]]
    deposits += [transaction(key, 10.0, "EUR", "2025-08-15") for key in txn_ids[:10]]
    fees = [fee(md5_hex(key), key) for key in txn_ids]
    fees += [
        fee(f"late {key}", key, 4.0, currency="EUR", day="2025-08-16")
        for key in txn_ids[5:15]
    ]
    drop = Drop(
        spark,
        write_source_tables(
            tmp_path / "in", **DIMENSIONS, deposits=deposits, fees=fees
        ),
    )
    warehouse = partial_builds.build_entity_table(
        drop, partial_builds.shape_and_rates(drop, Warehouse(spark, tmp_path / "out"))
    )
    gold.rebuild_flows(warehouse, Settings())
    publish_network(warehouse, Settings())
    return warehouse


def test_late_rate_updates_network_without_scanning_history(
    spark, built, messages, tmp_path
):
    job = LateRateRepricingJob(built)
    job.apply(messages([rate_message(1, "2025-08-10", "2025-08-20", "3")], "rate_feed"))
    revision_df = messages(
        [rate_message(2, "2025-08-10", "2025-08-20", "0.5")], "rate_feed"
    )
    assert (
        count_input_rows(spark, lambda: job.apply(revision_df), tmp_path / "log") < 5000
    )
    promoted_df = silver.read_promoted(built, silver.get_priced_streams(built))
    inputs = (
        promoted_df.filter("stream != 'fee'"),
        promoted_df.filter("stream = 'fee'"),
        gold.read_entities(built),
    )
    assert_same_rows(built.read(gold.FLOW_TABLE), aggregate_money_flows(*inputs))
    assert (
        gold.read_unmatched(built).isEmpty()
        and attribute_facts(*inputs).unmatched.isEmpty()
    )
    assert (
        math.fsum(
            edge.gbp_fee_revenue for edge in built.read(gold.EDGE_TABLE).collect()
        )
        == 30_020
    )
