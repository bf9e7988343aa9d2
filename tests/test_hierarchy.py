"""Tests for refreshing a built warehouse's hierarchy from later company and group exports."""

from datetime import date
from unittest.mock import Mock

import pytest

from flowledger import Drop, Warehouse, build_warehouse, refresh_hierarchy
from flowledger.errors import UnpublishedTableError
from flowledger.operators.flows import MEASURES
from flowledger.plans import gold, hierarchy
from flowledger.sources.documents import COMPANIES, GROUPS
from flowledger.streaming.live import FlowUpsertJob, reconcile_network
from tests.comparing import assert_same_rows
from tests.drops import (
    DIMENSIONS,
    make_company,
    make_company_page,
    fee,
    group,
    make_group_page,
    payment,
    transaction,
    write_source_tables,
)
from tests.watching import track_replaced_partitions

JULY = date(2025, 7, 1)
PAGE_SCHEMA = "doc_id bigint, doc_text string"
# C4 and G3 are not exported yet, so P4 is a standalone counterparty and the deposit 'waits' is unmatched.
TABLES = DIMENSIONS | {
    "counterparties": [
        *DIMENSIONS["counterparties"],
        {"cp_id": "P4", "dc_id": "C4"},
        {"cp_id": "G3"},
    ],
    "deposits": [
        transaction("stays", 1.0),
        transaction("follows", 2.0, company="C2"),
        transaction("waits", 4.0, company="C4"),
        transaction("merges", 8.0, party="P4"),
        transaction("shares", 16.0, party="P2"),
        transaction("breaks", 32.0, party="G3"),
    ],
    "fees": [fee("F1", "waits", 0.5), fee("F2", "breaks", 0.25), fee("F3", "nothing")],
    "payment_feed": [
        payment(1, "deposit", "fed", 64.0, dc_id="C4"),
        payment(2, "fee", "F4", 3.0, link_id="fed"),
    ],
}


def read_flows(warehouse: Warehouse):
    return warehouse.read(gold.EDGE_TABLE).select(
        "focal_group_id", "focal_company_name", "counterpart_id", *MEASURES
    )


def test_refresh_reattributes_flows_and_feed_resumes(
    spark, frame, tmp_path, either_size
):
    drop = Drop(spark, write_source_tables(tmp_path / "in", **TABLES))
    warehouse = Warehouse(spark, tmp_path / "out")
    build_warehouse(drop, warehouse)
    FlowUpsertJob(warehouse).catch_up(drop.table("payment_feed"), up_to=1)
    updated_companies = make_company_page(
        make_company("C2", "G2", "Moved"),
        make_company("C4", "G2", "New"),
        make_company(None, "G1"),
    )
    exports = {
        COMPANIES: frame(
            [(1, "read before"), (2, updated_companies), (3, "{")], PAGE_SCHEMA
        ),
        GROUPS: frame([(2, make_group_page(group("G3")))], PAGE_SCHEMA),
    }
    with track_replaced_partitions(warehouse) as replaced:
        assert refresh_hierarchy(warehouse, exports)
    assert not [
        table
        for table in replaced
        if any(fact in table for fact in ("deposit", "withdrawal", "fee"))
    ]
    assert_same_rows(
        gold.read_unmatched(warehouse).select("fact_id", "reason"),
        [
            ("breaks", "unknown_counterparty"),
            ("F2", "transaction_unmatched"),
            ("F3", "no_transaction"),
        ],
    )
    excluded_df = warehouse.read("core.company_set_aside").select("dc_id", "reason")
    assert_same_rows(excluded_df, [("C2", "superseded"), (None, "missing_id")])
    assert_same_rows(
        warehouse.read("core.company_rejected_document").select("doc_id"), [(3,)]
    )

    manifest_before = warehouse.manifest()
    assert (
        refresh_hierarchy(warehouse, exports) is None
        and warehouse.manifest() == manifest_before
    )

    FlowUpsertJob(warehouse).catch_up(drop.table("payment_feed"))
    assert_same_rows(
        read_flows(warehouse),
        [
            ("G1", "One Ltd", "P1", 1.0, 1, 0.0),
            ("G2", "Moved", "P1", 2.0, 1, 0.0),
            ("G2", "New", "P1", 68.0, 2, 3.5),
            ("G1", "One Ltd", "G2", 24.0, 2, 0.0),
        ],
    )
    assert_same_rows(
        warehouse.read(gold.NODE_TABLE).select("node_id"), [("G1",), ("G2",), ("P1",)]
    )
    reconcile_network(warehouse)


@pytest.mark.parametrize(
    ("arriving", "count", "picks_out"), [("C4", 9, False), ("C5", 1, True)]
)
def test_without_broadcasts_affected_facts_are_spooled_only_if_they_are_a_small_fraction(
    spark,
    frame,
    tmp_path,
    nothing_fits_a_broadcast,
    monkeypatch,
    arriving,
    count,
    picks_out,
):
    company_by_txn = {
        f"T{i}": company_id for i, company_id in enumerate(["C1", "C5", *["C4"] * 9])
    }
    deposits = [
        transaction(key, 2.0, company=company_id)
        for key, company_id in company_by_txn.items()
    ]
    sources = write_source_tables(
        tmp_path / "in",
        **DIMENSIONS,
        deposits=deposits,
        fees=[fee(f"F{key}", key) for key in company_by_txn],
    )
    build_warehouse(
        Drop(spark, sources), warehouse := Warehouse(spark, tmp_path / "out")
    )
    monkeypatch.setattr(hierarchy, "spool", Mock(wraps=hierarchy.spool))
    refresh_hierarchy(
        warehouse,
        {
            COMPANIES: frame(
                [(2, make_company_page(make_company(arriving, "G2", "New")))],
                PAGE_SCHEMA,
            )
        },
    )
    expected_flows = [
        ("G1", "One Ltd", "P1", 2.0, 1, 1.0),
        ("G2", "New", "P1", 2.0 * count, count, 1.0 * count),
    ]
    assert_same_rows(read_flows(warehouse), expected_flows)
    expected_unmatched = [("unknown_company",), ("transaction_unmatched",)] * (
        10 - count
    )
    assert_same_rows(
        gold.read_unmatched(warehouse).select("reason"), expected_unmatched
    )
    assert hierarchy.spool.called == picks_out


def test_refresh_requires_built_warehouse(spark):
    with pytest.raises(UnpublishedTableError):
        refresh_hierarchy(Warehouse(spark), {})
