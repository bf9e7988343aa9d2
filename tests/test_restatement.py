"""Tests that restating a month recomputes only the flows affected by changed transactions."""

from unittest.mock import Mock

from flowledger import Drop, Warehouse, build_warehouse, restate_month
from flowledger.operators import flows
from flowledger.operators.facts import DEPOSITS
from flowledger.plans import gold
from flowledger.plans.accounting import read_audit_reports
from flowledger.streaming.payments import PricingJob
from flowledger.streaming.rates import RateRefreshJob
from tests.comparing import assert_same_rows
from tests.drops import (
    DIMENSIONS,
    fee,
    payment,
    rate_message,
    transaction,
    write_source_tables,
)


def september_transaction(txn_id: str, amount: float, **overrides) -> dict:
    return transaction(txn_id, amount, day="2025-09-09", **overrides)


def build_test_warehouse(spark, base_dir, **tables) -> Warehouse:
    warehouse = Warehouse(spark, base_dir / "out")
    build_warehouse(
        Drop(spark, write_source_tables(base_dir / "in", **DIMENSIONS, **tables)),
        warehouse,
    )
    return warehouse


def read_flows(warehouse: Warehouse):
    return warehouse.read(gold.EDGE_TABLE).selectExpr(
        "focal_company_id", "month(month)", "direction", *flows.MEASURES
    )


def test_only_accounts_with_changed_transactions_are_reattributed(
    spark, messages, tmp_path, monkeypatch, either_size
):
    unchanged = [
        september_transaction("same", 1.0, company="C2"),
        september_transaction("stranger", 3.0, company="C9"),
    ]
    july_deposits = [
        transaction("taken", 2.0),
        transaction("beside", 4.0),
        transaction("apart", 8.0, company="C2"),
    ]
    july_deposits += [transaction("euros", 10.0, "EUR", company="C3")]
    warehouse = build_test_warehouse(
        spark,
        tmp_path,
        deposits=[
            *july_deposits,
            *unchanged,
            september_transaction("gone", 16.0),
            september_transaction("nobody's", 5.0, company=None),
        ],
        withdrawals=[september_transaction("gone", 32.0)],
        fees=[
            fee(f"F-{txn_id}", txn_id)
            for txn_id in ("same", "taken", "beside", "gone", "stranger")
        ],
    )
    RateRefreshJob(warehouse).apply(
        messages([rate_message(1, "2025-07-01", "2025-08-01", "0.7")], "rate_feed")
    )
    monkeypatch.setattr(flows, "attribute_facts", Mock(wraps=flows.attribute_facts))
    restated = [
        *unchanged,
        september_transaction("taken", 64.0),
        september_transaction("new", 128.0),
        september_transaction("nobody's", 6.0, company=None),
    ]
    run_id = restate_month(
        warehouse, DEPOSITS, "2025-09", messages(restated, "deposits")
    )

    assert_same_rows(
        read_flows(warehouse),
        [
            ("C1", 7, "inflow", 4.0, 1, 1.0),
            ("C2", 7, "inflow", 8.0, 1, 0.0),
            ("C3", 7, "inflow", 7.0, 1, 0.0),
            ("C1", 9, "inflow", 128.0, 1, 0.0),
            ("C2", 9, "inflow", 1.0, 1, 1.0),
            ("C1", 9, "outflow", 32.0, 1, 0.0),
        ],
    )
    assert_same_rows(
        gold.read_unmatched(warehouse).select("fact_id", "gbp_amount", "reason"),
        [
            ("stranger", 3.0, "unknown_company"),
            ("nobody's", 6.0, "unknown_company"),
            ("F-stranger", 1.0, "transaction_unmatched"),
            ("F-taken", 1.0, "no_transaction"),
            ("F-gone", 1.0, "no_transaction"),
        ],
    )
    report_df = read_audit_reports(warehouse, run_id).filter(
        f"stage = 'gold.{gold.FLOW_TABLE}'"
    )
    assert_same_rows(
        report_df.select("rows_in", "rows_out", "quarantined"), [(8, 6, 2)]
    )
    reattributed_df = flows.attribute_facts.call_args.args[0]
    assert_same_rows(
        reattributed_df.select("fact_id"), zip(["beside", "euros", "new", "nobody's"])
    )


def test_restatement_includes_priced_but_unposted_feed_facts(spark, messages, tmp_path):
    warehouse = build_test_warehouse(
        spark, tmp_path, deposits=[september_transaction("A", 1.0)]
    )
    PricingJob(warehouse).apply(
        messages(
            [payment(1, "withdrawal", "B", 2.0, occurred="2025-09-01", dc_id="C2")]
        )
    )
    restate_month(
        warehouse,
        DEPOSITS,
        "2025-09",
        messages([september_transaction("A", 4.0)], "deposits"),
    )
    assert_same_rows(
        read_flows(warehouse),
        [("C1", 9, "inflow", 4.0, 1, 0.0), ("C2", 9, "outflow", 2.0, 1, 0.0)],
    )
