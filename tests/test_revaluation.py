"""Tests that revaluation rechecks only previously flagged ids for duplicates, since new rates never change an id."""

from flowledger import Drop, Warehouse
from flowledger.operators import keys
from flowledger.operators.facts import DEPOSITS
from flowledger.plans.build import build_warehouse
from flowledger.plans.revaluation import revalue
from tests.comparing import assert_same_rows
from tests.drops import DIMENSIONS, rate_message, transaction, write_source_tables


def test_revaluation_rechecks_only_flagged_ids_with_same_outcome(
    spark, tmp_path, monkeypatch
):
    flagged_rows = [("copied", 10.0)] * 3 + [
        ("clash", 1.0),
        ("clash", 2.0),
        ("clash", 2.0),
        (None, 4.0),
    ]
    unique_rows = [(f"T{i}", 1.0) for i in range(200)]
    deposits = [
        transaction(txn_id, amount, "EUR")
        for txn_id, amount in flagged_rows + unique_rows
    ]
    revision = [rate_message(1, "2025-07-01", "2025-08-01", "2")]
    source = Drop(
        spark,
        write_source_tables(
            tmp_path / "in", **DIMENSIONS, deposits=deposits, rate_feed=revision
        ),
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    build_warehouse(source, warehouse)
    snapshot = warehouse.snapshot()
    checked_counts = []
    original_check = keys._doubtful_hashes
    monkeypatch.setattr(
        keys,
        "_doubtful_hashes",
        lambda df, by: checked_counts.append(df.count()) or original_check(df, by),
    )
    revalue(warehouse, source.table("rate_feed"))
    promoted_df = warehouse.read(DEPOSITS.promoted_table).select(
        "transaction_id", "gbp_amount"
    )
    assert_same_rows(
        promoted_df, [("copied", 20.0), *((txn_id, 2.0) for txn_id, _ in unique_rows)]
    )
    for table in (DEPOSITS.quarantine_table, DEPOSITS.dropped_table):
        assert_same_rows(warehouse.read(table), snapshot.read(table))
    assert len(checked_counts) == 3 and sum(checked_counts) < 10
