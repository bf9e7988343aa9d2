"""Tests for distinguishing new facts from resent duplicates in a micro-batch."""

from pathlib import Path

from flowledger import Warehouse
from flowledger.session import get_checkpoint_dir
from flowledger.streaming.payments import IngestionJob
from tests.comparing import assert_same_rows
from tests.drops import payment
from tests.watching import count_shuffled_rows


def test_batch_too_large_to_broadcast_is_classified_without_shuffle_join(
    spark, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowledger.operators.joins.BROADCAST_BYTE_LIMIT", 10_000)
    valid_payments = [payment(i, "deposit", f"T{i}") for i in range(1000)]
    edge_cases = [
        payment(1000, "deposit", "T1"),
        payment(1001, "fee", "T1"),
        payment(1002, "fee", None),
        payment(None, "fee", "F"),
    ]
    outcomes, shuffled_row_counts = [], []

    class SpyIngestionJob(IngestionJob):
        def handle(self, batch):
            def collect_outcomes() -> None:
                outcomes.extend(
                    self.classified(batch).select("message_id", "outcome").collect()
                )

            shuffled_row_counts.append(
                count_shuffled_rows(spark, collect_outcomes, tmp_path / "log")
            )

    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    spools_before = set(checkpoint_dir.glob("spool-*"))
    SpyIngestionJob(Warehouse(spark, tmp_path / "out")).apply(
        messages([*valid_payments, valid_payments[0], *edge_cases])
    )
    expected = [
        (1000, "resent"),
        (1001, "accepted"),
        (1002, "rejected"),
        (None, "resent"),
    ]
    assert_same_rows(outcomes, [*((i, "accepted") for i in range(1000)), *expected])
    assert shuffled_row_counts[0] < 2100
    assert set(checkpoint_dir.glob("spool-*")) == spools_before


def test_deduplication_shuffles_only_conflicting_messages(spark, messages, tmp_path):
    valid_payments = [payment(i, "deposit", f"T{i}") for i in range(1000)]
    edge_cases = [
        payment(1000, "deposit", "T1"),
        payment(1001, "heartbeat", "T1"),
        payment(1002, None, None),
    ]
    edge_cases += [payment(1003, "fee", None), payment(None, "fee", "F")]
    outcomes, shuffled_row_counts = [], []

    class SpyIngestionJob(IngestionJob):
        def handle(self, batch):
            classified_df = self.classify(batch).select("message_id", "outcome")
            shuffled_row_counts.append(
                count_shuffled_rows(
                    spark,
                    lambda: outcomes.extend(classified_df.collect()),
                    tmp_path / "log",
                )
            )

    SpyIngestionJob(Warehouse(spark, tmp_path / "out")).apply(
        messages([*valid_payments, valid_payments[0], *edge_cases, *edge_cases])
    )
    expected = [
        (1000, "resent"),
        (1001, "rejected"),
        (1002, "rejected"),
        (1003, "rejected"),
        (None, "resent"),
    ]
    assert_same_rows(outcomes, [*((i, "accepted") for i in range(1000)), *expected])
    assert shuffled_row_counts[0] < 200
