import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, expr, md5, udf

from flowledger import (
    Drop,
    Settings,
    Warehouse,
    build_warehouse,
    restate_month,
    revalue,
)
from flowledger.errors import DataQualityError, InjectedFailure, ReconciliationError
from flowledger.interruptions import FaultInjectingJob, FaultInjectingWarehouse
from flowledger.operators import flows, network
from flowledger.operators.facts import DEPOSITS, FEED
from flowledger.operators.flows import MEASURES
from flowledger.plans import gold, month_totals, partial_builds, silver
from flowledger.plans.current_rates import CURRENT_RATE_TABLE
from flowledger.queries import feeds
from flowledger.reports.audits import reconcile_layers, check_network_integrity
from flowledger.reports.reconciliation import reconcile_by_month
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import spool
from flowledger.streaming import compaction, live, payments, postings, rates, upsert
from flowledger.streaming.inbox import compute_arrival_boundaries, read_inbox
from tests.comparing import assert_same_rows
from tests.drops import (
    DIMENSIONS,
    make_arrow_table,
    parse_timestamp,
    make_document_rows,
    fee,
    ms,
    payment,
    make_rate_document,
    rate_message,
    transaction,
    write_source_tables,
)
from tests.watching import track_replaced_partitions, count_input_rows

JULY, AUGUST, SEPTEMBER = (date(2025, month, 1) for month in (7, 8, 9))


@pytest.fixture(scope="module")
def dimensions(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("dimensions")
    drop = Drop(spark, write_source_tables(base_dir / "drop", **DIMENSIONS))
    warehouse = Warehouse(spark, base_dir / "warehouse")
    return partial_builds.build_entity_table(
        drop, partial_builds.build_rate_table(drop, warehouse)
    )


@pytest.fixture
def warehouse(spark, dimensions, tmp_path):
    """Return a warehouse with the rate and entity tables built but no facts loaded."""
    return Warehouse(spark, shutil.copytree(dimensions.root, tmp_path / "warehouse"))


@pytest.fixture
def both(messages):
    return lambda paid=(), published=(): live.combine_feeds(
        messages(paid), messages(published, "rate_feed")
    )


def read_flows(warehouse: Warehouse):
    return warehouse.read(gold.EDGE_TABLE).select("counterpart_id", "month", *MEASURES)


def read_unmatched_fact_ids(warehouse: Warehouse) -> set[str]:
    return {row.fact_id for row in gold.read_unmatched(warehouse).collect()}


def test_redelivered_messages_are_deduplicated_across_batches(
    warehouse, messages, either_size
):
    first_batch = [
        payment(1, "deposit", "A", 5.0),
        payment(2, "heartbeat", "A"),
        payment(3, "deposit", "A", 6.0),
    ]
    second_batch = [
        *first_batch,
        payment(4, "deposit", "A", 7.0),
        *[payment(5, "fee", "A", 1.0, occurred=None)] * 2,
    ]
    for job in (payments.LandingJob(warehouse), payments.PricingJob(warehouse)):
        for batch in (first_batch, second_batch, []):
            job.apply(messages(batch))
    assert_same_rows(
        warehouse.read(payments.RAW_MESSAGE_TABLE).select("message_id"),
        [(message_id,) for message_id in range(1, 6)],
    )
    assert_same_rows(
        payments.read_ledger(warehouse),
        [
            ("deposit", "promoted", 1, 5.0),
            ("deposit", "resent", 2, None),
            ("unknown", "rejected", 1, None),
            ("fee", "fx_missing_instant", 1, None),
        ],
    )


def test_fees_match_transactions_in_either_order_without_rewriting_other_months(
    warehouse, messages, either_size
):
    job = live.FlowUpsertJob(warehouse)
    early_fee = payment(2, "fee", "F1", 2.0, link_id="B", occurred="2025-09-01")
    job.apply(messages([payment(1, "deposit", "A", 10.0), early_fee]))
    assert read_unmatched_fact_ids(warehouse) == {"F1"}

    with track_replaced_partitions(warehouse) as replaced:
        job.apply(
            messages(
                [
                    payment(
                        3,
                        "deposit",
                        "B",
                        20.0,
                        occurred="2025-08-01",
                        counterparty_id="P2",
                    )
                ]
            )
        )
    assert read_unmatched_fact_ids(warehouse) == set()
    assert not replaced

    late_fees = [
        payment(4, "fee", "F2", 3.0, link_id="A"),
        payment(5, "fee", "F3", link_id="A", fee_type="Withdrawal"),
    ]
    for _ in range(2):
        job.apply(
            messages([*late_fees, payment(6, "deposit", "A2", -4.0, corrects_id="A")])
        )
    assert_same_rows(
        read_flows(warehouse), [("P1", JULY, 6.0, 2, 3.0), ("G2", AUGUST, 20.0, 1, 2.0)]
    )
    assert read_unmatched_fact_ids(warehouse) == {"F3"}
    live.reconcile_network(warehouse)


def test_related_facts_of_new_fee_include_its_transaction_but_not_sibling_fees(
    messages,
):
    def make_priced_facts(*rows: dict):
        return FEED.conform(messages(rows)).selectExpr("*", "amount_ccy as gbp_amount")

    bulk_fees = [
        payment(message_id, "fee", f"F{message_id}", link_id="bulk")
        for message_id in range(50)
    ]
    stored_df = make_priced_facts(
        payment(50, "deposit", "bulk"),
        *bulk_fees,
        payment(51, "fee", "early", link_id="new"),
    )
    incoming_df = make_priced_facts(
        payment(52, "fee", "late", link_id="bulk"), payment(53, "deposit", "new")
    )
    related_df = upsert.get_related_facts(
        [upsert.FactChanges.of(incoming_df, size=1000)], [stored_df]
    )
    assert sorted(row.fact_id for row in related_df.collect()) == [
        "bulk",
        "early",
        "late",
        "new",
    ]


def test_late_rates_atomically_promote_reprice_and_retract_facts(warehouse, both):
    in_rate_gap = {"currency": "EUR", "occurred": "2025-08-15"}
    job = live.LiveWarehouseJob(warehouse)
    initial_payments = [
        payment(1, "deposit", "A", 10.0),
        payment(2, "deposit", "B", 100.0, counterparty_id="P2", **in_rate_gap),
        payment(3, "fee", "FB", 2.0, link_id="B"),
        payment(4, "fee", "FA", 10.0, link_id="A", **in_rate_gap),
        payment(5, "deposit", "blank", None, **in_rate_gap),
    ]
    job.apply(both(initial_payments))
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 10.0, 1, 0.0)])

    august_rate = rate_message(1, "2025-08-01", "2025-09-01", "0.6")
    manifest_before = warehouse.manifest()
    late_rate_batch = both(
        [payment(6, "fee", "FB2", 5.0, link_id="B", **in_rate_gap)], [august_rate]
    )
    for failing_job in (
        live.LiveWarehouseJob(FaultInjectingWarehouse(warehouse, FEED.promoted_table)),
        FaultInjectingJob(job, 1),
    ):
        with pytest.raises(InjectedFailure):
            failing_job.apply(late_rate_batch)
        assert warehouse.manifest() == manifest_before
    job.apply(late_rate_batch)
    assert_same_rows(
        read_flows(warehouse),
        [("P1", JULY, 10.0, 1, 6.0), ("G2", AUGUST, 60.0, 1, 5.0)],
    )
    quarantined_df = warehouse.read(FEED.quarantine_table)
    assert_same_rows(
        quarantined_df.select("fact_id", "quarantine_reason"),
        [("blank", "amount_missing")],
    )
    assert (
        sum(row.message_count for row in payments.read_ledger(warehouse).collect()) == 6
    )

    job.apply(both(published=[rate_message(2, "2025-08-01", "2025-09-01", "0.7")]))
    assert_same_rows(
        read_flows(warehouse),
        [("P1", JULY, 10.0, 1, 7.0), ("G2", AUGUST, 70.0, 1, 5.5)],
    )

    job.apply(both(published=[rate_message(3, "2025-08-01", "2025-08-02", "0.7")]))
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 10.0, 1, 0.0)])
    assert read_unmatched_fact_ids(warehouse) == {"FB"}
    assert {row.fact_id for row in warehouse.read(FEED.quarantine_table).collect()} == {
        "B",
        "FA",
        "FB2",
        "blank",
    }
    live.reconcile_network(warehouse)
    check_network_integrity(gold.read_network(warehouse), Settings(strict=True))
    assert_same_rows(
        warehouse.read(gold.NODE_TABLE).select("node_id"), [("G1",), ("P1",)]
    )


def test_rate_refresh_keeps_valid_message_with_highest_id(warehouse, messages):
    def make_july_rate(message_id: int, rate: str, currency: str = "EUR") -> dict:
        return rate_message(message_id, "2025-07-01", "2025-08-01", rate, currency)

    job = rates.RateRefreshJob(warehouse)
    original = make_july_rate(1, "0.51")
    malformed = make_july_rate(4, "n/a")
    revised = rate_message(2, "2025-07-01", "2025-07-20", ' "0.52" ')
    batches = [
        [original, revised, make_july_rate(3, "2", "CHF"), malformed],
        [original, malformed, make_july_rate(5, "3", "CHF")],
    ]
    for batch in batches:
        job.apply(messages(batch, "rate_feed"))
    assert_same_rows(
        warehouse.read(CURRENT_RATE_TABLE).select(
            "currency", "valid_till_ms", "rate", "origin"
        ),
        [
            ("EUR", ms("2025-07-20"), 0.52, "revised"),
            ("EUR", ms("2026-01-01"), 0.8, "export"),
            ("CHF", ms("2025-08-01"), 3.0, "added"),
        ],
    )
    rejected_df = warehouse.read(rates.REJECTED_RATE_MESSAGE_TABLE)
    assert_same_rows(
        rejected_df.select("message_id", "reason"), [(4, "unreadable_rate")]
    )


def test_running_stream_picks_up_rate_table_changes(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = payments.PricingJob(warehouse).start(
        read_inbox(spark, inbox, "payment_feed"), every="0 seconds"
    )

    def send_payment(message_id: int) -> None:
        message = payment(message_id, "deposit", f"T{message_id}", 10.0, "EUR")
        pq.write_table(make_arrow_table("payment_feed", [message]), inbox / "_draft")
        (inbox / "_draft").rename(inbox / f"{message_id}.parquet")
        query.processAllAvailable()

    try:
        send_payment(1)
        updated_rates = make_document_rows(
            make_rate_document({"EUR": [[1, ms("2025-07-01"), ms("2025-08-01"), "2"]]})
        )
        partial_builds.build_rate_table(
            Drop(
                spark,
                write_source_tables(tmp_path / "later", rate_exports=updated_rates),
            ),
            warehouse,
        )
        send_payment(2)
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(FEED.promoted_table).select("fact_id", "gbp_amount"),
        [("T1", 5.0), ("T2", 20.0)],
    )


def test_late_arrival_window_is_half_open(spark, tmp_path):
    arrival_times = [
        "2025-07-31 23:59:59.999999",
        "2025-08-01",
        "2025-08-07 23:59:59.999999",
        "2025-08-08",
    ]
    payment_feed = [
        payment(
            message_id,
            "deposit",
            f"T{message_id}",
            10.0**message_id,
            received=received,
            corrects_id=corrects_id,
        )
        for message_id, (received, corrects_id) in enumerate(
            zip(arrival_times, [None, None, "T0", "T0"])
        )
    ]
    sources = write_source_tables(
        tmp_path / "in", **DIMENSIONS, payment_feed=payment_feed
    )
    totals_df = feeds.stream_late_window(spark, sources, tmp_path / "out", parts=2)
    assert_same_rows(totals_df, [("deposit", JULY, 1, 2, 1, 1, 1.0, 111.0, 1000.0)])
    assert_same_rows(
        Warehouse(spark, tmp_path / "out")
        .read(month_totals.TOO_LATE_TABLE)
        .select("fact_id"),
        [("T3",)],
    )


def test_timer_runs_and_late_rates_continue_a_built_warehouse(
    spark, messages, tmp_path
):
    facts = {
        "deposits": [
            transaction("T1", 100.0),
            transaction("gap", 10.0, "EUR", day="2025-08-15"),
        ],
        "fees": [fee("F1", "new", 2.0), fee("F2", "gap", 4.0)],
    }
    drop = Drop(spark, write_source_tables(tmp_path / "in", **DIMENSIONS, **facts))
    warehouse = Warehouse(spark, tmp_path / "out")
    build_warehouse(drop, warehouse)
    payment_feed = [
        payment(1, "deposit", "gap", 999.0),
        payment(2, "fee", "F3", 1.0, link_id="T1"),
        payment(3, "deposit", "new", 30.0, occurred="2025-09-01"),
    ]
    with pytest.raises(InjectedFailure):
        live.FlowUpsertJob(
            FaultInjectingWarehouse(warehouse, gold.EDGE_TABLE)
        ).catch_up(messages(payment_feed[:2]))
    job = live.FlowUpsertJob(warehouse)
    assert [job.catch_up(messages(payment_feed)) for _ in range(2)] == [True, False]
    expected_flows = [("P1", JULY, 100.0, 1, 1.0), ("P1", SEPTEMBER, 30.0, 1, 2.0)]
    assert_same_rows(read_flows(warehouse), expected_flows)

    august_rate = rate_message(1, "2025-08-01", "2025-09-01", "0.6")
    live.LateRateRepricingJob(warehouse).apply(messages([august_rate], "rate_feed"))
    assert_same_rows(
        read_flows(warehouse), [*expected_flows, ("P1", AUGUST, 6.0, 1, 4.0)]
    )
    assert_same_rows(
        reconcile_layers(drop, warehouse).select("txn_count"),
        [(2,), (3,), (3,), (3,), (3,)],
    )
    assert reconcile_by_month(warehouse).filter("conserved").count() == 4

    warehouse.write(
        gold.EDGE_TABLE,
        warehouse.read(gold.EDGE_TABLE).filter(f"month != '{SEPTEMBER}'"),
    )
    with pytest.raises(ReconciliationError, match="layer curated"):
        reconcile_layers(drop, warehouse)
    with pytest.raises(
        ReconciliationError, match="not conserved: deposit 2025-09, fee all$"
    ):
        reconcile_by_month(warehouse)

    build_warehouse(drop, warehouse)
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 100.0, 1, 0.0)])
    assert job.catch_up(messages(payment_feed))
    assert_same_rows(read_flows(warehouse), expected_flows)


def test_repairs_to_a_fed_warehouse_neither_double_nor_skip_nor_replay_the_feed(
    spark, messages, tmp_path
):
    def make_september_txn(fact_id: str, amount: float | None) -> dict:
        return transaction(fact_id, amount, day="2025-09-09")

    deposits = [
        transaction("T1", 100.0),
        make_september_txn("gone", 1.0),
        make_september_txn("same", 2.0),
    ]
    fees = [fee("F1", "gone", 0.5), fee("F2", "taken", 0.25)]
    drop = Drop(
        spark,
        write_source_tables(
            tmp_path / "in", **DIMENSIONS, deposits=deposits, fees=fees
        ),
    )
    earlier_payments = [
        payment(1, "deposit", "stays", 10.0, "EUR", "2025-09-01"),
        payment(2, "deposit", "taken", 20.0, occurred="2025-08-01"),
        payment(3, "deposit", "gone", 40.0, occurred="2026-02-01"),
        payment(4, "deposit", "gone", 999.0),
        payment(5, "deposit", "same", 999.0),
    ]
    later_payments = [
        payment(6, "deposit", "added", 999.0),
        payment(7, "deposit", "gone", 999.0),
    ]
    later_payments += [
        payment(8 + i, "fee", f"G{i}", 1.0, link_id=txn_id)
        for i, txn_id in enumerate(["gone", "taken", "added"])
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    feed_df = messages(earlier_payments + later_payments)
    build_warehouse(drop, warehouse)
    job = live.FlowUpsertJob(warehouse)
    assert job.catch_up(feed_df, up_to=5)

    warehouse.enter({gold.NODE_TABLE: {}})
    build_warehouse(drop, warehouse, resume=True)
    restated = [
        make_september_txn("same", 3.0),
        make_september_txn("taken", None),
        make_september_txn("added", 4.0),
        transaction("July"),
    ]
    restate_september = partial(
        restate_month, warehouse, DEPOSITS, "2025-09", messages(restated, "deposits")
    )
    with pytest.raises(DataQualityError):
        restate_september(Settings(strict=True))
    with track_replaced_partitions(warehouse) as replaced:
        restate_september()
        restate_september()
    assert replaced[gold.EDGE_TABLE] == {"2025-08-01", "2025-09-01"} and replaced[
        "shape.deposit"
    ] == {"build-2025-09"}
    assert not job.catch_up(feed_df, up_to=5)

    revalue(
        warehouse,
        messages([rate_message(1, "2025-09-01", "2025-10-01", "0.9")], "rate_feed"),
    )
    assert job.catch_up(feed_df) and job.position().batches == 2
    expected_flows = [
        ("P1", JULY, 100.0, 1, 0.0),
        ("P1", SEPTEMBER, 16.0, 3, 1.0),
        ("P1", date(2026, 2, 1), 40.0, 1, 1.5),
    ]
    assert_same_rows(read_flows(warehouse), expected_flows)
    assert read_unmatched_fact_ids(warehouse) == {"F2", "G1"}
    assert {
        row.message_id for row in warehouse.read(silver.FEED_REJECTED_TABLE).collect()
    } == {2, 4, 5, 6, 7}
    assert reconcile_by_month(warehouse).filter("conserved").count() == 4


def test_different_jobs_cannot_ingest_into_same_tables(warehouse, messages):
    payments.IngestionJob(warehouse).apply(messages([payment(1, "deposit", "A")]))
    with pytest.raises(ValueError, match="is fed by Intake"):
        payments.PricingJob(warehouse).catch_up(messages([]))


def test_retried_batch_sees_intervening_commit_from_another_job(warehouse, messages):
    job = live.FlowUpsertJob(warehouse)
    job.apply(messages([payment(1, "deposit", "A", 10.0, "EUR", "2025-08-15")]))
    batch_df = messages(
        [payment(2, "fee", "F", 2.0, link_id="A"), payment(3, "deposit", "B", 1.0)]
    )
    with pytest.raises(InjectedFailure):
        FaultInjectingJob(job, stop_in_batch=1).apply(batch_df)
    live.LateRateRepricingJob(warehouse).apply(
        messages([rate_message(1, "2025-08-01", "2025-09-01", "0.6")], "rate_feed")
    )
    job.apply(messages([]))
    assert_same_rows(
        read_flows(warehouse), [("P1", AUGUST, 6.0, 1, 2.0), ("P1", JULY, 1.0, 1, 0.0)]
    )
    assert read_unmatched_fact_ids(warehouse) == set()


def test_running_stream_sees_only_committed_writes_from_concurrent_job(
    spark, warehouse, messages, tmp_path
):
    inbox = tmp_path / "inbox"
    august_rate_df = messages(
        [rate_message(1, "2025-08-01", "2025-09-01", "0.6")], "rate_feed"
    )
    inbox.mkdir()
    query = live.FlowUpsertJob(warehouse).start(
        read_inbox(spark, inbox, "payment_feed"), every="0 seconds"
    )

    def send_payments(*rows: dict) -> None:
        pq.write_table(make_arrow_table("payment_feed", rows), inbox / "_draft")
        (inbox / "_draft").rename(inbox / f"{rows[0]['message_id']}.parquet")
        query.processAllAvailable()

    try:
        send_payments(
            *(
                payment(
                    i, "fee", f"F{txn_id}", 10.0, "EUR", "2025-08-15", link_id=txn_id
                )
                for i, txn_id in enumerate("AB")
            )
        )
        with pytest.raises(InjectedFailure):
            live.LateRateRepricingJob(
                FaultInjectingWarehouse(warehouse, gold.EDGE_TABLE)
            ).apply(august_rate_df)
        send_payments(payment(2, "deposit", "A", 1.0))
        assert_same_rows(read_flows(warehouse), [("P1", JULY, 1.0, 1, 0.0)])
        live.LateRateRepricingJob(warehouse).apply(august_rate_df)
        send_payments(payment(3, "deposit", "C", 1.0))
        send_payments(payment(4, "deposit", "B", 1.0))
    finally:
        query.stop()
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 3.0, 3, 12.0)])
    live.reconcile_network(warehouse)


def test_interrupted_non_atomic_move_does_not_duplicate_messages(
    warehouse, messages, monkeypatch
):
    def copy_then_fail(source: HadoopPath, path: str) -> None:
        shutil.copytree(source.path, path)
        raise InjectedFailure(
            "stopped between copying and deleting, as an object store may"
        )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(HadoopPath, "move_to", copy_then_fail)
        live.FlowUpsertJob(warehouse).apply(
            messages([payment(1, "fee", "F", 2.0, link_id="A")])
        )
    live.FlowUpsertJob(warehouse).apply(
        messages(
            [payment(2, "deposit", "A", 10.0), payment(3, "fee", "F", 9.0, link_id="A")]
        )
    )
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 10.0, 1, 2.0)])
    live.reconcile_network(warehouse)


def test_journal_posting_date_is_later_of_fee_and_transaction_arrival(
    warehouse, messages
):
    def received_on(
        day: int, message_id: int, kind: str, fact_id: str, amount: float, **overrides
    ) -> dict:
        return payment(
            message_id,
            kind,
            fact_id,
            amount,
            received=f"2025-07-{day} 23:59:59",
            **overrides,
        )

    first_batch = [
        received_on(11, 1, "fee", "early", 1.0, link_id="A"),
        received_on(11, 2, "fee", "lost", 64.0, link_id="X"),
    ]
    first_batch += [received_on(11, 3, "deposit", "B", 0.0, counterparty_id="P2")]
    second_batch = [
        received_on(12, 4, "fee", "just before", 2.0, link_id="A"),
        received_on(13, 5, "deposit", "A", 100.0),
    ]
    second_batch += [
        received_on(14, 6, "fee", "after", 4.0, link_id="A"),
        received_on(14, 7, "fee", "zero", 0.0, link_id="B"),
    ]
    second_batch += [
        received_on(15, 8, "deposit", "X", 8.0, dc_id="C9"),
        received_on(15, 9, "fee", "early", 999.0, link_id="B"),
    ]
    for batch in (first_batch, second_batch):
        live.FlowUpsertJob(warehouse).apply(messages(batch))
    journal_df = postings.read_journal(warehouse)
    assert_same_rows(
        journal_df.selectExpr(
            "day(received_on)", "counterpart_id", *postings.JOURNAL_MEASURES.values()
        ),
        [
            (11, "G2", 0.0, 1, 0.0),
            (13, "P1", 100.0, 1, 3.0),
            (14, "P1", 0.0, 0, 4.0),
            (14, "G2", 0.0, 0, 0.0),
        ],
    )
    expected_unmatched = [("lost", "transaction_unmatched"), ("X", "unknown_company")]
    assert_same_rows(
        gold.read_unmatched(warehouse).select("fact_id", "reason"), expected_unmatched
    )
    gold.apply_resolved_links(warehouse)
    assert_same_rows(
        warehouse.read(gold.UNMATCHED_TABLE).select("fact_id", "reason"),
        expected_unmatched,
    )


def test_batch_computes_each_account_once_without_broadcast_joins(
    spark, warehouse, messages, monkeypatch, nothing_fits_a_broadcast
):
    original_accounts = postings._accounts
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda company_id: call_count.add(1) or company_id, "string"
    ).asNondeterministic()
    monkeypatch.setattr(
        postings,
        "_accounts",
        lambda *args: original_accounts(*args).withColumn(
            "dc_id", counting_udf("dc_id")
        ),
    )
    batch = [
        payment(1, "deposit", "A", 1.0),
        payment(2, "deposit", "B", 2.0),
        payment(3, "fee", "F", 4.0, link_id="A"),
    ]
    live.FlowUpsertJob(warehouse).apply(messages(batch))
    assert_same_rows(read_flows(warehouse), [("P1", JULY, 3.0, 2, 4.0)])
    assert call_count.value == 2


def test_batch_is_not_committed_when_postings_drop_a_fee(
    warehouse, messages, monkeypatch
):
    original_fee_outcomes = postings._fee_outcomes
    monkeypatch.setattr(
        postings,
        "_fee_outcomes",
        lambda *args: original_fee_outcomes(*args).filter("fact_id != 'F'"),
    )
    with pytest.raises(
        ReconciliationError, match="postings of batch payments-0: gbp_fee_revenue"
    ):
        live.FlowUpsertJob(warehouse).apply(
            messages([payment(1, "deposit", "A"), payment(2, "fee", "F", link_id="A")])
        )
    assert not warehouse.has(FEED.live_table) and not warehouse.has(gold.FLOW_TABLE)


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_live_warehouse_is_independent_of_batch_boundaries(spark, tmp_path, parts):
    def rate_received_on(month_day: str, *rate_args) -> dict:
        return rate_message(*rate_args) | {
            "received_at": parse_timestamp(f"2025-{month_day}")
        }

    rate_feed = [
        rate_received_on("07-01", 1, "2025-07-01", "2025-08-01", "junk"),
        rate_received_on("07-02", 2, "2025-07-01", "2025-08-01", "0.9", "CHF"),
        rate_received_on("08-20", 3, "2025-07-01", "2025-08-01", "0.1", "NOK"),
        rate_received_on("09-10", 4, "2025-07-01", "2025-08-01", "0.6"),
    ]
    payment_feed = [
        payment(1, "deposit", "francs", 100.0, "CHF"),
        payment(2, "deposit", "crowns", 50.0, "NOK", counterparty_id="P2"),
        payment(
            3,
            "deposit",
            "euros",
            10.0,
            "EUR",
            received="2025-08-02",
            counterparty_id="P3",
        ),
        payment(4, "deposit", "pound", 1.0, received="2025-08-25"),
    ]
    sources = write_source_tables(
        tmp_path / "in", **DIMENSIONS, rate_feed=rate_feed, payment_feed=payment_feed
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    feeds.stream_live_warehouse(spark, sources, warehouse.root, parts)
    expected_flows = [
        ("P1", JULY, 91.0, 2, 0.0),
        ("G2", JULY, 5.0, 1, 0.0),
        ("G1", JULY, 6.0, 1, 0.0),
    ]
    assert_same_rows(read_flows(warehouse), expected_flows)
    assert_same_rows(
        warehouse.read(month_totals.TOTALS_TABLE),
        [("deposit", JULY, 2, 1, 0, 1, 95.0, 101.0, 1.0)],
    )
    assert_same_rows(
        warehouse.read(month_totals.TOO_LATE_TABLE).select("fact_id"), [("pound",)]
    )
    assert_same_rows(
        warehouse.read(payments.RAW_MESSAGE_TABLE).select("month_slice"),
        [("2025-07",)] * 4,
    )


def test_both_feeds_are_split_at_same_arrival_times(messages):
    payment_rows = [
        payment(message_id, "deposit", "T", received=f"2025-07-{day:02}")
        for message_id, day in enumerate([1, 2, 11, 31])
    ]
    rate_rows = [
        rate_message(message_id, "2025-07-01", "2025-08-01", "1")
        for message_id in (7, 8)
    ]
    rate_rows = [
        row | {"received_at": parse_timestamp(f"2025-07-{day}")}
        for row, day in zip(rate_rows, [12, 21])
    ]
    feed_dfs = [messages(payment_rows).repartition(3), messages(rate_rows, "rate_feed")]
    assert compute_arrival_boundaries(feed_dfs, parts=3) == [[2, 2], [6, 8]]


def test_rows_read_after_restart_do_not_scale_with_history_size_for_random_ids(
    spark, warehouse, messages, tmp_path
):
    def hash_ids(df):
        return df.withColumns(
            {column: md5(column) for column in ("fact_id", "link_id")}
        )

    def measure_rows_read(history_size: int) -> int:
        warehouse_copy = Warehouse(
            spark, shutil.copytree(warehouse.root, tmp_path / str(history_size))
        )
        facts = [
            payment(0, "deposit", "T"),
            payment(1, "fee", "F", link_id="T"),
            payment(2, "fee", "W", link_id="U"),
        ]
        replicated_df = (
            messages(facts)
            .selectExpr("*", f"explode(sequence(1, {history_size})) as n")
            .withColumns(
                {"message_id": expr("3 * n + message_id")}
                | {key: concat(key, "n") for key in ("fact_id", "link_id")}
            )
        )
        history_df = spool(hash_ids(replicated_df.drop("n")))
        live.FlowUpsertJob(warehouse_copy).apply(history_df)
        batch = [payment(10**7 + i, "deposit", f"U{i}") for i in range(1, 501)]
        batch += [
            payment(10**8, "deposit", "T7"),
            payment(10**8 + 1, "fee", "late", link_id="T5000"),
        ]
        with track_replaced_partitions(warehouse_copy) as replaced:
            apply_after_restart = partial(
                live.FlowUpsertJob(warehouse_copy).apply, hash_ids(messages(batch))
            )
            rows_read = count_input_rows(
                spark, apply_after_restart, tmp_path / f"log-{history_size}"
            )
        expected_totals = (
            100.0 * (history_size + 500),
            history_size + 500,
            100.0 * (history_size + 501),
        )
        assert_same_rows(read_flows(warehouse_copy), [("P1", JULY, *expected_totals)])
        assert set(replaced) == {gold.FLOW_TABLE, gold.EDGE_TABLE}
        return rows_read

    assert measure_rows_read(100_000) < 1.2 * measure_rows_read(10_000)


def test_compaction_preserves_rows_and_does_not_rewrite_compacted_months(
    warehouse, both
):
    def snapshot_tables() -> dict[str, list]:
        tables = filter(warehouse.has, compaction.APPEND_ONLY_TABLES)
        return {
            table: sorted(map(repr, warehouse.read(table).drop("lot").collect()))
            for table in tables
        }

    job = live.LiveWarehouseJob(warehouse)
    in_rate_gap = {"currency": "EUR", "occurred": "2025-08-15"}
    job.apply(
        both(
            [
                payment(1, "deposit", "A", 10.0),
                payment(2, "deposit", "B", 100.0, **in_rate_gap),
            ]
        )
    )
    job.apply(
        both([payment(3, "deposit", "C", 5.0), payment(4, "fee", "F", occurred=None)])
    )
    rows_before = snapshot_tables()
    manifest_before = warehouse.manifest()
    with pytest.raises(InjectedFailure):
        compaction.compact(FaultInjectingWarehouse(warehouse, FEED.quarantine_table))
    assert warehouse.manifest() == manifest_before
    compaction.compact(warehouse)
    assert snapshot_tables() == rows_before
    assert list(warehouse.stored(FEED.promoted_table).folders.values()) == [
        "merged-2025-07"
    ]
    quarantined_df = warehouse.read(FEED.quarantine_table).select("fact_id", "lot")
    assert_same_rows(
        quarantined_df, [("B", "merged-2025-08-EUR-gap"), ("F", "merged-undated")]
    )
    assert compaction.compact(warehouse).isEmpty()

    duplicates = [payment(3, "deposit", "C", 5.0), payment(5, "deposit", "A", 999.0)]
    later_payments = [*duplicates, payment(6, "fee", "G", 2.0, link_id="A")]
    job.apply(
        both(later_payments, [rate_message(1, "2025-08-01", "2025-09-01", "0.6")])
    )
    assert_same_rows(
        read_flows(warehouse),
        [("P1", JULY, 15.0, 2, 2.0), ("P1", AUGUST, 60.0, 1, 0.0)],
    )
    with track_replaced_partitions(warehouse) as replaced:
        assert (FEED.live_table, 1, 4, 4) in map(
            tuple, compaction.compact(warehouse).collect()
        )
    assert set().union(*replaced.values()) == {"payments-2"}
    assert (
        sum(row.message_count for row in payments.read_ledger(warehouse).collect()) == 6
    )
    live.reconcile_network(warehouse)


def test_auto_compaction_bounds_folder_count_and_deletes_only_current_run_folders(
    spark, warehouse, messages, monkeypatch
):
    monkeypatch.setattr(compaction, "BATCHES_PER_COMPACTION", 2)
    payments.LandingJob(warehouse).apply(
        messages([payment(0, "deposit", "A", occurred="2025-08-01")])
    )
    previous_run_folders = warehouse.stored(
        payments.RAW_MESSAGE_TABLE
    ).written_folders()
    job = payments.LandingJob(warehouse)
    folder_counts = []
    for message_id in range(1, 12):
        job.apply(messages([payment(message_id, "deposit", "A")]))
        folder_counts.append(len(warehouse.stored(payments.RAW_MESSAGE_TABLE).folders))
    assert max(folder_counts) <= compaction.FAN_IN + 1
    assert_same_rows(
        warehouse.read(payments.RAW_MESSAGE_TABLE).select("message_id"), zip(range(12))
    )
    assert (
        previous_run_folders <= set(warehouse.unused())
        and len(list(Path(warehouse.path(payments.RAW_MESSAGE_TABLE)).iterdir())) < 9
    )
