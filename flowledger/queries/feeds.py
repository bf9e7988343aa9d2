"""Queries that run a feed job over a recorded feed to completion and return its stored output.

The feed is replayed in message order as a stream of `parts` micro-batches. Results are
unaffected by the number of batches or by reprocessing a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowledger.errors import InjectedFailure
from flowledger.interruptions import FaultInjectingJob
from flowledger.operators.facts import DEPOSITS, FEED, STREAMS
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import with_source_as_text
from flowledger.operators.rates import POINT_KEY
from flowledger.plans import gold, lots, month_totals, partial_builds, silver
from flowledger.plans.build import build_warehouse
from flowledger.plans.current_rates import CURRENT_RATE_TABLE
from flowledger.plans.drop import Drop
from flowledger.plans.restatement import restate_month
from flowledger.queries.builds import RESTATED_MONTH
from flowledger.reports.reconciliation import reconcile_by_month
from flowledger.session import map_concurrently, run_concurrently
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming import live, month_close, payments, postings, rates
from flowledger.streaming.batches import FeedJob
from flowledger.streaming.inbox import (
    REPLAY_CHUNKS,
    FeedReplay,
    compute_arrival_boundaries,
    compute_chunk_boundaries,
    run_replays,
)

SetupFn = Callable[[Drop, Warehouse], object]


def _prepare_replay(
    job: FeedJob, source_dir: str, feed_name: str, parts: int, *setup_fns: SetupFn
) -> FeedReplay:
    """Write the job's prerequisite tables and prepare the recorded feed for replay."""
    spark = job.warehouse.spark
    drop = Drop(spark, source_dir)
    feed_df = drop.table(feed_name)
    replay, _ = run_concurrently(
        spark,
        lambda: FeedReplay(
            feed_df, feed_name, compute_chunk_boundaries(feed_df, parts)
        ),
        lambda: map_concurrently(
            spark, lambda setup_fn: setup_fn(drop, job.warehouse), setup_fns
        ),
    )
    return replay


def _run_feed_job(
    job: FeedJob, source_dir: str, feed_name: str, parts: int, *setup_fns: SetupFn
) -> Warehouse:
    replay = _prepare_replay(job, source_dir, feed_name, parts, *setup_fns)
    run_replays(job, replay.stream, [replay])
    return job.warehouse


def stream_land_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Append each message exactly once, unchanged, to its stream and month partition in the raw layer.

    Returns a summary of each partition. Late messages are always accepted. Messages without an id,
    or of a kind other than deposit, withdrawal or fee, are routed to the 'rejected' stream.
    """
    warehouse = _run_feed_job(
        payments.LandingJob(Warehouse(spark, warehouse_dir)),
        source_dir,
        "payment_feed",
        parts,
    )
    return (
        warehouse.read(payments.RAW_MESSAGE_TABLE)
        .groupBy("stream", "month_slice")
        .agg(
            expr("count(*) as message_count"),
            expr("count(distinct fact_id) as distinct_facts"),
            expr("max(message_id) as last_message_id"),
        )
    )


def stream_dedup_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Deduplicate an at-least-once feed into an append-only table of live facts.

    Keeps the first message per fact kind and id. A correction has its own id and is treated as a new fact.
    """
    warehouse = _run_feed_job(
        payments.IngestionJob(Warehouse(spark, warehouse_dir)),
        source_dir,
        "payment_feed",
        parts,
    )
    return warehouse.read(FEED.live_table).select(
        "fact_kind",
        "fact_id",
        "message_id",
        FEED.layout.instant().alias("occurred_ms"),
        "currency",
        "amount_ccy",
        "dc_id",
        "counterparty_id",
        "fee_type",
        "link_id",
        "corrects_id",
    )


def stream_price_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Price live facts in GBP as they arrive, using the same rules as the batch pipeline.

    One row per accepted fact: promoted with its rate and amount, or quarantined with a reason.
    """
    job = payments.PricingJob(Warehouse(spark, warehouse_dir))
    warehouse = _run_feed_job(
        job, source_dir, "payment_feed", parts, partial_builds.build_rate_table
    )
    return union_by_name(
        [
            silver.read_promoted(warehouse, [FEED]),
            silver.read_quarantined(warehouse, [FEED]),
        ]
    ).select(
        "fact_kind",
        "fact_id",
        "fx_instant_ms",
        "fx_rate_id",
        "fx_rate",
        "gbp_amount",
        "quarantine_reason",
    )


def stream_restart_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Simulate crash recovery: fail the pricing job between a batch's writes and its commit, then restart it.

    Returns the job's ledger, one row per stream and outcome, with every message counted exactly once.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    failing_job = FaultInjectingJob(
        payments.PricingJob(warehouse), stop_in_batch=(parts - 1) // 2
    )
    replay = _prepare_replay(
        failing_job, source_dir, "payment_feed", parts, partial_builds.build_rate_table
    )
    with suppress(InjectedFailure):
        run_replays(failing_job, replay.stream, [replay])
    run_replays(payments.PricingJob(warehouse), replay.stream, [replay])
    return payments.read_ledger(warehouse)


def stream_late_window(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Apply late facts and corrections to a closed month within a seven-day grace period.

    One row per fact kind and month, with its total at month close, its final total and,
    separately, the arrivals that missed the grace period.
    """
    job = month_close.MonthCloseJob(Warehouse(spark, warehouse_dir))
    return _run_feed_job(
        job, source_dir, "payment_feed", parts, partial_builds.build_rate_table
    ).read(month_totals.TOTALS_TABLE)


def stream_money_flow_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Upsert the money flows and the published network from the feed alone, and return the flows.

    Each batch rewrites only the affected months. A fee is attributed to its transaction's
    flow regardless of which arrives first.
    """
    job = live.FlowUpsertJob(Warehouse(spark, warehouse_dir))
    warehouse = _run_feed_job(
        job,
        source_dir,
        "payment_feed",
        parts,
        partial_builds.build_rate_table,
        partial_builds.build_entity_table,
    )
    live.reconcile_network(warehouse)
    return warehouse.read(gold.FLOW_TABLE).drop("source")


def stream_flow_journal(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Build a warehouse, stream the feed into it, and return each money flow's deltas by arrival day.

    A transaction posts its amount, a count and any pending fees; a later fee posts on its own arrival day.
    The flows from the initial build plus these deltas equal the stored flows.
    """
    job = live.FlowUpsertJob(Warehouse(spark, warehouse_dir))
    return postings.read_journal(
        _run_feed_job(job, source_dir, "payment_feed", parts, build_warehouse)
    )


def stream_rate_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Keep the exchange rates current by upserting late and revised rate points.

    One row per currency and validity start, taken from its latest valid message and falling back to the export.
    """
    job = rates.RateRefreshJob(Warehouse(spark, warehouse_dir))
    warehouse = _run_feed_job(
        job, source_dir, "rate_feed", parts, partial_builds.build_rate_table
    )
    rates_df = warehouse.read(CURRENT_RATE_TABLE)
    return rates_df.select(*POINT_KEY, "valid_till_ms", "rate_id", "rate", "origin")


def stream_late_rate_reprice(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Reprice facts that were quarantined for a rate gap as late-arriving rate points cover them.

    One row per rate-gap fact, with its outcome and price under the final rates. No other facts are repriced.
    """
    job = live.LateRateRepricingJob(Warehouse(spark, warehouse_dir))
    warehouse = _run_feed_job(
        job, source_dir, "rate_feed", parts, partial_builds.shape_and_rates
    )
    facts_df = union_by_name(
        [
            silver.read_promoted(warehouse, STREAMS),
            silver.read_quarantined(warehouse, STREAMS),
        ]
    )
    return facts_df.filter(lots.IS_GAP_PARTITION).selectExpr(
        "stream",
        "fact_id",
        "currency",
        "fx_instant_ms",
        "coalesce(quarantine_reason, 'repriced') as outcome",
        "fx_rate_id",
        "fx_rate",
        "gbp_amount",
    )


def _build_and_merge_feed(drop: Drop, warehouse: Warehouse, parts: int) -> Warehouse:
    build_warehouse(drop, warehouse)
    job = live.FlowUpsertJob(warehouse)
    feed_df = drop.table("payment_feed")
    for end_offset in [*compute_chunk_boundaries(feed_df, parts), None]:
        job.catch_up(feed_df, end_offset)
    return warehouse


def incremental_feed_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Build a warehouse, merge the feed into it over successive incremental runs, and return the money flows.

    Each run reads only the messages after the stored offset, and inserts only facts whose id is
    not already in the warehouse. Fees are matched to transactions across both batch and feed data.
    """
    warehouse = _build_and_merge_feed(
        Drop(spark, source_dir), Warehouse(spark, warehouse_dir), parts
    )
    live.reconcile_network(warehouse)
    return warehouse.read(gold.FLOW_TABLE).drop("source")


def live_month_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
    month: date | str = RESTATED_MONTH,
) -> DataFrame:
    """Merge the feed into a built warehouse, restating a month of deposits before the last run, and return the flows.

    The restatement does not replay the feed, and feed facts are kept unless a restated row has the same id.
    The result matches running `incremental_feed_merge` on the corrected deposits.
    """
    drop = Drop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build_warehouse(drop, warehouse)
    job = live.FlowUpsertJob(warehouse)
    feed_df = drop.table("payment_feed")
    for end_offset in compute_chunk_boundaries(feed_df, parts):
        job.catch_up(feed_df, end_offset)
    restate_month(warehouse, DEPOSITS, month, drop.table("restated_deposits"))
    job.catch_up(feed_df)
    live.reconcile_network(warehouse)
    return warehouse.read(gold.FLOW_TABLE).drop("source")


def feed_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Merge the feed into a built warehouse, and reconcile fact counts and GBP totals to detect loss or duplication.

    One row per stream and month, covering batch and feed facts through to the published edges.
    On a mismatch, raises an error that names the stream and month.
    """
    return reconcile_by_month(
        _build_and_merge_feed(
            Drop(spark, source_dir), Warehouse(spark, warehouse_dir), parts
        )
    )


def stream_live_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    parts: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Run the full pipeline on the payment and rate feeds together, and return the published edges.

    Both feeds are split at the same arrival times. A new or revised rate reprices the affected
    facts, so the result reflects every fact at the final rates. Raises if the network and the
    unmatched facts do not reconcile with the promoted facts.
    """
    drop = Drop(spark, source_dir)
    job = live.LiveWarehouseJob(Warehouse(spark, warehouse_dir))
    feed_dfs = {
        feed_name: drop.table(feed_name) for feed_name in ("payment_feed", "rate_feed")
    }
    boundaries, _, _ = run_concurrently(
        spark,
        lambda: compute_arrival_boundaries(list(feed_dfs.values()), parts),
        lambda: partial_builds.build_entity_table(drop, job.warehouse),
        lambda: partial_builds.build_rate_table(drop, job.warehouse),
    )
    replays = list(map(FeedReplay, feed_dfs.values(), feed_dfs, boundaries))
    run_replays(
        job, live.combine_feeds(*(replay.stream for replay in replays)), replays
    )
    live.reconcile_network(job.warehouse)
    return with_source_as_text(job.warehouse.read(gold.EDGE_TABLE))
