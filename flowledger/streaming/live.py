"""Streaming jobs that process the feeds end to end, through to the published network."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from flowledger.operators.facts import FEED
from flowledger.operators.joins import union_by_name
from flowledger.plans import gold, month_totals, silver
from flowledger.plans.accounting import FACT_TOTALS, FLOW_TOTALS, reconcile_measures
from flowledger.session import run_concurrently
from flowledger.sources.scratch import compute_metrics
from flowledger.sources.stored import quoted
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.batches import MicroBatch
from flowledger.streaming.memory import FactStateStore
from flowledger.streaming.month_close import build_month_close_writes
from flowledger.streaming.payments import (
    PricingJob,
    filter_accepted_messages,
    append_raw_messages,
)
from flowledger.streaming.postings import post_to_journal
from flowledger.streaming.rates import RateRefreshJob, refresh_rates, reprice_facts
from flowledger.streaming.upsert import FlowDeltas, propagate_revisions, update_network


class LateRateRepricingJob(RateRefreshJob):
    """Extends the rate refresh to reprice facts quarantined by a rate gap and update the network, if one exists.

    Released facts remain eligible for repricing, because a revision may change or withdraw their rate point.
    """

    def handle(self, batch: MicroBatch) -> None:
        revisions = reprice_facts(
            batch.warehouse, refresh_rates(batch, batch.messages), only_waiting=True
        )
        update_network(batch.warehouse, propagate_revisions(batch.warehouse, revisions))


class FlowUpsertJob(PricingJob):
    """Extends pricing to post each batch's promoted facts to the journal and money flows, and refresh the network.

    Requires the rates and the entity dimension. On a batch-built warehouse it continues from the
    existing flows, and matches fees to transactions whether they were batch-loaded or streamed.
    """

    memory = FactStateStore(partners=True)

    def handle(
        self, batch: MicroBatch, revision_deltas: Sequence[FlowDeltas] = ()
    ) -> None:
        """Ingest the batch's facts, applying `revision_deltas` in the same network update."""
        state_entries = batch.recalled.entries(batch.warehouse)
        messages = self.classified(batch)

        def publish() -> None:
            update_network(
                batch.warehouse,
                [
                    *revision_deltas,
                    post_to_journal(
                        batch, union_by_name(self.promoted(messages)), state_entries
                    ),
                ],
            )

        run_concurrently(batch.warehouse.spark, *self.writes(batch, messages), publish)


class LiveWarehouseJob(FlowUpsertJob):
    """Maintains the whole warehouse from both feeds, as one query over `combine_feeds` so there is a single writer.

    Each trigger refreshes the rates first, reprices the affected stored facts, prices new facts at the
    same rates, and applies both to the network and the month-close totals. The warehouse therefore
    always reflects all facts and rates received, regardless of arrival order.
    The job also appends the raw messages and records facts that arrived too late for their month's totals.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        late_window_days: int = month_totals.LATE_WINDOW_DAYS,
    ):
        super().__init__(warehouse)
        self.late_window_days = late_window_days

    def handle(
        self, batch: MicroBatch, revision_deltas: Sequence[FlowDeltas] = ()
    ) -> None:
        rate_messages = batch.messages.filter("rate_message is not null").select(
            "rate_message.*"
        )
        if not rate_messages.isEmpty():
            revisions = reprice_facts(
                batch.warehouse, refresh_rates(batch, rate_messages), only_waiting=False
            )
            revision_deltas = [
                *revision_deltas,
                *propagate_revisions(batch.warehouse, revisions),
            ]
        payments = batch.messages.filter("rate_message is null").drop("rate_message")
        super().handle(replace(batch, messages=payments), revision_deltas)

    def writes(
        self, batch: MicroBatch, messages: DataFrame
    ) -> list[Callable[[], object]]:
        facts = filter_accepted_messages(messages).select(*FEED.layout.columns)
        month_close_writes = build_month_close_writes(
            batch, facts, self.promoted(messages), self.late_window_days
        )
        raw_messages = messages.select(*map(quoted, batch.messages.columns))
        return [
            *super().writes(batch, messages),
            lambda: append_raw_messages(batch, raw_messages),
            *month_close_writes,
        ]


def combine_feeds(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Union both feeds into one stream, nesting each rate message in the `rate_message` struct column."""
    return union_by_name([payments, rates.selectExpr("struct(*) as rate_message")])


def reconcile_network(warehouse: Warehouse) -> None:
    """Raise unless the published edges and unmatched facts sum to the promoted facts. Requires a full scan."""
    warehouse = warehouse.snapshot()
    promoted_totals, published_totals, unmatched_totals = run_concurrently(
        warehouse.spark,
        lambda: compute_metrics(
            silver.read_promoted(warehouse, silver.get_priced_streams(warehouse)),
            **FACT_TOTALS,
        ),
        lambda: compute_metrics(warehouse.read(gold.EDGE_TABLE), **FLOW_TOTALS),
        lambda: compute_metrics(gold.read_unmatched(warehouse), **FACT_TOTALS),
    )
    reconcile_measures(
        f"{gold.EDGE_TABLE} and {gold.UNMATCHED_TABLE}",
        [published_totals, unmatched_totals],
        promoted_totals,
    )
