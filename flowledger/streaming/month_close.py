"""Month-close job: late facts update a month's totals within a grace period, and are recorded separately after it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from flowledger.operators.facts import FEED
from flowledger.plans import month_totals
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.batches import MicroBatch
from flowledger.streaming.payments import PricingJob, filter_accepted_messages


def build_month_close_writes(
    batch: MicroBatch, facts: DataFrame, promoted: list[DataFrame], window_days: int
) -> list[Callable]:
    """Build the writes that add signed `promoted` facts to the monthly totals and record `facts` that are too late."""
    month_totals.enable_month_totals(batch.warehouse, window_days)
    return [
        lambda: month_totals.update_month_totals(batch.warehouse, promoted),
        lambda: batch.append(
            month_totals.TOO_LATE_TABLE, month_totals.too_late(batch.warehouse, facts)
        ),
    ]


class MonthCloseJob(PricingJob):
    """Extends pricing to total promoted facts by kind and month, recording those that arrive too late separately."""

    def __init__(
        self,
        warehouse: Warehouse,
        late_window_days: int = month_totals.LATE_WINDOW_DAYS,
    ):
        super().__init__(warehouse)
        self.late_window_days = late_window_days

    def writes(
        self, batch: MicroBatch, messages: DataFrame
    ) -> list[Callable[[], object]]:
        facts = (
            filter_accepted_messages(messages)
            .filter("quarantine_reason is null")
            .select(*FEED.layout.columns, "gbp_amount")
        )
        month_close_writes = build_month_close_writes(
            batch, facts, self.promoted(messages), self.late_window_days
        )
        return [*super().writes(batch, messages), *month_close_writes]
