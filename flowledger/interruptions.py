"""Fault injection for testing job recovery on real storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowledger.errors import InjectedFailure
from flowledger.sources.stored import StoredTable
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.batches import MicroBatch, FeedJob


class FaultInjectingWarehouse(Warehouse):
    """Warehouse wrapper that raises `InjectedFailure` just before the table `stop_at` is written."""

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.stop_at = stop_at

    def write_aside(self, table: str, df: DataFrame, *args, **options) -> StoredTable:
        if table == self.stop_at:
            raise InjectedFailure(f"stopped before writing {table}")
        return super().write_aside(table, df, *args, **options)


class FaultInjectingJob(FeedJob):
    """Feed job wrapper that fails after batch `stop_in_batch` is written but before it is committed."""

    def __init__(self, job: FeedJob, stop_in_batch: int):
        super().__init__(job.warehouse)
        self.name = job.name
        self.title = job.title
        self.memory = job.memory
        self.job = job
        self.stop_in_batch = stop_in_batch

    def handle(self, batch: MicroBatch) -> None:
        self.job.handle(batch)
        if self.position().batches == self.stop_in_batch:
            raise InjectedFailure(
                f"stopped before recording batch {self.stop_in_batch}"
            )
