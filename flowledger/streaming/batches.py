"""Exactly-once micro-batch processing on plain Parquet tables.

Each batch is one warehouse transaction: its rows, the network derived from them and the job's new offset are
committed atomically. If Spark retries a batch that was already committed, it is deduplicated by message id like any
other redelivery, so the retry adds no rows.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowledger.errors import JobError, UsageError
from flowledger.operators.joins import footprint
from flowledger.plans.build import FEED_METADATA_PREFIX, get_build_generation
from flowledger.plans.lots import clustered
from flowledger.session import override_session_settings, run_concurrently
from flowledger.sources.scratch import Metrics, observe_metrics, temporary_spool
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.compaction import Compactor
from flowledger.streaming.memory import (
    STATE_STORE_SETTINGS,
    FactStateStore,
    StateLookupResult,
)

# A plain rename is atomic on mounted storage, and Spark's default checkpoint manager spawns several processes per rename.
MOUNTED_STORAGE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class FeedProgress:
    """A job's offset in its feed and the tables it has written."""

    owner: str
    batches: int = 0
    last_message_id: int | None = None
    tables: list[str] = field(default_factory=list)

    def has_passed(self, message_id: int | None) -> bool:
        return (
            None not in (message_id, self.last_message_id)
            and message_id <= self.last_message_id
        )

    def after(self, message_id: int | None, tables: Sequence[str]) -> FeedProgress:
        """Return the progress after a batch that ended at `message_id` (None if empty) and wrote to `tables`."""
        last_message_id = (
            self.last_message_id
            if message_id is None or self.has_passed(message_id)
            else message_id
        )
        return FeedProgress(
            self.owner,
            self.batches + 1,
            last_message_id,
            sorted({*self.tables, *tables}),
        )


@dataclass(frozen=True)
class MicroBatch:
    """One batch of messages and the uncommitted warehouse transaction it writes to."""

    warehouse: Warehouse
    lot: str
    messages: DataFrame
    rows: int
    # Upper bound, in bytes, on the size of any narrow table with at most one row per message.
    size: int
    # The batch's minimum message id, if an earlier batch already reached that offset.
    redelivered_from: int | None
    recalled: StateLookupResult | None
    # Materializes an intermediate result as Parquet for the duration of the batch.
    spool: Callable[[DataFrame], DataFrame]

    def earlier(self, *tables: str) -> list[DataFrame]:
        """Read the rows appended by earlier batches, returning one DataFrame per table that exists."""
        return [
            self.warehouse.read(table) for table in tables if self.warehouse.has(table)
        ]

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
        **aggregations: str,
    ) -> Metrics:
        """Append rows, clustered by `order`, to this batch's `lot` partition unless they have their own `lot` column."""
        rows = (
            rows
            if "lot" in rows.columns
            else rows.selectExpr("*", f"'{self.lot}' as lot")
        )
        rows = clustered(rows, ["lot", *order], self.rows) if order else rows
        return self.warehouse.append(
            table, rows, StorageLayout(["lot", *partition_by]), **aggregations
        )


class FeedJob(ABC):
    """Applies batches of messages to a warehouse, from a stream or on a schedule."""

    # Jobs that write the same tables share a name, and therefore their offset and their `lot` partitions.
    name: str
    # The keyed state store queried for each batch's messages, if the job is stateful.
    memory: FactStateStore | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.title = type(self).__name__
        self._housekeeper = Compactor(warehouse)
        self._stop: JobError | None = None

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Process a batch and write the results to the batch's warehouse."""

    def prepare(self) -> None:
        """Preload the data that `handle` needs while a streaming batch is still being read."""

    def position(self, warehouse: Warehouse | None = None) -> FeedProgress:
        """Return the job's progress. Raises if another job type owns the tables, as each maintains a different set."""
        progress = FeedProgress(
            **(warehouse or self.warehouse).entry(FEED_METADATA_PREFIX + self.name)
            or {"owner": self.title}
        )
        if progress.owner != self.title:
            raise UsageError(
                f"this warehouse is fed by {progress.owner}; {self.title} needs its own, or a rebuild"
            )
        return progress

    def start(
        self,
        stream: DataFrame,
        every: str,
        meanwhile: Callable[[], None] = lambda: None,
        source: str = "stream",
    ) -> StreamingQuery:
        """Start a streaming query with `every` as its trigger interval, such as '5 minutes'.

        `meanwhile` runs concurrently with each batch, while the stream is not polling for input. A stream with a
        different input location needs a new `source` name, and is then read from the beginning.
        """
        warehouse, generation, self._stop = (
            self.warehouse,
            get_build_generation(self.warehouse),
            None,
        )
        self.position()
        checkpoint_name = f"{self.name}-{source}-{generation}"
        settings = (
            MOUNTED_STORAGE_SETTINGS
            if warehouse.progress(checkpoint_name).is_mounted()
            else {}
        )
        if self.memory:
            (stream, checkpoint_name), settings = (
                self.memory.attach(warehouse, stream, source),
                settings | STATE_STORE_SETTINGS,
            )

        def process_batch(rows: DataFrame, _: int) -> None:
            try:
                run_concurrently(
                    warehouse.spark,
                    lambda: self._commit(rows, generation, checkpoint_name),
                    self.prepare,
                    meanwhile,
                )
            except JobError as error:
                self._stop = error
                raise

        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .trigger(processingTime=every)
        )
        with override_session_settings(stream.sparkSession, settings):
            return writer.start(
                checkpointLocation=warehouse.progress(
                    f"{checkpoint_name}/checkpoint"
                ).path
            )

    def wait_for(self, query: StreamingQuery, until_idle: bool = False) -> None:
        """Block until the query terminates or, with `until_idle`, runs out of input. Re-raises any job failure."""
        wait = query.processAllAvailable if until_idle else query.awaitTermination
        try:
            wait()
        except StreamingQueryException as error:
            raise self._stop or error from None
        finally:
            query.stop()

    def drain(
        self,
        stream: DataFrame,
        meanwhile: Callable[[], None] = lambda: None,
        source: str = "stream",
    ) -> None:
        """Consume a stream until no input remains and the state store has also ingested the last batch."""
        self.wait_for(
            self.start(stream, "0 seconds", meanwhile, source), until_idle=True
        )

    def apply(self, messages: DataFrame) -> None:
        """Process messages as one batch. State store lookups need a stream, so they route messages through an inbox."""
        warehouse = self.warehouse
        generation = get_build_generation(self.warehouse)
        self.position()
        if self.memory is None or self.memory.prefers_scan(warehouse, messages):
            self._commit(messages, generation, None)
            return
        inbox_path = warehouse.progress(f"{self.name}-inbox-{generation}").path
        messages.write.parquet(f"{inbox_path}/{uuid.uuid4().hex}")
        stream = (
            warehouse.spark.readStream.schema(messages.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox_path)
        )
        self.drain(stream, source="inbox")

    def catch_up(self, log_df: DataFrame, up_to: int | None = None) -> bool:
        """Run one scheduled increment: `apply` the messages after the stored offset. Returns whether there were any."""
        last_message_id = self.position().last_message_id
        unread_df = (
            log_df
            if last_message_id is None
            else log_df.filter(f"message_id > {last_message_id}")
        )
        unread_df = (
            unread_df if up_to is None else unread_df.filter(f"message_id <= {up_to}")
        )
        if unread_df.isEmpty():
            return False
        self.apply(unread_df)
        return True

    def _commit(
        self, rows: DataFrame, generation: str, checkpoint_name: str | None
    ) -> None:
        """Process and commit a batch. Its rows are materialized first, as the streaming plan must run exactly once."""
        has_state_results = self.memory is not None and checkpoint_name is not None
        is_message = FactStateStore.IS_MESSAGE if has_state_results else "true"
        string_columns = (
            column for column, data_type in rows.dtypes if data_type == "string"
        )
        rows, get_metrics = observe_metrics(
            rows,
            messages=f"count_if({is_message})",
            first="min(message_id)",
            last="max(message_id)",
            size=footprint(*string_columns, where=is_message),
            pages=FactStateStore.PAGES_READ if has_state_results else "max(0)",
        )
        spool_stack = ExitStack()

        def spool(df: DataFrame) -> DataFrame:
            return spool_stack.enter_context(temporary_spool(df))

        with temporary_spool(
            rows, self.warehouse.spark
        ) as rows, spool_stack, self.warehouse.transaction() as txn:
            metrics, progress = get_metrics(), self.position(txn)
            if get_build_generation(txn) != generation:
                raise UsageError(
                    "the warehouse has been rebuilt; start the feed job again"
                )
            if progress.batches and not metrics["messages"]:
                return
            messages, state_lookup = (
                FactStateStore.split(txn, rows, metrics["pages"], checkpoint_name)
                if has_state_results
                else (rows, None)
            )
            if self.memory and not has_state_results:
                state_lookup = StateLookupResult(
                    spool(self.memory.scan(txn, messages, metrics["messages"]))
                )
            partition = f"{self.name}-{progress.batches}"
            redelivered_from = (
                metrics["first"] if progress.has_passed(metrics["first"]) else None
            )
            self.handle(
                MicroBatch(
                    txn,
                    partition,
                    messages,
                    metrics["messages"],
                    metrics["size"],
                    redelivered_from,
                    state_lookup,
                    spool,
                )
            )
            progress = progress.after(
                metrics["last"], [name for name in txn.draft.changed if "." in name]
            )
            txn.enter({FEED_METADATA_PREFIX + self.name: asdict(progress)})
        if has_state_results:
            FactStateStore.learn(self.warehouse, checkpoint_name)
        self._housekeeper.after_batch(
            progress.batches, progress.tables, txn.draft.new_folders
        )
