"""Per-id state for the payment jobs, kept in Spark's keyed state store.

The state is a streaming aggregation of the warehouse's change log by stream and id. It has no watermark, so keys are
never evicted. Each message enters the aggregation as an empty entry under its own id, and a fee also under its
transaction's id. In update mode Spark then emits the state of just those keys, using RocksDB point lookups. The cost
of a batch is therefore independent of history size and id distribution. Keys with no recorded changes, and keys
requested only by an earlier batch, are filtered out.

Entries are partially aggregated before the shuffle and each key's state is a few numbers, so a transaction with many
fees causes no skew. The state only holds published changes, so a failed batch needs no rollback.

Bootstrapping the state sorts, shuffles and stores every historical id. Scheduled runs defer this while they are large
relative to the history: they get the same results from a single scan of the stored facts, without shuffling them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowledger.errors import UsageError
from flowledger.operators.flows import with_transaction_key
from flowledger.operators.joins import apply_bloom_filter, union_by_name
from flowledger.plans.change_log import (
    ENTRY_SCHEMA,
    ChangeLog,
    read_signed_live_facts,
    open_change_log,
    build_snapshot_entries,
)
from flowledger.sources.warehouse import Warehouse

STATE_KEY = ("stream", "fact_id")
# Maximum stored facts scanned per message, which keeps the cost of a batch proportional to its size.
SCANNED_PER_MESSAGE = 100
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_partner_aggregates() -> list[Column]:
    """Build the aggregates for a key's promoted fees and transaction. They apply to entries or earlier totals."""
    sums = (F.sum(name).alias(name) for name in ("fee_count", "fee_total"))
    return [*sums, F.max("transaction").alias("transaction")]


@dataclass(frozen=True)
class StateLookupResult:
    """State rows (`answers`) for one batch, covering the first `pages` change log pages, or all of them if None."""

    answers: DataFrame
    pages: int | None = None

    def entries(self, warehouse: Warehouse) -> DataFrame:
        """Return the state rows plus any later change log pages. Totals are only valid for the batch's keys."""
        if self.pages is None:
            return self.answers
        return union_by_name(
            [self.answers, *ChangeLog.of(warehouse).pages_from(warehouse, self.pages)]
        )


@dataclass(frozen=True)
class FactStateStore:
    """Tracks which ids are stored. With `partners`, also tracks each transaction's parties and fee total."""

    partners: bool

    IS_MESSAGE = "answer is null"
    PAGES_READ = "coalesce(max(answer.page) + 1, 0)"

    @staticmethod
    def prefers_scan(warehouse: Warehouse, messages: DataFrame) -> bool:
        """Return whether the state still needs bootstrapping and there are enough messages to justify a `scan`."""
        if ChangeLog.of(warehouse) or not (
            history := read_signed_live_facts(warehouse)
        ):
            return False
        return (
            0 < union_by_name(history).count() <= SCANNED_PER_MESSAGE * messages.count()
        )

    def scan(
        self, warehouse: Warehouse, messages: DataFrame, message_count: int
    ) -> DataFrame:
        """Build state entries by scanning the stored facts. Totals are only valid for the keys of `messages`."""
        return apply_bloom_filter(
            build_snapshot_entries(warehouse, self.partners),
            self._keys_of(messages),
            message_count * (1 + self.partners),
        )

    def _keys_of(self, messages: DataFrame, *extra_key_exprs: str) -> DataFrame:
        key_exprs = [
            "stream, fact_id",
            *extra_key_exprs,
            *["txn_stream, txn_id"] * self.partners,
        ]
        facts = with_transaction_key(messages.withColumnRenamed("fact_kind", "stream"))
        return facts.selectExpr(
            f"stack({len(key_exprs)}, {', '.join(key_exprs)}) as (stream, fact_id)"
        )

    def attach(
        self, warehouse: Warehouse, messages: DataFrame, source: str
    ) -> tuple[DataFrame, str]:
        """Return the stream unioned with state rows (in the `answer` column), and the name to checkpoint it under."""
        change_log = open_change_log(warehouse, source, self.partners)
        change_log.deliver(warehouse)
        reader = messages.sparkSession.readStream.schema(ENTRY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        changes = reader.parquet(change_log.folder(warehouse).path)
        # Every page updates the (null, null) sentinel key and every message requests it, so it tracks the last page read.
        lookup_keys = self._keys_of(messages, "null, null").selectExpr(
            "*", "current_timestamp() as asked_at"
        )
        aggregates = (
            expr("max(asked_at) as asked_at"),
            expr("max(page) as page"),
            expr("sum(stored) as stored"),
        )
        entries = union_by_name([lookup_keys, changes, changes.select("page")])
        # Spark sorts by the key at every step, and putting the id first lets most comparisons short-circuit.
        state = entries.groupBy(*reversed(STATE_KEY)).agg(
            *aggregates, *build_partner_aggregates() if self.partners else ()
        )
        # In a stream, current_timestamp() is the batch timestamp, even on replay. A key without a page is unknown.
        lookup_results = state.filter(
            "asked_at >= current_timestamp() and page is not null"
        )
        return (
            union_by_name(
                [
                    messages,
                    lookup_results.selectExpr("struct(* except (asked_at)) as answer"),
                ]
            ),
            change_log.name,
        )

    @classmethod
    def split(
        cls, warehouse: Warehouse, batch_df: DataFrame, pages_read: int, log_name: str
    ) -> tuple[DataFrame, StateLookupResult]:
        """Split a micro-batch of the stream returned by `attach` into its messages and their state lookup result."""
        if ChangeLog.of(warehouse).name != log_name:
            raise UsageError("another feed job has taken over this warehouse")
        lookup_results = batch_df.filter(f"not {cls.IS_MESSAGE}").select("answer.*")
        return batch_df.filter(cls.IS_MESSAGE).drop("answer"), StateLookupResult(
            lookup_results, pages_read
        )

    @staticmethod
    def learn(warehouse: Warehouse, log_name: str) -> None:
        """Make all published changes available to the state store. Call between batches."""
        if (change_log := ChangeLog.of(warehouse)) and change_log.name == log_name:
            change_log.deliver(warehouse)
