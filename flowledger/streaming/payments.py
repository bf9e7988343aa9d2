"""Jobs that land, deduplicate and price the payment feed, which has at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from flowledger.functions.instants import month_label
from flowledger.operators.facts import FEED, apply_rates
from flowledger.operators.joins import (
    footprint,
    semi_join,
    anti_join,
    lookup,
    split_by_bloom_filter,
    union_by_name,
)
from flowledger.plans import lots
from flowledger.plans.change_log import record_changes, with_change_sign
from flowledger.plans.current_rates import RateLookupCache
from flowledger.plans.silver import (
    FEED_REJECTED_TABLE,
    select_promoted_rows,
    select_quarantined_rows,
)
from flowledger.session import run_concurrently
from flowledger.sources.scratch import measured_checkpoint
from flowledger.sources.stored import quoted
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.batches import MicroBatch, FeedJob
from flowledger.streaming.memory import STATE_KEY, FactStateStore
from flowledger.streaming.tables import RAW_MESSAGE_TABLE, LEDGER_TABLE

VALID_MESSAGE_CONDITION = (
    "(fact_id is not null and fact_kind in ('deposit', 'withdrawal', 'fee')) is true"
)


def deduplicate_messages(batch: MicroBatch, *tables: str) -> DataFrame:
    """Return the batch's distinct messages, excluding any that an earlier batch wrote to one of `tables`."""
    return _drop_redelivered_messages(batch, batch.messages.distinct(), *tables)


def _drop_redelivered_messages(
    batch: MicroBatch, messages: DataFrame, *tables: str
) -> DataFrame:
    """Drop messages already in `tables`. Ids increase along the log, so only history overlapping the batch is read."""
    history = [] if batch.redelivered_from is None else batch.earlier(*tables)
    if not history:
        return messages
    overlap = union_by_name(df.select("message_id") for df in history).filter(
        col("message_id") >= batch.redelivered_from
    )
    return anti_join(
        messages,
        semi_join(overlap, batch.messages.select("message_id"), batch.size),
        batch.size,
    )


def _find_duplicate_keys(batch: MicroBatch) -> DataFrame:
    """Return the batch's keys that are already stored or repeated. For new keys, `first_id` is the first message id.

    Copies of a message share its key, so null keys and unknown kinds are counted too.
    """
    batch_keys = batch.messages.selectExpr(
        "fact_kind as stream", "fact_id", "message_id", "1L as claims", "0L as stored"
    )
    stored_keys = (
        batch.recalled.entries(batch.warehouse)
        .filter("stored != 0")
        .select(*STATE_KEY, "stored")
    )
    aggregates = (
        "min(message_id) as first_id",
        "sum(claims) as claims",
        "sum(stored) as stored",
    )
    key_counts = (
        union_by_name([batch_keys, stored_keys])
        .groupBy(*STATE_KEY)
        .agg(*map(expr, aggregates))
    )
    return key_counts.filter("claims > 1 or (claims = 1 and stored != 0)").selectExpr(
        "stream as fact_kind",
        "fact_id",
        "if(stored = 0, first_id, null) as first_id",
        "true as is_contested",
    )


def filter_accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the classified messages that contain a new fact."""
    return messages.filter("outcome = 'accepted'")


def append_raw_messages(
    batch: MicroBatch, new_messages: DataFrame | None = None
) -> None:
    """Append each message once, unchanged, partitioned by stream and event month.

    Pass `new_messages` if the batch's messages have already been deduplicated.
    """
    new_messages = (
        deduplicate_messages(batch, RAW_MESSAGE_TABLE)
        if new_messages is None
        else new_messages
    )
    is_valid = expr(VALID_MESSAGE_CONDITION)
    month = coalesce(month_label("occurred_at"), lit("undated"))
    partition_columns = {
        "stream": when(is_valid, col("fact_kind")).otherwise("rejected"),
        "month_slice": when(is_valid, month).otherwise("all"),
    }
    batch.append(
        RAW_MESSAGE_TABLE,
        new_messages.withColumns(partition_columns),
        list(partition_columns),
    )


class LandingJob(FeedJob):
    """Appends the feed to the raw message table without further processing."""

    name = "landing"

    def handle(self, batch: MicroBatch) -> None:
        append_raw_messages(batch)


class IngestionJob(FeedJob):
    """Maintains an append-only fact table of the first message per kind and id, however late duplicates arrive.

    Seen keys are kept in keyed state with no watermark, so they never expire. In a batch-built
    warehouse, the ids of existing live facts also count as seen.
    """

    name = "payments"
    memory = FactStateStore(partners=False)

    def handle(self, batch: MicroBatch) -> None:
        run_concurrently(
            batch.warehouse.spark, *self.writes(batch, self.classified(batch))
        )

    def classified(self, batch: MicroBatch) -> DataFrame:
        """Materialize the classified messages in columnar format, since many later steps each read a few columns."""
        return batch.spool(self.classify(batch))

    def classify(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's deduplicated messages with an `outcome` of 'accepted', 'resent' or 'rejected'.

        A message with a new, unique key has no duplicate or conflicting message, so it can skip the shuffle.
        """
        key_columns = ["fact_kind", "fact_id"]
        duplicate_keys, metrics = measured_checkpoint(
            _find_duplicate_keys(batch), size=footprint(*key_columns)
        )
        possible_duplicates, unique_messages = split_by_bloom_filter(
            batch.messages, duplicate_keys.select(key_columns), metrics["rows"]
        )
        flagged_messages = lookup(
            possible_duplicates.distinct(),
            duplicate_keys,
            key_columns,
            metrics["size"],
            spread_nulls_by=["message_id"],
        )
        return _drop_redelivered_messages(
            batch,
            union_by_name([flagged_messages, unique_messages]),
            FEED.live_table,
            FEED_REJECTED_TABLE,
        ).selectExpr(
            *map(quoted, batch.messages.columns),
            f"""case when not ({VALID_MESSAGE_CONDITION}) then 'rejected'
                     when message_id = if(is_contested, first_id, message_id) then 'accepted'
                     else 'resent' end as outcome""",
        )

    def promoted(self, messages: DataFrame) -> list[DataFrame]:
        """Return the signed, conformed facts promoted from `messages`: one DataFrame, or none if the job does no pricing."""
        return []

    def writes(
        self, batch: MicroBatch, messages: DataFrame
    ) -> list[Callable[[], object]]:
        """Return the writes for the classified messages. They run concurrently."""
        facts = filter_accepted_messages(messages).select(*FEED.layout.columns)
        rejected_messages = messages.filter("outcome != 'accepted'").select(
            *FEED.layout.columns, "outcome"
        )
        return [
            lambda: batch.append(FEED.live_table, facts),
            lambda: batch.append(FEED_REJECTED_TABLE, rejected_messages),
            lambda: record_changes(
                batch.warehouse,
                [with_change_sign(FEED.tag(facts), 1)],
                self.promoted(messages),
            ),
        ]


class PricingJob(IngestionJob):
    """Extends ingestion to price each new fact using the current rates and record message outcomes in a ledger."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.rates = RateLookupCache()

    def prepare(self) -> None:
        self.rates.book(self.warehouse.snapshot())

    def classify(self, batch: MicroBatch) -> DataFrame:
        """Classify and price the messages. Only new facts get an FX timestamp, so the rest skip the rate lookup."""
        layout = FEED.layout
        is_new = expr("outcome = 'accepted'")
        timestamped = (
            super()
            .classify(batch)
            .withColumn("fx_instant_ms", when(is_new, layout.instant()))
        )
        priced = apply_rates(
            self.rates.book(batch.warehouse).match(
                timestamped, layout.currency, layout.key
            ),
            layout,
        )
        return priced.withColumn(
            "quarantine_reason", when(is_new, col("quarantine_reason"))
        )

    def promoted(self, messages: DataFrame) -> list[DataFrame]:
        return [
            with_change_sign(
                FEED.conform(
                    filter_accepted_messages(messages).filter(
                        "quarantine_reason is null"
                    )
                ),
                1,
            )
        ]

    def writes(
        self, batch: MicroBatch, messages: DataFrame
    ) -> list[Callable[[], object]]:
        facts = lots.assign_partition(
            filter_accepted_messages(messages), lit(batch.lot)
        )
        return [
            *super().writes(batch, messages),
            lambda: batch.append(
                FEED.promoted_table,
                select_promoted_rows(facts, FEED),
                order=lots.get_fee_link_sort_order(FEED),
            ),
            lambda: batch.append(
                FEED.quarantine_table, select_quarantined_rows(facts, FEED)
            ),
            lambda: batch.append(LEDGER_TABLE, _build_ledger_entries(messages)),
        ]


def _sum_ledger_entries(entries: DataFrame) -> DataFrame:
    aggregates = expr("sum(message_count) as message_count"), expr(
        "sum(gbp_amount) as gbp_amount"
    )
    return entries.groupBy("stream", "outcome").agg(*aggregates)


def _build_ledger_entries(messages: DataFrame) -> DataFrame:
    entries = messages.selectExpr(
        "if(outcome = 'rejected', 'unknown', fact_kind) as stream",
        "if(outcome = 'accepted', coalesce(quarantine_reason, 'promoted'), outcome) as outcome",
        "1L as message_count",
        "gbp_amount",
    )
    return _sum_ledger_entries(entries)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return message counts and promoted GBP by stream and outcome at ingestion, across all batches."""
    return _sum_ledger_entries(warehouse.read(LEDGER_TABLE))
