"""Jobs on the rate feed: upsert the current rates and reprice the facts affected by new rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from flowledger.functions.instants import MS_PER_DAY
from flowledger.operators import rate_index
from flowledger.operators.facts import BAD_KEY, PRICE_COLUMNS, FactStream, price_facts
from flowledger.operators.joins import (
    fits_broadcast,
    footprint,
    anti_join,
    lookup,
    union_by_name,
)
from flowledger.operators.rates import (
    POINT_KEY,
    UNKNOWN_CURRENCY,
    RateLookup,
    parse_rate_messages,
)
from flowledger.plans import lots, silver
from flowledger.plans.accounting import reconcile
from flowledger.plans.current_rates import (
    CURRENT_RATE_TABLE,
    CELL_METADATA_TABLE,
    load_current_rate_lookup,
    upsert_rates,
)
from flowledger.session import map_concurrently, run_concurrently
from flowledger.sources.scratch import Metrics, measured_checkpoint
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.batches import MicroBatch, FeedJob
from flowledger.streaming.tables import REJECTED_RATE_MESSAGE_TABLE
from flowledger.streaming.upsert import FactChanges

CALENDAR_DAYS = 700_000


@dataclass(frozen=True)
class RateUpdates:
    """A batch's valid rate messages and the rate index cells they belong to."""

    messages: DataFrame
    cells: list[str]


def refresh_rates(batch: MicroBatch, messages: DataFrame) -> RateUpdates:
    """Upsert valid messages into the current rates (seeded from the export) and append invalid ones to the reject table."""
    parsed = parse_rate_messages(messages)
    valid_messages, invalid_messages = (
        parsed.filter("reason is null"),
        parsed.filter("reason is not null").drop("rate").distinct(),
    )
    for already_rejected in batch.earlier(REJECTED_RATE_MESSAGE_TABLE):
        invalid_messages = invalid_messages.join(
            already_rejected, "message_id", "left_anti"
        )
    cells, _ = run_concurrently(
        batch.warehouse.spark,
        lambda: upsert_rates(batch.warehouse, valid_messages),
        lambda: batch.append(REJECTED_RATE_MESSAGE_TABLE, invalid_messages),
    )
    return RateUpdates(valid_messages, cells)


def repartition_pending_facts(warehouse: Warehouse, stream: FactStream) -> None:
    """Move facts quarantined by a rate gap since the last call into the partitions of their rate cells."""
    table = stream.quarantine_table
    if pending_partitions := [
        partition
        for partition in warehouse.stored(table).slices
        if partition.endswith(lots.GAP) and not lots.parse_partition_cell(partition)
    ]:
        pending_facts = lots.assign_final_partition(
            warehouse.read(table, pending_partitions), stream
        )
        row_count = pending_facts.count()
        clustered = lots.clustered(
            pending_facts, ["lot", stream.layout.date, stream.layout.key], row_count
        )
        reconcile(
            f"filing {table}",
            warehouse.write(table, clustered, lots.BY_PARTITION, pending_partitions),
            {"rows": row_count},
        )


def reprice_facts(
    warehouse: Warehouse, updates: RateUpdates, only_waiting: bool
) -> list[FactChanges]:
    """Reprice the facts affected by `updates` and move each to the right table and partition. Call after `refresh_rates`.

    With `only_waiting`, only facts that fell in a rate gap are repriced, whether or not they have since been released,
    and only the partitions of the affected cells are read. Otherwise the promoted facts of the affected months and all
    quarantined facts are read too. Returns the changes for each stream that has any.
    """
    streams = silver.get_priced_streams(warehouse)
    if not updates.cells or not streams:
        return []
    (intervals, interval_metrics), rate_lookup, _ = run_concurrently(
        warehouse.spark,
        lambda: _compute_affected_intervals(warehouse, updates),
        lambda: load_current_rate_lookup(warehouse, updates.cells),
        lambda: map_concurrently(
            warehouse.spark,
            lambda stream: repartition_pending_facts(warehouse, stream),
            streams * only_waiting,
        ),
    )
    revisions = map_concurrently(
        warehouse.spark,
        _Repricer(
            warehouse, rate_lookup, only_waiting, intervals, interval_metrics
        ).apply,
        streams,
    )
    return [changes for changes in revisions if changes is not None]


def _compute_affected_intervals(
    warehouse: Warehouse, updates: RateUpdates
) -> tuple[DataFrame, Metrics]:
    """Return disjoint intervals per cell and currency, from the first updated rate point to the point after the last."""
    updated_points = warehouse.read(CURRENT_RATE_TABLE, updates.cells).join(
        updates.messages, POINT_KEY, "left_semi"
    )
    cell_bounds = updated_points.groupBy("cell", "currency").agg(
        expr("min(valid_from_ms) as from_ms"),
        expr("max_by(next_ms, valid_from_ms) as next_ms"),
    )
    next_cell_starts = warehouse.read(CELL_METADATA_TABLE).selectExpr(
        "cell",
        "currency",
        "lead(valid_from_ms) over (partition by currency order by valid_from_ms) as next_cell_ms",
    )
    intervals = cell_bounds.join(next_cell_starts, ["cell", "currency"]).selectExpr(
        "cell",
        "currency",
        "from_ms",
        f"coalesce(next_ms, next_cell_ms, {2**63 - 1}) as till_ms",
    )
    return measured_checkpoint(
        intervals.select(
            "*",
            rate_index.get_rate_cell("currency", col("till_ms") - 1).alias("last_cell"),
            expr("from_ms = min(from_ms) over (partition by currency) as is_first"),
        ),
        from_ms="min(from_ms)",
        till_ms="max(till_ms)",
        cells="collect_set(array(cell, last_cell))",
        size=footprint("currency"),
    )


@dataclass(frozen=True)
class _Repricer:
    warehouse: Warehouse
    book: RateLookup
    only_waiting: bool
    spans: DataFrame
    # Metrics aggregated over all intervals in `spans`.
    extent: Metrics

    def apply(self, stream: FactStream) -> FactChanges | None:
        partitions_by_table = self._lots_to_open(stream)
        if not any(partitions_by_table.values()):
            return None
        changed, metrics = measured_checkpoint(
            self._changed(
                stream,
                union_by_name(
                    self.warehouse.read(table, partitions)
                    for table, partitions in partitions_by_table.items()
                ),
            ),
            lots="collect_set(lot)",
            size=footprint(*lots.get_fee_link_sort_order(stream)),
        )
        if not metrics["rows"]:
            return None
        self._rewrite_lots(stream, changed, metrics)
        return FactChanges.of(
            stream.conform(changed), metrics["size"], gbp_before="previous.gbp_amount"
        )

    def _lots_to_open(self, stream: FactStream) -> dict[str, list[str]]:
        """Return the partitions to read, by table. A currency's first rate point affects quarantined facts of any month."""

        def is_affected(partition: str) -> bool:
            if cell := lots.parse_partition_cell(partition):
                return any(
                    rate_index.is_cell_in_range(cell, *cell_range)
                    for cell_range in self.extent["cells"]
                )
            if self.only_waiting:
                return False
            month = lots.parse_partition_month(partition)
            return not month or any(
                rate_index.range_covers_month(month, *cell_range)
                for cell_range in self.extent["cells"]
            )

        promoted, quarantined = (
            self.warehouse.stored(table)
            for table in (stream.promoted_table, stream.quarantine_table)
        )
        return {
            stream.promoted_table: list(filter(is_affected, promoted.slices)),
            stream.quarantine_table: [
                partition
                for partition in quarantined.slices
                if not self.only_waiting or is_affected(partition)
            ],
        }

    def _stored(self, stream: FactStream, partitions: Sequence[str]) -> DataFrame:
        return union_by_name(
            self.warehouse.read(table, partitions)
            for table in (stream.promoted_table, stream.quarantine_table)
        )

    def _near(self, date_column: str) -> Column:
        """Build a coarse date predicate that is pushed down to the scan. Bounds outside the calendar range are omitted."""
        first_day, last_day = (
            self.extent[bound] // MS_PER_DAY for bound in ("from_ms", "till_ms")
        )
        predicates = (
            f"{date_column} {op} date_from_unix_date({days})"
            for op, days in ((">=", first_day), ("<", last_day + 1))
            if abs(days) < CALENDAR_DAYS
        )
        return expr(" and ".join(predicates) or "true")

    def _changed(self, stream: FactStream, stored: DataFrame) -> DataFrame:
        layout = stream.layout
        pricing_result = struct(*PRICE_COLUMNS, "quarantine_reason")
        # A currency's first rate point changes the quarantine reason even for facts that predate it.
        was_unknown_currency = col("quarantine_reason") == UNKNOWN_CURRENCY
        candidates = stored.filter(f"not quarantine_reason <=> '{BAD_KEY}'").filter(
            was_unknown_currency | self._near(layout.date)
        )
        intervals = self.spans.withColumnRenamed("currency", layout.currency)
        candidates = lookup(
            candidates.withColumn("at_ms", layout.instant()),
            intervals,
            [layout.currency],
            self.extent["size"],
            "inner",
        )
        meets_lower_bound = expr("at_ms >= from_ms") | was_unknown_currency & col(
            "is_first"
        )
        candidates = candidates.filter(meets_lower_bound & expr("at_ms < till_ms"))
        repriced = price_facts(
            candidates.select(*layout.columns, "lot", pricing_result.alias("previous")),
            layout,
            self.book,
        )
        return repriced.filter(pricing_result != col("previous"))

    def _rewrite_lots(
        self, stream: FactStream, changed: DataFrame, metrics: Metrics
    ) -> None:
        """Overwrite the partitions that contain a changed fact. Raises if their total row count changes.

        Batch-built fees share one partition. Its first rewrite splits it by month, so it is only rewritten once.
        Feed facts keep their partitions. In large ones, unchanged rows are copied as is and only changed rows are sorted.
        """
        key_columns = [
            column for column in (stream.layout.key, stream.kind_column) if column
        ]
        stored = self._stored(stream, metrics["lots"])
        row_count = stored.count()
        changed, unchanged = changed.select(stored.columns), anti_join(
            stored, changed.select(key_columns), metrics["size"]
        )
        merged = union_by_name([changed, unchanged])
        merged = (
            merged
            if stream.kind_column
            else lots.assign_final_partition(merged, stream)
        )
        sort_changed_only = (
            stream.kind_column
            and row_count > lots.ONE_FILE_ROWS
            and fits_broadcast(metrics["size"])
        )
        selectors_by_table = {
            stream.promoted_table: silver.select_promoted_rows,
            stream.quarantine_table: silver.select_quarantined_rows,
        }

        def rewrite_table(table: str) -> int:
            select_rows = selectors_by_table[table]
            sort_columns = ["lot", *lots.get_fee_link_sort_order(stream)]
            if sort_changed_only:
                output_df = union_by_name(
                    [
                        select_rows(unchanged, stream),
                        lots.clustered(
                            select_rows(changed, stream), sort_columns, metrics["rows"]
                        ),
                    ]
                )
            else:
                output_df = lots.clustered(
                    select_rows(merged, stream), sort_columns, row_count
                )
            return self.warehouse.write(
                table, output_df, lots.BY_PARTITION, metrics["lots"]
            )["rows"]

        rows_written = sum(
            map_concurrently(self.warehouse.spark, rewrite_table, selectors_by_table)
        )
        reconcile(
            f"repricing {stream.name}", {"rows": rows_written}, {"rows": row_count}
        )


class RateRefreshJob(FeedJob):
    """Keeps the exchange-rate dimension up to date. Validity intervals of adjacent rate points are never trimmed."""

    name = "rates"

    def handle(self, batch: MicroBatch) -> None:
        refresh_rates(batch, batch.messages)
