"""Size-tiered compaction of the folders written by feed batches, to limit the number of small files.

New batch partitions are rewritten into monthly partitions, alongside the folders those months already have. Folders
in a partition are merged only once `FAN_IN` of them are of similar size, and large folders are never merged. Each
row is therefore rewritten only a few times, and a month that receives no new rows keeps its files.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowledger.operators.facts import FEED
from flowledger.plans import gold, lots, month_totals, silver
from flowledger.plans.accounting import reconcile
from flowledger.session import map_concurrently
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import create_small_dataframe
from flowledger.sources.stored import StorageLayout, StoredTable
from flowledger.sources.warehouse import Warehouse, transactional
from flowledger.streaming import tables

FAN_IN = 4
# Folders up to about this size share the lowest tier. Folders of `MAX_COMPACTION_BYTES` or more are not merged.
SMALLEST_TIER_BYTES = 2**20
MAX_COMPACTION_BYTES = 2**30
BATCHES_PER_COMPACTION = 16

# The tables that batches append to, mapped to their sort columns.
APPEND_ONLY_TABLES = {
    tables.RAW_MESSAGE_TABLE: ["message_id"],
    FEED.live_table: ["message_id"],
    FEED.promoted_table: lots.get_fee_link_sort_order(FEED),
    FEED.quarantine_table: lots.get_fee_link_sort_order(FEED),
    silver.FEED_REJECTED_TABLE: ["message_id"],
    month_totals.TOO_LATE_TABLE: ["message_id"],
    tables.REJECTED_RATE_MESSAGE_TABLE: ["message_id"],
    tables.LEDGER_TABLE: ["stream", "outcome"],
    tables.JOURNAL_TABLE: ["received_on", "focal_company_id", "counterpart_id"],
    gold.UNMATCHED_TABLE: ["fact_id"],
    gold.NODE_TABLE: ["node_id"],
}


@transactional
def compact(
    warehouse: Warehouse, only: Collection[str] = tuple(APPEND_ONLY_TABLES)
) -> DataFrame:
    """Compact the feed tables. Returns each changed `table`, its `rows_written`, `folders_before` and `folders_after`.

    Only the `lot` partition column changes, except that fees whose links have been resolved are removed from the
    unmatched table. A failed run commits nothing.
    """

    def compact_table(table: str) -> tuple:
        before = warehouse.stored(table)
        new_partitions = [
            partition
            for partition in before.slices
            if before.slice_by[:1] == ["lot"] and not partition.startswith(lots.MERGED)
        ]
        rows_written = _compact_folders(
            warehouse, table, before.of_slices(new_partitions)
        )
        while (
            candidates := _select_compaction_candidates(
                warehouse, warehouse.stored(table)
            )
        ).folders:
            rows_written += _compact_folders(warehouse, table, candidates)
        return (
            table,
            rows_written,
            len(before.folders),
            len(warehouse.stored(table).folders),
        )

    if gold.UNMATCHED_TABLE in only:
        gold.apply_resolved_links(warehouse)
    report = map_concurrently(
        warehouse.spark,
        compact_table,
        (
            table
            for table in APPEND_ONLY_TABLES
            if table in only and warehouse.has(table)
        ),
    )
    schema = "table string, rows_written bigint, folders_before int, folders_after int"
    return create_small_dataframe(
        warehouse.spark, [row for row in report if row[1]], schema
    )


def _select_compaction_candidates(
    warehouse: Warehouse, stored: StoredTable
) -> StoredTable:
    """For each partition, select the folders in the lowest size tier that has at least `FAN_IN` of them."""
    folders_by_partition = defaultdict(list)
    candidates = []
    for folder, partition in stored.folders.items():
        folders_by_partition[partition].append(folder)
    for folders in (
        folders for folders in folders_by_partition.values() if len(folders) >= FAN_IN
    ):
        tiers = defaultdict(list)
        for folder in folders:
            if (
                size := HadoopPath(warehouse.spark, f"{warehouse.root}/{folder}").size()
            ) < MAX_COMPACTION_BYTES:
                tiers[int(math.log(max(size / SMALLEST_TIER_BYTES, 1), FAN_IN))].append(
                    folder
                )
        candidates += next(
            (
                tier_folders
                for _, tier_folders in sorted(tiers.items())
                if len(tier_folders) >= FAN_IN
            ),
            [],
        )
    return stored.of_folders(candidates)


def _compact_folders(warehouse: Warehouse, table: str, candidates: StoredTable) -> int:
    """Rewrite the given folders as one folder per partition and return the row count. Raises if the count changes."""
    if not candidates.folders:
        return 0
    df = candidates.read(warehouse.spark, warehouse.root)
    row_count = df.count()
    if FEED.layout.date in df.columns:
        df = lots.assign_final_partition(df, FEED)
    elif "lot" in df.columns:
        df = df.withColumn("lot", lit(f"{lots.MERGED}all"))
    clustered_df = lots.clustered(
        df, [*candidates.slice_by, *APPEND_ONLY_TABLES[table]], row_count
    )
    metrics = warehouse.adopt(
        table,
        warehouse.write_aside(table, clustered_df, StorageLayout(candidates.slice_by)),
        candidates,
    )
    reconcile(f"compacting {table}", metrics, {"rows": row_count})
    return row_count


class Compactor:
    """Compacts a running job's tables between batches and deletes the job's own superseded folders.

    Folders are deleted one compaction cycle after they are found to be unreferenced, giving readers time to finish.
    Folders from other jobs or runs are never deleted; `Warehouse.unused` lists those.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def after_batch(
        self,
        batch_count: int,
        job_tables: Collection[str],
        new_folders: Collection[str],
    ) -> None:
        self._written.update(new_folders)
        if batch_count % BATCHES_PER_COMPACTION:
            return
        with self._warehouse.transaction() as txn:
            compact(txn, job_tables)
        for folder in self._replaced:
            HadoopPath(txn.spark, f"{txn.root}/{folder}").remove()
        self._written.update(txn.draft.new_folders)
        self._replaced = self._warehouse.unused(self._written)
        self._written.difference_update(self._replaced)
