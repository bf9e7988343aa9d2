"""An index for looking up a transaction's fees, or a fee's transaction, without a full scan of the promoted facts.

The index is a narrow projection of those facts, sorted by a hash of their link key and stored in small Parquet pages.
A filter on the requested hashes is pushed down to the Parquet reader, which skips all other pages regardless of the
id format.

The index is maintained lazily. Folders are immutable, so each entry records its source folder and stays valid for as
long as that folder is part of its table. Unindexed folders are scanned while that is cheaper than an index lookup,
and are then indexed as a new sorted run. Each new run merges the smaller existing runs, so the number of runs grows
logarithmically.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, substring_index, xxhash64

from flowledger.operators.flows import (
    FACT_COLUMNS,
    TRANSACTION_KEY,
    with_transaction_key,
)
from flowledger.operators.joins import union_by_name
from flowledger.plans import lots, silver
from flowledger.plans.accounting import reconcile
from flowledger.plans.build import FEED_METADATA_PREFIX
from flowledger.session import override_session_settings
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse, generate_folder_name

LINK_INDEX_TABLE = "shape.link_index"
LINK_INDEX_METADATA_KEY = f"{FEED_METADATA_PREFIX}links"
# A transaction and its fees have different link keys, so looking up a bulk payment reads none of its fees.
LINK_KEY = (*TRANSACTION_KEY, "is_fee")
PAGE_ENTRIES = 128
# Lookup hashes are inlined in the query plan. Above this many link keys, fall back to a join with all facts.
MOST_LINKS = 2**14
# Spark pushes an IN list down to Parquet as a chain of equality predicates, which must stay shallow.
HASHES_PER_LIST = 128
# An existing run is not merged while it has more than this many times the entries of the new run.
RUN_RATIO = 2


def with_link_key(facts_df: DataFrame, of_partners: bool = False) -> DataFrame:
    """Add the `LINK_KEY` columns to conformed facts. With `of_partners`, add the key of their linked facts instead."""
    return with_transaction_key(facts_df).withColumn(
        "is_fee", (col("stream") == "fee") != lit(of_partners)
    )


@contextmanager
def lookup_candidate_facts(
    warehouse: Warehouse, links: DataFrame
) -> Iterator[DataFrame]:
    """Yield a duplicate-free superset of the promoted facts that match `links`. Read the result within the block."""
    hashes = sorted(
        row[0]
        for row in links.select(xxhash64(*LINK_KEY))
        .distinct()
        .limit(MOST_LINKS + 1)
        .collect()
    )
    index = LinkIndex(warehouse)
    with override_session_settings(
        warehouse.spark,
        {"spark.sql.parquet.pushdown.inFilterThreshold": str(HASHES_PER_LIST)},
    ):
        candidates_df = (
            index.scan(index.origins)
            if len(hashes) > MOST_LINKS
            else index.search(hashes)
        )
        yield candidates_df.select(*FACT_COLUMNS)


class LinkIndex:
    """An index over the promoted fact folders (`origins`). `runs` holds each run's row count and covered origins."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._tables = {
            stream: warehouse.stored(stream.promoted_table)
            for stream in silver.get_priced_streams(warehouse)
        }
        self.origins = {
            _get_origin_id(*folder_entry)
            for table in self._tables.values()
            for folder_entry in table.folders.items()
        }
        self.runs: dict[str, dict] = warehouse.entry(LINK_INDEX_METADATA_KEY).get(
            "runs", {}
        )

    def scan(self, origins: Collection[str]) -> DataFrame:
        """Read all facts in the given source folders as index entries."""
        dfs = []
        write_id = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        for stream, table in self._tables.items():
            selected = table.of_folders(
                [
                    folder
                    for folder, partition in table.folders.items()
                    if _get_origin_id(folder, partition) in origins
                ]
            )
            df = selected.read(self.warehouse.spark, self.warehouse.root)
            df = stream.conform(
                df.withColumn(
                    "origin",
                    concat_ws("/", write_id, "lot") if selected.folders else df.lot,
                )
            )
            columns = (
                name if name in df.columns else f"string(null) as {name}"
                for name in FACT_COLUMNS
            )
            dfs.append(df.selectExpr(*columns, "origin"))
        return with_link_key(union_by_name(dfs)).select(
            xxhash64(*LINK_KEY).alias("link_hash"), *FACT_COLUMNS, "origin"
        )

    def search(self, hashes: list[int]) -> DataFrame:
        """Return the entries matching the hashes. New folders are indexed first if they exceed one page per hash."""
        unindexed_count = self.scan(self._uncovered()).count()
        if unindexed_count > len(hashes) * PAGE_ENTRIES:
            self._add_run(unindexed_count)
        dfs = [self.scan(self._uncovered())]
        if self.runs:
            stale_origins = sorted(self._covered() - self.origins)
            dfs.append(
                self.warehouse.read(LINK_INDEX_TABLE)
                .filter(~col("origin").isin(stale_origins))
                .drop("lot")
            )
        return union_by_name(dfs).filter(_build_hash_filter(hashes))

    def _covered(self) -> set[str]:
        return {origin for run in self.runs.values() for origin in run["origins"]}

    def _uncovered(self) -> set[str]:
        return self.origins - self._covered()

    def _add_run(self, rows: int) -> None:
        """Write a new run, raising unless it has one entry per fact. A bulk payment's fees are spread over tasks by id."""
        replaced_runs = []
        for run_name, run in sorted(
            self.runs.items(), key=lambda item: item[1]["rows"]
        ):
            if self.origins.isdisjoint(run["origins"]):
                replaced_runs.append(run_name)
            elif run["rows"] <= RUN_RATIO * rows:
                replaced_runs.append(run_name)
                rows += run["rows"]
        self.runs = {
            run_name: run
            for run_name, run in self.runs.items()
            if run_name not in replaced_runs
        }
        run_name, origins = f"run-{generate_folder_name()}", self._uncovered()
        entries_df = self.scan(origins).withColumn("lot", lit(run_name))
        rows = entries_df.count()
        # Disable dictionary encoding for the hashes, or the reader would decode the dictionary once per requested hash.
        options = {
            "parquet.page.row.count.limit": PAGE_ENTRIES,
            "parquet.enable.dictionary#link_hash": False,
        }
        layout = StorageLayout(lots.BY_PARTITION.slice_by, options=options)
        clustered_df = lots.clustered(entries_df, ["lot", "link_hash", "fact_id"], rows)
        reconcile(
            LINK_INDEX_TABLE,
            self.warehouse.write(LINK_INDEX_TABLE, clustered_df, layout, replaced_runs),
            {"rows": rows},
        )
        self.runs[run_name] = {"rows": rows, "origins": sorted(origins)}
        self.warehouse.enter(
            {LINK_INDEX_METADATA_KEY: {"runs": self.runs, "tables": [LINK_INDEX_TABLE]}}
        )


def _get_origin_id(folder: str, partition: str) -> str:
    """Build a folder id from its write id and `lot` partition value, both of which can be derived from its rows."""
    return f"{folder.split('/')[-2]}/{partition}"


def _build_hash_filter(hashes: list[int]) -> Column:
    if len(hashes) <= HASHES_PER_LIST:
        return expr(
            f"link_hash in ({', '.join(f'{link_hash}L' for link_hash in hashes)})"
            if hashes
            else "false"
        )
    middle = len(hashes) // 2
    return _build_hash_filter(hashes[:middle]) | _build_hash_filter(hashes[middle:])
