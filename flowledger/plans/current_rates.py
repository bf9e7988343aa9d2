"""Current rates maintained by a feed, stored pre-indexed and partitioned by cell (currency and month)."""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowledger.operators import rate_index
from flowledger.operators.joins import union_by_name
from flowledger.operators.rates import RateCoverage, RateLookup, upsert_points
from flowledger.plans import silver
from flowledger.sources.scratch import compute_metrics
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse, transactional

CURRENT_RATE_TABLE = "core.current_rate"
CELL_METADATA_TABLE = "core.current_rate_cell"
BY_CELL = StorageLayout(["cell"])


def resolve_rate_table(warehouse: Warehouse) -> str:
    """Return the name of the feed-maintained rate table if it exists, otherwise that of the exported rate table."""
    return (
        CURRENT_RATE_TABLE if warehouse.has(CURRENT_RATE_TABLE) else silver.RATE_TABLE
    )


def read_current_points(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(resolve_rate_table(warehouse)).drop("next_ms", "grid", "cell")


def load_current_rate_lookup(
    warehouse: Warehouse, cells: Collection[str] | None = None
) -> RateLookup:
    """Load the current rate lookup. With `cells`, it is only valid for timestamps whose latest point is in those cells."""
    if not warehouse.has(CURRENT_RATE_TABLE):
        return silver.load_rate_lookup(warehouse)
    indexed_points = warehouse.read(CURRENT_RATE_TABLE, cells)
    cell_metadata = warehouse.read(CELL_METADATA_TABLE)
    as_of_index = rate_index.StoredAsOfIndex.open(
        indexed_points, cell_metadata, warehouse.figures(CELL_METADATA_TABLE)["size"]
    )
    return RateLookup(
        as_of_index, RateCoverage.of(warehouse.figures(silver.COVERAGE_TABLE))
    )


class RateLookupCache:
    """Caches the result of `load_current_rate_lookup` across batches until the rates change."""

    def __init__(self):
        self._edition: dict | None = None
        self._book: RateLookup | None = None
        self._loading = threading.Lock()

    def book(self, warehouse: Warehouse) -> RateLookup:
        table_version = warehouse.entry(resolve_rate_table(warehouse))
        with self._loading:
            if table_version != self._edition:
                self._book, self._edition = (
                    load_current_rate_lookup(warehouse),
                    table_version,
                )
            return self._book


@transactional
def upsert_rates(warehouse: Warehouse, usable_messages: DataFrame) -> list[str]:
    """Upsert the messages' rate points and return the affected cells. No other cell is read or written.

    The first call seeds the table from the exported rates, so it writes every cell.
    """
    cells = compute_metrics(
        rate_index.with_rate_cell(usable_messages), cells="collect_set(cell)"
    )["cells"]
    cells_to_overwrite = cells if warehouse.has(CURRENT_RATE_TABLE) else None
    if cells_to_overwrite == []:
        return cells
    points = upsert_points(
        warehouse.read(resolve_rate_table(warehouse), cells_to_overwrite),
        usable_messages,
    )
    warehouse.write(
        CURRENT_RATE_TABLE, rate_index.index_cells(points), BY_CELL, cells_to_overwrite
    )
    metadata_dfs = [
        rate_index.build_cell_metadata(
            warehouse.read(CURRENT_RATE_TABLE, cells_to_overwrite)
        )
    ]
    if cells_to_overwrite:
        metadata_dfs.append(
            warehouse.read(CELL_METADATA_TABLE).filter(
                ~col("cell").isin(cells_to_overwrite)
            )
        )
    warehouse.write(
        CELL_METADATA_TABLE,
        union_by_name(metadata_dfs).hint("rebalance"),
        size="coalesce(sum(size), 0)",
    )
    return cells
