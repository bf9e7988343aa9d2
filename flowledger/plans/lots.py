"""Partitioning of priced, quarantined and feed facts by the `lot` column, so that a change rewrites few partitions.

build-2025-09            an ingested month; fees are not ingested by month, and start in `build-all`
build-2025-09-held       that month's quarantined facts
build-2025-09-gap        that month's facts quarantined because of a gap in the rates
payments-7               a feed batch, which also has a gap partition
merged-2025-09           feed facts after compaction
build-2025-09-EUR-gap    facts that are or were waiting for a rate in that cell; `merged-` for feed facts
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from flowledger.functions.instants import month_label
from flowledger.operators.facts import FEED, FactStream
from flowledger.operators.rate_index import get_rate_cell
from flowledger.operators.rates import NO_RATE_POINT
from flowledger.sources.stored import StorageLayout

BY_PARTITION = StorageLayout(["lot"])
BUILT, MERGED = "build-", "merged-"
GAP, HELD = "-gap", "-held"
IS_GAP_PARTITION = f"lot like '%{GAP}'"
ONE_FILE_ROWS = 250_000

_CELL_PARTITION_PATTERN = re.compile(rf"\w+-(\d{{4}}-\d\d-(?:[A-Z]{{3}}|other)){GAP}")
_MONTH_PARTITION_PATTERN = re.compile(rf"(?:{BUILT}|{MERGED})(\d{{4}}-\d\d)")


def get_build_partition(stream: FactStream) -> Column:
    """Return the partition value for a classified sheet fact. Promoted and quarantined facts never share a partition."""
    reason = col("quarantine_reason")
    suffix = when(reason == NO_RATE_POINT, GAP).when(reason.isNotNull(), HELD)
    return concat_ws("", lit(BUILT), stream.month_slice(), suffix)


def assign_partition(classified_df: DataFrame, partition: Column) -> DataFrame:
    """Assign classified facts to `partition`, or to its gap partition if they fall in a gap in the rates."""
    in_rate_gap = col("quarantine_reason") == NO_RATE_POINT
    return classified_df.withColumn(
        "lot", when(in_rate_gap, concat(partition, lit(GAP))).otherwise(partition)
    )


def assign_final_partition(facts: DataFrame, stream: FactStream) -> DataFrame:
    """Assign facts to their final partition: by rate cell if they are in a gap partition, otherwise by month."""
    layout = stream.layout
    cell_suffix = concat(get_rate_cell(layout.currency, layout.instant()), lit(GAP))
    suffix = when(expr(IS_GAP_PARTITION), cell_suffix).otherwise(
        coalesce(month_label(layout.date), lit("undated"))
    )
    return facts.withColumn(
        "lot", concat(lit(MERGED if stream is FEED else BUILT), suffix)
    )


def parse_partition_cell(partition: str) -> str | None:
    """Return the rate cell of a per-cell gap partition, or None for any other partition."""
    match = _CELL_PARTITION_PATTERN.fullmatch(partition)
    return match and match[1]


def parse_partition_month(partition: str) -> str | None:
    """Return the month of a monthly partition of promoted facts, or None for any other partition."""
    match = _MONTH_PARTITION_PATTERN.fullmatch(partition)
    return match and match[1]


def of_months(lots: Iterable[str], months: Iterable[str]) -> list[str]:
    """Filter a transaction stream's partitions to those that hold the given ingested months."""
    prefixes = tuple(BUILT + month for month in months)
    return [partition for partition in lots if partition.startswith(prefixes)]


def clustered(rows: DataFrame, order: Sequence[str], max_rows: int) -> DataFrame:
    """Partition and sort rows by `order` for writing, so that each key falls in one page of one file."""
    partitioned_df = (
        rows.coalesce(1)
        if max_rows <= ONE_FILE_ROWS
        else rows.repartitionByRange(*order)
    )
    return partitioned_df.sortWithinPartitions(*order)


def get_fee_link_sort_order(stream: FactStream) -> list[str]:
    """Return the sort columns within a partition that let lookups of a transaction or its fees read few pages."""
    return [
        column
        for column in ("link_id", stream.layout.key)
        if column in stream.layout.columns
    ]
