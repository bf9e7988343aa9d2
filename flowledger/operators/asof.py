"""A point-in-time (as-of) join that never sorts or aggregates the large side.

A timestamp matches only the latest point that starts at or before it, and only if that point
has not yet expired. Truncating each point at the start of the next turns this rule into
non-overlapping intervals. Each series then gets a time grid with about one cell per point.
Exploding every interval into the cells it overlaps turns the range join into an equi-join,
with about two candidates per row for both dense and sparse series.

Points have the columns `valid_from_ms` (inclusive) and `valid_till_ms` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from flowledger.functions.instants import MS_PER_DAY
from flowledger.operators.joins import broadcast_if_small, footprint, lookup
from flowledger.sources.scratch import measured_checkpoint

START_DAY = f"valid_from_ms div {MS_PER_DAY}"
# Maximum number of points in a series that is sorted by a single task.
WHOLE_SERIES_POINT_LIMIT = 1_000_000
# An outlier start time must not push all other points into one cell, so grids are clamped to 1970-2100
# and cells span at most one day, unless that would exceed MAX_CELLS_PER_POINT.
YEAR_2100_MS = 4_102_444_800_000
MAX_CELLS_PER_POINT = 64

_GRID_COLUMNS = ("_first_ms", "_last_ms", "_cell_ms")


def with_next_point(
    points: DataFrame,
    series: str,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Add a `next` struct with the `order_by` and `carry` columns of the next point in the same series.

    `block` is an expression that must be non-decreasing in sort order. If given, each block is sorted
    separately so that no task holds a whole series, and its last row gets the first point of the next block.
    """
    point = struct(*order_by, *carry)
    if block is None:
        return points.withColumn(
            "next", lead(point).over(Window.partitionBy(series).orderBy(*order_by))
        )
    blocks = points.withColumn("_block", expr(block))
    first_points = blocks.groupBy(series, "_block").agg(F.min(point).alias("_head"))
    next_first_points = first_points.withColumn(
        "_head", lead("_head").over(Window.partitionBy(series).orderBy("_block"))
    )
    next_in_block = lead(point).over(
        Window.partitionBy(series, "_block").orderBy(*order_by)
    )
    joined = blocks.join(next_first_points, [series, "_block"])
    return joined.withColumn("next", coalesce(next_in_block, "_head")).drop(
        "_block", "_head"
    )


def _build_time_grids(points: DataFrame) -> DataFrame:
    """Build a grid of equal-width cells for each series, from its earliest to its latest start time."""
    clamped_start = least(greatest("valid_from_ms", lit(0)), lit(YEAR_2100_MS))
    time_ranges = points.groupBy("_series").agg(
        F.min(clamped_start).alias("_first_ms"),
        F.max(clamped_start).alias("_last_ms"),
        expr("count(*) as _points"),
    )
    spacing = "(_last_ms - _first_ms) div _points"
    cell_ms = f"greatest(least({spacing}, {MS_PER_DAY}), {spacing} div {MAX_CELLS_PER_POINT}) + 1"
    return time_ranges.withColumn("_cell_ms", expr(cell_ms))


def _get_grid_cell(instant: str) -> Column:
    """Return a timestamp's cell, clamped to the grid so that open-ended intervals explode into a bounded row count."""
    return expr(f"least(greatest({instant}, _first_ms), _last_ms) div _cell_ms")


@dataclass(frozen=True)
class AsOfIndex:
    """A time series index that is built once and reused across point-in-time joins."""

    grids: DataFrame
    grids_size: int
    intervals: DataFrame
    intervals_size: int

    @classmethod
    def index(
        cls,
        points: DataFrame,
        series: str,
        values: Sequence[str],
        tie_break: Sequence[str],
    ) -> AsOfIndex:
        """Index points, keeping the `values` columns. For equal start times, the last point by `tie_break` applies."""
        points = points.withColumnRenamed(series, "_series")
        grids, grid_metrics = measured_checkpoint(
            _build_time_grids(points), size=footprint("_series"), longest="max(_points)"
        )
        grids = grids.select("_series", *_GRID_COLUMNS)

        block = (
            START_DAY
            if (grid_metrics["longest"] or 0) > WHOLE_SERIES_POINT_LIMIT
            else None
        )
        with_next = with_next_point(
            points, "_series", ["valid_from_ms", *tie_break], block=block
        )
        truncated = with_next.selectExpr(
            "*", "least(valid_till_ms, next.valid_from_ms) as _until_ms"
        )
        cells = sequence(
            _get_grid_cell("valid_from_ms"), _get_grid_cell("_until_ms - 1")
        )
        intervals = lookup(
            truncated.filter("valid_from_ms < _until_ms"),
            grids,
            ["_series"],
            grid_metrics["size"],
        ).select(
            col("_series").alias("_owner"),
            explode(cells).alias("_cell"),
            "valid_from_ms",
            "_until_ms",
            *values,
        )
        intervals, interval_metrics = measured_checkpoint(
            intervals, size=footprint("_owner")
        )
        return cls(grids, grid_metrics["size"], intervals, interval_metrics["size"])

    def join(self, rows: DataFrame, series: str, instant: str) -> DataFrame:
        """Left join each row to the `valid_from_ms` and values of the single point in effect at `instant`.

        `has_series` indicates whether the row's series has any points. A small index is
        broadcast, so the rows are not shuffled. Otherwise the join shuffles by series and
        time cell, which spreads even the most frequent series across partitions.
        """
        with_grid = lookup(
            rows.withColumn("_series", col(series)),
            self.grids,
            ["_series"],
            self.grids_size,
        )
        # Rows without a series never match. Use their timestamp as the cell so that they do not skew the shuffle.
        same_cell = expr("_series = _owner") & (
            coalesce(_get_grid_cell(instant), instant) == col("_cell")
        )
        in_interval = expr(f"valid_from_ms <= {instant} and {instant} < _until_ms")
        return (
            with_grid.join(
                broadcast_if_small(self.intervals, self.intervals_size),
                same_cell & in_interval,
                "left",
            )
            .withColumn("has_series", isnotnull("_cell_ms"))
            .drop("_series", *_GRID_COLUMNS, "_owner", "_cell", "_until_ms")
        )
