"""A persistable index of rate points that can be updated incrementally, one cell at a time.

A cell is one currency in one month. Within it, each point records the start of the next point and the cell's own
time grid, which is used to bucket the range join. A metadata table with one row per cell holds that grid and the
cell's last point, the only one that can remain in effect after the cell ends. A new point therefore changes only
its own cell and that cell's metadata row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from flowledger.functions.instants import MS_PER_DAY
from flowledger.operators.asof import YEAR_2100_MS, AsOfIndex
from flowledger.operators.joins import ESTIMATED_ROW_BYTES, broadcast_if_small

FIRST_MONTH, LAST_MONTH = "1970-01", "2100-01"
_POINT_STRUCT_EXPR = "struct(valid_from_ms, valid_till_ms, rate_id, rate)"


def _clamp_timestamp(instant: Column) -> Column:
    return least(greatest(instant, lit(0)), lit(YEAR_2100_MS))


def get_rate_cell(currency_col: str, instant: Column) -> Column:
    """Return a cell key such as '2025-09-EUR'. Malformed codes map to 'other', and out-of-range times are clamped."""
    day = date_from_unix_date(floor(_clamp_timestamp(instant) / MS_PER_DAY).cast("int"))
    code = when(col(currency_col).rlike(r"^[A-Z]{3}\z"), col(currency_col)).otherwise(
        "other"
    )
    return concat(day.cast("string").substr(1, 8), code)


def is_cell_in_range(cell: str, first_cell: str, last_cell: str) -> bool:
    """Return whether `cell` is within an inclusive range of cells and has the same currency."""
    return cell[8:] == first_cell[8:] and first_cell <= cell <= last_cell


def range_covers_month(month: str, first_cell: str, last_cell: str) -> bool:
    """Return whether an inclusive range of cells covers `month`, after clamping it to the supported months."""
    return first_cell[:7] <= min(max(month, FIRST_MONTH), LAST_MONTH) <= last_cell[:7]


def with_rate_cell(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", get_rate_cell("currency", col("valid_from_ms")))


def index_cells(points: DataFrame) -> DataFrame:
    """Add `next_ms`, `grid` and `cell`. `points` must hold complete cells, with unique start times per currency."""
    cell_window = Window.partitionBy("cell", "currency")
    start_ms = _clamp_timestamp(col("valid_from_ms"))
    first_ms = F.min(start_ms).over(cell_window)
    last_ms = F.max(start_ms).over(cell_window)
    step_ms = floor((last_ms - first_ms) / count("*").over(cell_window)) + 1
    return with_rate_cell(points).select(
        *points.columns,
        lead("valid_from_ms")
        .over(cell_window.orderBy("valid_from_ms"))
        .alias("next_ms"),
        struct(
            first_ms.alias("first_ms"),
            last_ms.alias("last_ms"),
            step_ms.alias("step_ms"),
        ).alias("grid"),
        "cell",
    )


def build_cell_metadata(indexed_points: DataFrame) -> DataFrame:
    """Return the earliest start, `grid`, `last_point` and an upper bound on the join `size` per cell and currency."""
    return indexed_points.groupBy("cell", "currency").agg(
        expr("min(valid_from_ms) as valid_from_ms"),
        expr("max(grid) as grid"),
        expr(f"max({_POINT_STRUCT_EXPR}) as last_point"),
        expr(
            f"3 * count(*) * ({ESTIMATED_ROW_BYTES} + octet_length(currency)) as size"
        ),
    )


def _grid_step_expr(instant: str, grid: str) -> str:
    return f"least(greatest({instant}, {grid}.first_ms), {grid}.last_ms) div {grid}.step_ms"


@dataclass(frozen=True)
class StoredAsOfIndex:
    """Performs the same as-of join as `AsOfIndex`, using a persisted index instead of sorting the points."""

    cells: AsOfIndex
    intervals: DataFrame
    intervals_size: int

    @classmethod
    def open(
        cls, indexed_points: DataFrame, cell_metadata: DataFrame, size: int
    ) -> StoredAsOfIndex:
        """Load the index. `indexed_points` may omit cells that will not be queried; `size` covers those it includes."""
        cell_struct = "struct(cell, grid, last_point) as _found"
        entries = cell_metadata.selectExpr(
            "currency", "valid_from_ms", f"{2**63 - 1} as valid_till_ms", cell_struct
        )
        superseded_points = indexed_points.filter(
            "next_ms is not null and valid_from_ms < valid_till_ms"
        )
        intervals = superseded_points.withColumn(
            "valid_till_ms", least("valid_till_ms", "next_ms")
        ).selectExpr(
            "currency as _currency",
            "cell as _in_cell",
            f"explode(sequence({_grid_step_expr('valid_from_ms', 'grid')}, {_grid_step_expr('valid_till_ms - 1', 'grid')})) as _step",
            f"{_POINT_STRUCT_EXPR} as _point",
        )
        return cls(
            AsOfIndex.index(entries, "currency", ["_found"], []), intervals, size
        )

    def join(self, rows: DataFrame, series: str, instant: str) -> DataFrame:
        """As-of join each row to the latest cell starting at or before `instant`, then to the point in effect."""

        def is_in_effect(point: str) -> str:
            return f"{point}.valid_from_ms <= {instant} and {instant} < {point}.valid_till_ms"

        rows_with_cell = self.cells.join(rows, series, instant).drop("valid_from_ms")
        step_expr = f"coalesce({_grid_step_expr(instant, '_found.grid')}, {instant})"
        same_bucket = expr(
            f"{series} = _currency and _found.cell = _in_cell and {step_expr} = _step"
        )
        intervals = broadcast_if_small(self.intervals, self.intervals_size)
        return (
            rows_with_cell.join(
                intervals, same_bucket & expr(is_in_effect("_point")), "left"
            )
            .withColumn(
                "_point",
                expr(
                    f"if({is_in_effect('_found.last_point')}, _found.last_point, _point)"
                ),
            )
            .select(
                *rows.columns,
                "has_series",
                "_point.valid_from_ms",
                "_point.rate_id",
                "_point.rate",
            )
        )
