"""Helpers for running this package's Arrow and numpy code in Spark tasks, on size-bounded chunks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import flowledger
from flowledger.llm.arrays import run_start_mask
from flowledger.session import scratch_path
from flowledger.sources.files import HadoopPath

CHUNK_SIZE = 2**20
CHUNK_ROWS = 4096

# Output columns in schema order: Arrow arrays, numpy arrays or lists.
Columns = Sequence

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers, whether or not they have it installed."""
    sc = spark.sparkContext
    package_dir = Path(flowledger.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = HadoopPath(spark, scratch_path(spark, package_dir.name) + ".zip")
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.qualified())
        _shipped_app_ids.add(sc.applicationId)


def pieces(
    batches: Iterable[pa.RecordBatch],
    column_name: str,
    size: int = CHUNK_SIZE,
    rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes or elements of `column_name`, and at most `rows` rows."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column_name].type)
            else pc.binary_length
        )
        row_sizes = np.maximum(
            length_fn(batch[column_name]).fill_null(0).to_numpy().astype(np.int64),
            -(-size // rows),
        )
        starts = np.flatnonzero(
            run_start_mask((np.cumsum(row_sizes) - row_sizes) // size)
        )
        for start, length in zip(starts, np.diff(starts, append=len(row_sizes))):
            yield batch.slice(start, length)


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can call to convert columns to a record batch with the given schema."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = (
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        )
        return pa.record_batch(list(arrays), arrow_schema)

    return build_batch


def map_partitions(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through `function`."""
    build_batch = make_batch_builder(frame.sparkSession, schema)
    return frame.mapInArrow(lambda batches: map(build_batch, function(batches)), schema)


def map_chunks(
    frame: DataFrame,
    column_name: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **limits: int,
) -> DataFrame:
    """Apply `function` to each size-bounded chunk of the DataFrame, as split by `pieces`."""
    return map_partitions(
        frame,
        lambda batches: map(function, pieces(batches, column_name, **limits)),
        schema,
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group. The caller must choose keys that bound the group size."""
    build_batch = make_batch_builder(frame.sparkSession, schema)
    return frame.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(function(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    left_keys: Sequence[str],
    right_df: DataFrame,
    right_keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each cogroup of two DataFrames. The caller must choose keys that bound the group size."""
    build_batch = make_batch_builder(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*left_keys).cogroup(right_df.groupBy(*right_keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(build_batch(function(left, right))), schema
    )


def column(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous array."""
    return table[name].combine_chunks()
