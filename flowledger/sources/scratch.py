"""Materialise intermediate results in the shared checkpoint directory so that they survive executor loss.

Where a function takes `measures`, each maps a name to a SQL aggregate expression, such as
`total="sum(amount)"`. Their values are returned as `Metrics`, along with the row count under `rows`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowledger.session import get_checkpoint_dir, scratch_path
from flowledger.sources.files import HadoopPath

Metrics = dict[str, Any]

MIN_ROWS_PER_FILE = 50_000
# Each row group is read by one task. Small row groups let all cores read a feed batch written by only a few tasks.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": MIN_ROWS_PER_FILE}


def compute_metrics(frame: DataFrame, **measures: str) -> Metrics:
    """Compute a DataFrame's metrics in a separate pass."""
    aggregates = (
        expr(sql).alias(name) for name, sql in {"rows": "count(*)", **measures}.items()
    )
    return frame.agg(*aggregates).first().asDict()


def observe_metrics(
    frame: DataFrame, **measures: str
) -> tuple[DataFrame, Callable[[], Metrics]]:
    """Collect a DataFrame's metrics during its next action, without an extra pass.

    Return the observed DataFrame and a function that fetches the metrics after the action has run.
    Metrics are collected in the action's final stage, where a retried task is counted only once.
    """
    observation = Observation()
    metrics = struct(
        *(
            expr(sql).alias(name)
            for name, sql in {"rows": "count(*)", **measures}.items()
        )
    )
    metrics_json = to_json(metrics, {"ignoreNullFields": "false"}).alias("figures")
    return frame.observe(observation, metrics_json), lambda: json.loads(
        observation.get["figures"]
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def measured_checkpoint(frame: DataFrame, **measures: str) -> tuple[DataFrame, Metrics]:
    """Checkpoint a DataFrame and return it with its metrics."""
    frame, get_metrics = observe_metrics(frame, **measures)
    return checkpoint(frame), get_metrics()


def spool(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Unlike `checkpoint`, this allows column pruning and accurate size statistics."""
    return _materialise_to_parquet(
        frame, scratch_path(frame.sparkSession, "spool"), frame.sparkSession
    )


def spool_with_metrics(frame: DataFrame, **measures: str) -> tuple[DataFrame, Metrics]:
    """Materialise a DataFrame as Parquet and return it with its metrics."""
    frame, get_metrics = observe_metrics(frame, **measures)
    return spool(frame), get_metrics()


@contextmanager
def temporary_spool(
    frame: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialise a DataFrame as temporary Parquet files, deleted on exit. Read it back with the `reader` session if given."""
    spark = reader or frame.sparkSession
    temp_dir = HadoopPath(spark, scratch_path(spark, "spool"))
    try:
        yield _materialise_to_parquet(
            frame, temp_dir.path, spark, **SMALL_ROW_GROUP_OPTIONS
        )
    finally:
        temp_dir.remove()


def get_parquet_write_options(spark: SparkSession, expected_rows: int = 0) -> dict:
    """Return Parquet write options. With `expected_rows`, even one task writes enough files for all cores to read.

    Hadoop's `_SUCCESS` markers are disabled because nothing in this project reads them.
    """
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    if expected_rows:
        options["maxRecordsPerFile"] = max(
            expected_rows // spark.sparkContext.defaultParallelism, MIN_ROWS_PER_FILE
        )
    return options


def _materialise_to_parquet(
    frame: DataFrame, path: str, reader: SparkSession, **options: object
) -> DataFrame:
    frame.write.options(**get_parquet_write_options(reader), **options).parquet(path)
    return reader.read.schema(frame.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
