"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, pmod, xxhash64

from flowledger.operators.joins import footprint, semi_join, anti_join, lookup
from flowledger.operators.ranking import with_running_total
from flowledger.session import scratch_path, override_session_settings
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import measured_checkpoint

CheckpointFn = Callable[[DataFrame], DataFrame]


def select_document_columns(
    documents: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, so other columns are pruned and cannot clash with internal ones."""
    return documents.selectExpr(
        "bigint(doc_id) as doc_id", "string(text) as text", *extra_columns
    )


def with_storage_position(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and each row's zero-based `position` in the write order of its Parquet table.

    Spark does not guarantee file read order, so the position is the row's index within its file plus the row count
    of all earlier files. Text is not shuffled. The position is null for rows that were not read from Parquet.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        rows = documents.select(
            "doc_id",
            "text",
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
        )
    except AnalysisException:
        return documents.selectExpr("doc_id", "text", "bigint(null) as position")
    files = rows.groupBy("file").agg(expr("max(row) + 1 as rows"))
    files = files.withColumn(
        "task", expr(r"try_cast(regexp_extract(file, r'part-(\d+)[^/]*$') as bigint)")
    )
    files = with_running_total(
        files, [], ["task", length("file"), "file"], "rows", "end"
    )
    file_offsets, metrics = measured_checkpoint(
        files.selectExpr("file", "end - rows as start"), size=footprint("file")
    )
    return lookup(rows, file_offsets, ["file"], metrics["size"]).selectExpr(
        "doc_id", "text", "start + row as position"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that writes a DataFrame to the shared checkpoint directory and reads it back.

    This limits recomputation after an executor loss to one step. Upstream shuffle files are cleaned up
    as soon as a checkpoint is written, and all checkpoints are deleted when the context exits.
    """
    checkpoint_dir = HadoopPath(spark, scratch_path(spark, "work"))
    checkpoint_ids = count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{checkpoint_dir.path}/{next(checkpoint_ids)}"
        with override_session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        checkpoint_dir.remove()


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to handle skewed keys.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own partial results
    (sum, min or max). Groups are salted by `spread_by` and pre-aggregated per salt, so only the partial rows are
    combined in a single task. The result is then joined back on the keys and salt. The keys must not be null.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items())
    )
    final_aggs = (
        agg_fn(F.col(name)).over(Window.partitionBy(*keys)).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    return salted.join(
        partial_aggs.select(*keys, "_salt", *final_aggs), [*keys, "_salt"]
    ).drop("_salt")


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept in `keep_flags` (doc_id, kept), with all columns and one row per id.

    Only dropped or duplicated ids are joined, so text is not shuffled as long as those ids can be broadcast.
    Rows with a null id are dropped.
    """
    by_id = keep_flags.groupBy("doc_id").agg(
        expr("bool_or(kept) as kept"), expr("count(*) as times")
    )
    affected_ids, metrics = measured_checkpoint(
        by_id.filter("not kept or times > 1"), size=footprint(), kept="count_if(kept)"
    )
    valid_docs = documents.filter("doc_id is not null")
    kept_docs = anti_join(valid_docs, affected_ids.select("doc_id"), metrics["size"])
    if metrics["kept"]:
        duplicates = semi_join(
            valid_docs, affected_ids.filter("kept").select("doc_id"), metrics["size"]
        )
        kept_docs = kept_docs.unionByName(duplicates.dropDuplicates(["doc_id"]))
    return kept_docs.to(documents.schema)
