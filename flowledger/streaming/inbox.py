"""Streaming file sources for the feeds: inbox folders that receive Parquet files of messages in log order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowledger.functions.instants import to_epoch_ms
from flowledger.operators.joins import union_by_name
from flowledger.session import map_concurrently, scratch_path
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import SMALL_ROW_GROUP_OPTIONS, compute_metrics
from flowledger.sources.tables import SCHEMAS, schema_to_ddl
from flowledger.streaming.batches import FeedJob

REPLAY_CHUNKS = 3


def read_inbox(
    spark: SparkSession, folder: str, feed: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream 'payment_feed' or 'rate_feed' messages from a folder, using the feed's declared schema."""
    reader = spark.readStream.schema(schema_to_ddl(SCHEMAS[feed])).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(str(folder))


def compute_chunk_boundaries(
    log_df: DataFrame, parts: int, column: str = "message_id"
) -> list[int]:
    """Split a column's range into `parts` equal-width chunks and return the upper bounds of all but the last."""
    bounds = compute_metrics(
        log_df, first=f"coalesce(min({column}), 0)", last=f"coalesce(max({column}), 0)"
    )
    return [
        bounds["first"] + (bounds["last"] - bounds["first"]) * part // parts
        for part in range(1, parts)
    ]


def get_log_chunk(
    log_df: DataFrame,
    boundaries: Sequence[int],
    chunk_index: int,
    column: str = "message_id",
) -> DataFrame:
    """Return the log chunk at a zero-based index, given boundaries from `compute_chunk_boundaries`."""
    chunk_df = (
        log_df.filter(f"{column} > {boundaries[chunk_index - 1]}")
        if chunk_index > 0
        else log_df
    )
    return (
        chunk_df.filter(f"{column} <= {boundaries[chunk_index]}")
        if chunk_index < len(boundaries)
        else chunk_df
    )


def compute_arrival_boundaries(
    log_dfs: Sequence[DataFrame], parts: int
) -> list[list[int]]:
    """Compute message id chunk boundaries for several logs, aligned on shared, evenly spaced arrival times.

    Each chunk ends with the last message received by its cutoff time, so each log's own order is preserved.
    """
    arrival_dfs = [
        df.select("message_id", to_epoch_ms("received_at").alias("received_ms"))
        for df in log_dfs
    ]
    boundary_exprs = {
        f"cut_{index}": f"coalesce(max(if(received_ms <= {cutoff_ms}, message_id, null)), min(message_id) - 1, 0)"
        for index, cutoff_ms in enumerate(
            compute_chunk_boundaries(union_by_name(arrival_dfs), parts, "received_ms")
        )
    }
    return [
        [boundaries[name] for name in boundary_exprs]
        for boundaries in (compute_metrics(df, **boundary_exprs) for df in arrival_dfs)
    ]


class FeedReplay:
    """Replays a recorded feed into a new inbox as a backfill, one chunk of message ids at a time.

    The first chunk is delivered immediately. `stream` reads the inbox.
    """

    def __init__(self, log_df: DataFrame, feed: str, boundaries: Sequence[int]):
        spark = log_df.sparkSession
        self._log, self._cuts = log_df, boundaries
        self._inbox = HadoopPath(spark, scratch_path(spark, feed))
        self._inbox.make_folder()
        self._delivered = 0
        self.stream = read_inbox(spark, self._inbox.path, feed)
        self.deliver()

    def deliver(self) -> None:
        """Write the next chunk to the inbox, if any remain."""
        if self._delivered > len(self._cuts):
            return
        chunk_df = get_log_chunk(self._log, self._cuts, self._delivered)
        chunk_df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{self._inbox.path}/delivery-{self._delivered}"
        )
        self._delivered += 1


def run_replays(job: FeedJob, stream: DataFrame, replays: Sequence[FeedReplay]) -> None:
    """Run the job until it has consumed the replays, one chunk per batch.

    Each chunk is delivered while the previous one is being processed. The stream therefore only sees
    complete chunks, in log order, without relying on file modification times or atomic renames.
    """

    def deliver_next_chunks() -> None:
        map_concurrently(job.warehouse.spark, FeedReplay.deliver, replays)

    job.drain(stream, meanwhile=deliver_next_chunks)
