"""Tests for replaying a recorded feed as a stream."""

import pyarrow.parquet as pq

from flowledger.streaming import inbox


def test_file_written_by_one_task_has_multiple_row_groups_for_parallel_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inbox, "scratch_path", lambda *_: str(tmp_path / "inbox"))
    inbox.FeedReplay(
        spark.range(120_000, numPartitions=1).toDF("message_id"), "payment_feed", []
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("inbox/*/*.parquet"))
    assert (metadata.num_rows, metadata.num_row_groups) == (120_000, 3)
