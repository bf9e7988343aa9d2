"""Tests for partitioned writes of rows that are not sorted by the partition column."""

from flowledger import Warehouse
from flowledger.sources.stored import StorageLayout
from tests.comparing import assert_same_rows
from tests.watching import capture_spark_events


def make_interleaved_df(spark, num_output_partitions: int):
    return spark.range(2000, numPartitions=1).selectExpr(
        "id", f"concat('lot-', id % {num_output_partitions}) as lot"
    )


def test_write_with_few_partitions_avoids_sort(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "out")
    df = make_interleaved_df(spark, 6)
    original_conf = spark.conf.getAll
    events = capture_spark_events(
        spark,
        lambda: warehouse.write("shape.fact", df, StorageLayout(["lot"])),
        tmp_path / "log",
    )
    assert_same_rows(warehouse.read("shape.fact"), df)
    assert (
        max(
            event["Task Metrics"]["Peak Execution Memory"]
            for event in events
            if "Task Metrics" in event
        )
        == 0
    )
    assert spark.conf.getAll == original_conf


def test_write_with_more_partitions_than_concurrent_writers_preserves_all_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    df = make_interleaved_df(spark, 30)
    metrics = warehouse.write("shape.fact", df, StorageLayout(["lot"]), total="sum(id)")
    assert metrics == {"rows": 2000, "total": sum(range(2000))}
    assert_same_rows(warehouse.read("shape.fact"), df)
