"""Test helpers for tracking the partitions a job replaces and the rows its tasks read and shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from flowledger.sources.warehouse import Warehouse


@contextmanager
def track_replaced_partitions(warehouse: Warehouse) -> Iterator[dict[str, set[str]]]:
    """Yield a dict, populated on exit, mapping each table to the partitions that lost a directory from the manifest."""
    manifest_before = warehouse.manifest()
    replaced_by_table = {}
    yield replaced_by_table
    manifest_after = warehouse.manifest()
    for table, entry in manifest_before.items():
        active_dirs = manifest_after.get(table, {}).get("folders", {})
        if replaced := {
            partition
            for path, partition in entry.get("folders", {}).items()
            if path not in active_dirs
        }:
            replaced_by_table[table] = replaced


def capture_spark_events(spark, job: Callable[[], object], log_dir: Path) -> list[dict]:
    """Run `job` and return only the Spark events logged during its execution."""
    log_dir.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_text().splitlines()))


def count_input_rows(spark, job: Callable[[], object], log_dir: Path) -> int:
    """Run `job` and return the total number of input rows read across all tasks."""
    events = capture_spark_events(spark, job, log_dir)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def count_shuffled_rows(spark, job: Callable[[], object], log_dir: Path) -> int:
    """Run `job` and return the total number of shuffle rows written across all tasks."""
    task_metrics = (
        event["Task Metrics"]
        for event in capture_spark_events(spark, job, log_dir)
        if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
