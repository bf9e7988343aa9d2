"""Spark session setup, shared scratch storage, and helpers for running independent jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build or micro-batch generates a few hundred classes. Cache them all so that later plans can reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Every sort, aggregate and broadcast allocates at least one memory page, which by default is up to 64 MiB.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_settings_lock = threading.Lock()
# Maps each active settings override to its reference count and the original values that it replaced.
_active_overrides: dict[tuple, tuple[int, dict]] = {}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("flowledger").config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_lock:
        if context.getCheckpointDir() is None:
            shared_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not shared_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(
                shared_dir or tempfile.mkdtemp(prefix="flowledger-")
            )
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    Concurrent jobs may request the same override, so it is reference-counted and reverted by the last to exit.
    """
    override_key = (id(spark), *settings.items())
    with _settings_lock:
        ref_count, original_settings = _active_overrides.get(override_key) or (
            0,
            {key: spark.conf.get(key, None) for key in settings},
        )
        _active_overrides[override_key] = ref_count + 1, original_settings
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_settings = _active_overrides.pop(override_key)
            if ref_count > 1:
                _active_overrides[override_key] = ref_count - 1, original_settings
            else:
                _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def inherit_job_group(
    spark: SparkSession, job: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap `job` to inherit the caller's job group and tags on another thread, so that cancellation propagates."""
    return inheritable_thread_target(spark)(job)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that a small job does not leave the cluster idle.

    Returns the results in submission order. Waits for all jobs to finish before raising any failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inherit_job_group(spark, job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item using `run_concurrently`. Intended for a few items, such as the three fact streams."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
