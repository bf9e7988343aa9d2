"""Streaming file I/O between tasks and shared storage, for formats that have no Spark data source."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from flowledger.errors import UsageError
from flowledger.sources.files import HadoopPath


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI, so that it resolves to the same location in every task."""
    return quote(HadoopPath(spark, path).qualified(), safe="/:@")


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise if it is not empty; existing files are never deleted."""
    output_dir = HadoopPath(spark, path)
    if output_dir.exists() and output_dir.size():
        raise UsageError(f"{path} is not empty")
    output_dir.make_folder()
    return to_absolute_uri(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file_atomically(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or retried tasks expose no partial file."""
    fs, dir_path = _resolve_filesystem(folder_uri)
    temp_path = f"{dir_path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")
