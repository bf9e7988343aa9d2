"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import fcntl
import json
import time
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from flowledger.errors import WriteConflictError

TEMP_FILE_SUFFIX = ".draft"
# For these schemes the OS renames atomically, whereas Hadoop would rename a file and its checksum separately.
MOUNTED_SCHEMES = ("file",)
LOCK_PATIENCE_SECONDS = 60
LOCK_POLL_SECONDS = 0.2


class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(self.path)
        self._files = self._path.getFileSystem(self._configuration)

    def _hadoop(self, class_name: str):
        return getattr(
            self.spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}"
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system."""
        return self._files.getUri().getScheme() in MOUNTED_SCHEMES

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch space created by this job."""
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> None:
        """Rename a directory of files. Object stores rename file by file, so resume the move if it was interrupted."""
        target = HadoopPath(self.spark, path)
        if target.exists():
            for name in self.files():
                self._rename_over(
                    self._path.suffix(f"/{name}"), target._path.suffix(f"/{name}")
                )
        elif not self._files.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {path}")

    def _names(self, are_folders: bool) -> list[str]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == are_folders
        )

    def folders(self) -> list[str]:
        """List the names of the immediate subdirectories."""
        return self._names(are_folders=True)

    def files(self) -> list[str]:
        """List the names of the files directly inside this directory."""
        return self._names(are_folders=False)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def version(self) -> list[int]:
        """Return a fingerprint for detecting a redelivered table: file count, total bytes and latest modification time."""
        summary = self._files.getContentSummary(self._path)
        last_modified = max(
            (
                entry.getModificationTime()
                for entry in self._files.listStatus(self._path)
            ),
            default=0,
        )
        return [summary.getFileCount(), summary.getLength(), last_modified]

    def read_json(self) -> Any:
        """Return the file's parsed JSON content, or None if it was never fully written."""
        if self.exists():
            return json.loads(self._read(self._path))
        # Object stores rename in two steps. Between them, only the completed temp file exists.
        temp_path = self._path.suffix(TEMP_FILE_SUFFIX)
        try:
            return (
                json.loads(self._read(temp_path))
                if self._files.exists(temp_path)
                else None
            )
        except json.JSONDecodeError:
            return None

    def read_bytes(self) -> bytes:
        return self._read(self._path)

    def _read(self, path) -> bytes:
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, data: bytes) -> None:
        """Write to a temp file and rename it, so that an interruption leaves either the old or the new content."""
        if self.is_mounted():
            local_path = self.mounted_path()
            temp_path = local_path.with_name(local_path.name + TEMP_FILE_SUFFIX)
            temp_path.write_bytes(data)
            temp_path.replace(local_path)
        else:
            self._write_through_hadoop(data)

    def mounted_path(self) -> Path:
        """Return the local file system path, creating its parent directory if needed."""
        local_path = Path(self._files.makeQualified(self._path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        return local_path

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Use this file as an exclusive inter-process lock for a short critical section.

        On a mounted file system this uses `flock`, which the OS releases if the holder dies. Elsewhere the process
        that creates the file holds the lock. If waiting for it times out, the job fails and the file is left in place.
        """
        if self.is_mounted():
            with self.mounted_path().open("a") as lock_file:
                fcntl.flock(lock_file, fcntl.LOCK_EX)
                yield
            return
        deadline = time.monotonic() + LOCK_PATIENCE_SECONDS
        while not self._create_if_absent():
            if time.monotonic() > deadline:
                raise WriteConflictError(
                    f"another process holds {self.path}; if none is running, remove that file"
                )
            time.sleep(LOCK_POLL_SECONDS)
        try:
            yield
        finally:
            self._files.delete(self._path, False)

    def _create_if_absent(self) -> bool:
        """Return whether this call created the file. Hadoop raises an error if a concurrent create wins the race."""
        try:
            return self._files.createNewFile(self._path)
        except Py4JJavaError:
            if self.exists():
                return False
            raise

    def _write_through_hadoop(self, data: bytes) -> None:
        temp_path = self._path.suffix(TEMP_FILE_SUFFIX)
        with closing(self._files.create(temp_path, True)) as stream:
            stream.write(data)
        self._rename_over(temp_path, self._path)

    def _rename_over(self, source, target) -> None:
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._configuration
        )
        file_context.rename(source, target, rename_options)
