"""A warehouse of plain Parquet tables that are staged, validated and then published atomically.

Tables are named 'layer.table'. Every write goes to a new folder under `layer/table`, and data files are immutable.
A small manifest file lists the folders that make up each table and stores job metadata such as progress. Replacing
the manifest commits all of a job's writes at once. Before the commit, or if the job fails, readers see the previous
version of the tables. So does any query that was planned before the commit.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from copy import copy
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from flowledger.errors import WriteConflictError, UnpublishedTableError
from flowledger.session import scratch_path
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import Metrics
from flowledger.sources.stored import StorageLayout, StoredTable

LAYERS = ("raw", "live", "core", "shape", "data_mart", "curated")
MANIFEST_FILE = "_manifest.json"
MANIFEST_LOCK_FILE = "_manifest.lock"

_publish_lock = threading.Lock()


def generate_folder_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass
class _TransactionState:
    """A transaction's initial manifest snapshot (`found`), read set (`used`) and write set (`changed`)."""

    found: dict[str, dict]
    used: set[str] = field(default_factory=set)
    changed: dict[str, dict] = field(default_factory=dict)
    new_folders: set[str] = field(default_factory=set)


class Warehouse:
    """The tables under `root`. If no root is given, a new warehouse in the shared scratch space is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_path(spark, "warehouse")).rstrip("/")
        self.draft: _TransactionState | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def progress(self, name: str) -> HadoopPath:
        """Return the path where a job stores the checkpoint data it needs to resume."""
        return HadoopPath(self.spark, f"{self.root}/_progress/{name}")

    def create_layers(self) -> None:
        """Create the folders of the six layers if they do not exist."""
        for layer in LAYERS:
            HadoopPath(self.spark, self.path(layer)).make_folder()

    def manifest(self) -> dict[str, dict]:
        """Return all table and metadata entries by name. Only table names contain a dot."""
        if self.draft is None:
            return (
                HadoopPath(self.spark, f"{self.root}/{MANIFEST_FILE}").read_json() or {}
            )
        return {
            name: entry
            for name, entry in (self.draft.found | self.draft.changed).items()
            if entry
        }

    def entry(self, name: str) -> dict:
        """Return the manifest entry for a table or metadata key, or an empty dict if there is none."""
        if self.draft is not None:
            self.draft.used.add(name)
        return self.manifest().get(name, {})

    def enter(self, entries: dict[str, dict]) -> None:
        """Upsert manifest entries. An empty value removes the entry without deleting any files."""
        self._publish(_TransactionState({}, changed=entries))

    def _publish(self, txn_state: _TransactionState) -> None:
        """Compare and swap the manifest under a lock to prevent lost updates, including across processes."""
        lock = (
            HadoopPath(self.spark, f"{self.root}/{MANIFEST_LOCK_FILE}").locked
            if self.draft is None
            else nullcontext
        )
        with lock(), _publish_lock:
            current = self.manifest()
            if conflicts := sorted(
                name
                for name in txn_state.used
                if current.get(name) != txn_state.found.get(name)
            ):
                raise WriteConflictError(
                    f"another job has meanwhile changed {', '.join(conflicts)}; run this one again"
                )
            if self.draft is None:
                new_manifest = {
                    name: entry
                    for name, entry in (current | txn_state.changed).items()
                    if entry
                }
                HadoopPath(self.spark, f"{self.root}/{MANIFEST_FILE}").write_json(
                    new_manifest
                )
            else:
                self.draft.used.update(txn_state.used)
                self.draft.changed.update(txn_state.changed)
                self.draft.new_folders.update(txn_state.new_folders)

    def snapshot(self) -> Warehouse:
        """Return a point-in-time view that is isolated from later commits. Writes to it stay private."""
        snapshot = copy(self)
        snapshot.draft = _TransactionState(self.manifest())
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a `snapshot` whose changes are committed atomically, and only if the block succeeds.

        A nested transaction commits to its parent. Raises `WriteConflictError` if a table that the transaction
        read was modified concurrently.
        """
        txn = self.snapshot()
        yield txn
        if txn.draft.changed:
            self._publish(txn.draft)

    def tables(self) -> list[str]:
        """List the tables in the six layers."""
        names = sorted(self.manifest())
        return [
            name for layer in LAYERS for name in names if name.startswith(f"{layer}.")
        ]

    def has(self, table: str) -> bool:
        return bool(self.entry(table))

    def stored(self, table: str) -> StoredTable:
        """Return a table's storage metadata, including its folders."""
        if not (entry := self.entry(table)):
            raise UnpublishedTableError(
                f"{table} has not been written completely in {self.root}"
            )
        return StoredTable(**entry)

    def figures(self, table: str) -> Metrics:
        """Return the metrics collected when the table was written in full."""
        if not (metrics := self.stored(table).figures):
            raise UnpublishedTableError(
                f"{table} has not been written as a whole in {self.root}"
            )
        return metrics

    def read(self, table: str, slices: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the partitions in `slices`. Other partitions are pruned before file listing."""
        return self.stored(table).of_slices(slices).read(self.spark, self.root)

    def write_aside(
        self,
        table: str,
        df: DataFrame,
        layout: StorageLayout = StorageLayout(),
        **aggregations: str,
    ) -> StoredTable:
        """Stage rows in a new folder that no table references yet, collecting the row count and given aggregations."""
        folder = f"{table.replace('.', '/')}/{generate_folder_name()}"
        if self.draft is not None:
            self.draft.new_folders.add(folder)
        return StoredTable.write(df, self.root, folder, layout, aggregations)

    def adopt(
        self, table: str, staged: StoredTable, replaced: StoredTable | None = None
    ) -> Metrics:
        """Replace the whole table, or only its `replaced` folders, with staged folders and return their metrics."""
        updated = (
            staged
            if replaced is None
            else self.stored(table).exchanging(replaced, staged)
        )
        self.enter({table: asdict(updated)})
        return staged.figures

    def write(
        self,
        table: str,
        df: DataFrame,
        layout: StorageLayout = StorageLayout(),
        overwrite_partitions: Collection[str] | None = None,
        **aggregations: str,
    ) -> Metrics:
        """Overwrite a table, or only its `overwrite_partitions`. Rows in any other partition are appended.

        Returns the count of `rows` written and the given aggregations over them.
        """
        replaced = (
            self.stored(table).of_slices(overwrite_partitions)
            if overwrite_partitions is not None and self.has(table)
            else None
        )
        return self.adopt(
            table, self.write_aside(table, df, layout, **aggregations), replaced
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: StorageLayout = StorageLayout(),
        **aggregations: str,
    ) -> Metrics:
        """Append rows to a table, creating it if it does not exist."""
        return self.write(table, df, layout, (), **aggregations)

    def unused(self, folders: Collection[str] | None = None) -> list[str]:
        """Return the output folders that no table references. Checks all folders unless `folders` is given."""
        tables = {
            name: StoredTable(**entry)
            for name, entry in self.manifest().items()
            if "." in name
        }
        if folders is None:
            table_dirs = (table.replace(".", "/") for table in tables)
            listings = (
                (
                    table_dir,
                    HadoopPath(self.spark, f"{self.root}/{table_dir}").folders(),
                )
                for table_dir in table_dirs
            )
            folders = [
                f"{table_dir}/{name}" for table_dir, names in listings for name in names
            ]
        return sorted(
            set(folders).difference(
                *(stored.written_folders() for stored in tables.values())
            )
        )

    def register_tables(self) -> list[str]:
        """Register the current table versions in the session catalog, e.g. for `select * from curated.edge`.

        Fails if the catalog has an unrelated table with the same name.
        """
        # Qualify the root, because the catalog would resolve a relative path against its own folder.
        snapshot = self.snapshot()
        catalog = self.spark.catalog
        root = HadoopPath(self.spark, self.root).qualified()
        comment = f"flowledger table in {root}"
        for layer in LAYERS:
            self.spark.sql(
                f"create database if not exists {layer} location '{root}/_catalog/{layer}'"
            )
        for table in snapshot.tables():
            # Our own tables are external, so dropping one to re-register it deletes no files.
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).description == comment
            ):
                self.spark.sql(f"drop table {table}")
            snapshot.stored(table).register(self.spark, root, table, comment)
        return snapshot.tables()


def transactional(job: Callable) -> Callable:
    """Decorate a job whose first argument is a warehouse, so that it runs as one transaction."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with warehouse.transaction() as txn:
            return job(txn, *args, **kwargs)

    return wrapper
