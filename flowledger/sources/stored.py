"""Tables stored as sets of Parquet folders, and the Spark logic to write and read them."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowledger.session import override_session_settings
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import (
    Metrics,
    get_parquet_write_options,
    observe_metrics,
    create_small_dataframe,
)

# Small pages let a key lookup skip most of a file that is sorted by that key.
MAX_ROWS_PER_PAGE = 4096
# Every layer stores its own copy of the facts. Even at its fastest level, zstd compresses them better than Snappy.
CODEC = "zstd"
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": MAX_ROWS_PER_PAGE,
    "parquet.compression.codec.zstd.level": 1,
}
# A task keeps one file open per partition up to this limit. Beyond it, Spark sorts the rows by partition and spills.
MAX_CONCURRENT_WRITERS = 24
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class StorageLayout:
    """A table's physical layout: partition columns (`slice_by`), optional bucketing and extra Parquet options.

    The bucket count equals the number of shuffle partitions. Rows last shuffled by `bucket_by` are therefore
    already in their buckets, and a later join on that column shuffles only the other side.
    """

    slice_by: Sequence[str] = ()
    bucket_by: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. `folders` maps each root-relative folder to its value of the first partition column."""

    schema: dict
    slice_by: list[str]
    folders: dict[str, str]
    # The bucket column and bucket count, if all folders share the same bucket spec.
    buckets: list | None
    figures: Metrics

    @classmethod
    def write(
        cls,
        df: DataFrame,
        root: str,
        folder: str,
        layout: StorageLayout,
        aggregations: dict[str, str],
    ) -> StoredTable:
        spark = df.sparkSession
        path = f"{root}/{folder}"
        buckets = None
        observed_df, get_metrics = observe_metrics(df, **aggregations)
        codec = spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
        options = {
            "compression": codec,
            **_PARQUET_OPTIONS,
            **get_parquet_write_options(spark),
            **layout.options,
        }
        writer = (
            observed_df.write.format("parquet")
            .options(**options)
            .partitionBy(*layout.slice_by)
        )
        with override_session_settings(
            spark,
            {
                _CONCURRENT_WRITERS_SETTING: spark.conf.get(
                    _CONCURRENT_WRITERS_SETTING, str(MAX_CONCURRENT_WRITERS)
                )
            },
        ):
            if layout.bucket_by:
                limit_settings = (
                    "spark.sql.shuffle.partitions",
                    "spark.sql.sources.bucketing.maxBuckets",
                )
                buckets = [
                    layout.bucket_by,
                    min(int(spark.conf.get(setting)) for setting in limit_settings),
                ]
                with _temporary_table_name(spark) as table_name:
                    writer.bucketBy(buckets[1], layout.bucket_by).saveAsTable(
                        table_name, path=HadoopPath(spark, path).qualified()
                    )
            else:
                writer.save(path)
        metrics = get_metrics()
        if layout.slice_by:
            folders = {
                f"{folder}/{name}": unquote(name.partition("=")[2])
                for name in HadoopPath(spark, path).folders()
            }
        else:
            folders = {folder: ""} if metrics["rows"] else {}
        return cls(
            df.schema.toNullable().jsonValue(),
            list(layout.slice_by),
            folders,
            buckets,
            metrics,
        )

    @property
    def slices(self) -> set[str]:
        return set(self.folders.values())

    def written_folders(self) -> set[str]:
        """Return the top-level output folders, one per write, that contain this table's folders."""
        return {
            folder.rpartition("/")[0] if self.slice_by else folder
            for folder in self.folders
        }

    def of_folders(self, folders: Collection[str]) -> StoredTable:
        return replace(
            self,
            folders={folder: self.folders[folder] for folder in folders},
            figures={},
        )

    def of_slices(self, partitions: Collection[str] | None) -> StoredTable:
        """Prune the table to the given partitions, or keep all of them if `partitions` is None."""
        if partitions is None:
            return self
        selected = set(partitions)
        return self.of_folders(
            [
                folder
                for folder, partition in self.folders.items()
                if partition in selected
            ]
        )

    def of_columns(self, columns: Sequence[str]) -> StoredTable:
        """Return the same files with the read schema pruned to the given columns."""
        fields = {column["name"]: column for column in self.schema["fields"]}
        return replace(
            self, schema=self.schema | {"fields": [fields[name] for name in columns]}
        )

    def exchanging(self, removed: StoredTable, added: StoredTable) -> StoredTable:
        """Replace the `removed` folders with the `added` ones. The result uses the schema of `added`."""
        retained = {
            folder: partition
            for folder, partition in self.folders.items()
            if folder not in removed.folders
        }
        bucket_specs = [
            table.buckets
            for table, folders in ((self, retained), (added, added.folders))
            if folders
        ]
        buckets = (
            bucket_specs[0]
            if bucket_specs and bucket_specs[0] == bucket_specs[-1]
            else None
        )
        return replace(
            added, folders=retained | added.folders, buckets=buckets, figures={}
        )

    def _reader_options(self, root: str) -> dict[str, str]:
        """Return options for reading partitions in one scan, even though each write has its own parent folder."""
        return {"basePath": root, "ignoreInvalidPartitionPaths": "true"}

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return create_small_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).options(
            **self._reader_options(root) if self.slice_by else {}
        )
        df = reader.parquet(*(f"{root}/{folder}" for folder in self.folders))
        partition_columns_last = (
            schema.names[len(schema.names) - len(self.slice_by) :] == self.slice_by
        )
        return (
            df if partition_columns_last else df.selectExpr(*map(quoted, schema.names))
        )

    @contextmanager
    def read_in_buckets(self, spark: SparkSession, root: str) -> Iterator[DataFrame]:
        """Read the table with its bucket spec. This needs a catalog entry, which is dropped when the block exits."""
        with _temporary_table_name(spark) as table_name:
            self.register(spark, HadoopPath(spark, root).qualified(), table_name)
            yield spark.table(table_name)

    def register(
        self, spark: SparkSession, root: str, table_name: str, comment: str = ""
    ) -> None:
        """Register exactly these folders in the catalog as an external table. `root` must be absolute."""
        if not (folders := list(self.folders)):
            folders = ["_catalog/empty"]
            HadoopPath(spark, f"{root}/{folders[0]}").make_folder()
        options = ", ".join(
            f"{option} '{value}'"
            for option, value in self._reader_options(root).items()
        )
        bucket_clause = (
            "clustered by ({}) into {} buckets".format(*self.buckets)
            if self.buckets
            else ""
        )
        spark.sql(
            f"""
            create table {table_name} ({StructType.fromJson(self.schema).toDDL()}) using parquet options ({options})
            {bucket_clause} location '{root}/{{{",".join(folders)}}}' comment '{comment}'"""
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"flowledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


def quoted(column: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return "`" + column.replace("`", "``") + "`"
