"""Validate the structure of JSON exports and parse their records with a declared schema.

A document of any size is streamed twice: once to validate its syntax, retaining no data, and
once into a skeleton schema that leaves its records or series untyped. These are then parsed
individually, so a type mismatch in one field does not affect the others. Two parser limits remain:
128 MiB per record and 50,000 characters per key. Exceeding either fails the job with an error
that identifies the document and the limit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    map_keys,
    raise_error,
    reverse,
    size,
    struct,
    transform,
    when,
)

from flowledger.functions.json_values import (
    to_compact_json,
    read_json,
    tag_wide_numbers,
)
from flowledger.session import override_session_settings
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import checkpoint
from flowledger.sources.tables import read_with_schema, table_path

# Minimum size of compressed JSON that justifies a separate parsing task.
STORED_BYTES_PER_TASK = 256 * 2**10

# Column -> (path within a record, type).
COMPANY_SCHEMA = {
    "dc_id": ("dcId", "string"),
    "legal_name": ("registration.legalName", "string"),
    "status": ("registration.status", "string"),
    "incorporation_country": ("registration.incorporation.country", "string"),
    "incorporation_iso2": ("registration.incorporation.iso2", "string"),
    "incorporated_on": ("registration.incorporatedOn", "string"),
    "created_epoch_ms": ("registration.createdEpochMs", "bigint"),
    "vertical": ("classification.vertical", "string"),
    "industry": ("classification.industry", "string"),
    "licensed": ("regulatory.licensed", "boolean"),
    "headcount": ("workforce.headcount", "bigint"),
    "headcount_basis": ("workforce.headcountBasis", "string"),
    "financials_currency": ("financials.currency", "string"),
    "annual_revenue": ("financials.annualRevenue", "string"),
    "total_assets": ("financials.totalAssets", "string"),
    "operation_count": ("footprint.operationCount", "bigint"),
    "countries_of_operation": ("footprint.countriesOfOperation", "array<string>"),
    "parent_group_id": ("relationships.parentGroup.value", "string"),
    "parent_group_role": ("relationships.parentGroup.role", "string"),
}
GROUP_SCHEMA = {
    "group_id": ("groupId", "string"),
    "display_name": ("profile.displayName", "string"),
    "description": ("profile.description", "string"),
    "status_code": ("profile.lifecycle.status.code", "string"),
    "active": ("profile.lifecycle.status.active", "boolean"),
    "created_on": ("profile.lifecycle.createdOn", "string"),
    "pod": ("segmentation.pod", "string"),
    "vertical": ("segmentation.vertical", "string"),
    "industry": ("segmentation.industry", "string"),
    "commercial_tier": ("segmentation.commercialTier", "string"),
}

# Rate document metadata: path under `meta` -> type.
RATE_METADATA_SCHEMA = {
    **dict.fromkeys(
        [
            "base",
            "direction",
            "currencyCount",
            "coverage.fromEpochMs",
            "coverage.tillEpochMs",
        ],
        "string",
    ),
    "tuple.fieldOrder": "array<string>",
}

_OVERLONG_KEY_PATTERN = r'"[^"]{50000,}+"\s*:'


def get_document_field(path: str, data_type: str) -> Column:
    """Return a typed skeleton field from the output of `parse_documents`, or null if it is missing or cannot be cast."""
    return col(f"parsed.{path}").try_cast(data_type)


def _build_struct_type(types_by_path: dict[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to types."""
    children_by_name: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        children_by_name.setdefault(name, {})[subpath] = data_type
    fields = (
        f"{name}: {children.get('') or _build_struct_type(children)}"
        for name, children in children_by_name.items()
    )
    return f"struct<{', '.join(fields)}>"


def _extract_json_value(text: Column | str, path: str, data_type: str) -> Column:
    return reduce(
        getitem, path.split("."), read_json(text, _build_struct_type({path: data_type}))
    )


def _has_typed_value(path: str, data_type: str) -> Column:
    """Check for a value of this type at the path. This reparses the document, so use it only for ambiguous cases."""
    return _extract_json_value("doc_text", path, data_type).isNotNull()


@dataclass(frozen=True)
class ExportSpec(ABC):
    """Specification of a JSON export type, including the paths to its body and declared element count."""

    source: str
    table: str
    required_keys: tuple[str, ...]
    count_path: str
    body_path: str

    @abstractmethod
    def skeleton(self) -> dict[str, str]:
        """Return the data type used to parse each path other than `count_path`."""

    @abstractmethod
    def has_body(self) -> Column:
        """Return whether `body_path` holds the expected array or object, even if its contents cannot be parsed."""

    @abstractmethod
    def body(self) -> Column:
        """Return a parsed document's records or series as an array."""

    @abstractmethod
    def actual_count(self) -> Column:
        """Count the elements in a document's `body`, including invalid ones."""


@dataclass(frozen=True)
class EntityExportSpec(ExportSpec):
    """Specification of a paginated export of company or group records."""

    schema: dict[str, tuple[str, str]] = field(hash=False)
    entity_kind: str
    dimension: str
    key: str
    name: str

    @property
    def core_table(self) -> str:
        return f"core.{self.dimension}"

    @property
    def wide_table(self) -> str:
        return f"shape.{self.dimension}"

    @property
    def record_type(self) -> str:
        """The struct type of a record. `attributes` is a variant because it has no fixed schema."""
        return _build_struct_type(
            dict(self.schema.values()) | {"attributes": "variant"}
        )

    def skeleton(self) -> dict[str, str]:
        return {self.body_path: "array<variant>"}

    def has_body(self) -> Column:
        return _has_typed_value(self.body_path, "array<string>")

    def body(self) -> Column:
        return col(f"parsed.{self.body_path}")

    def actual_count(self) -> Column:
        return array_size("body")


@dataclass(frozen=True)
class RateExportSpec(ExportSpec):
    """Specification of an export that maps each currency to a list of positional rate tuples."""

    def skeleton(self) -> dict[str, str]:
        return {
            f"meta.{path}": data_type
            for path, data_type in RATE_METADATA_SCHEMA.items()
        } | {self.body_path: "map<string, string>"}

    def has_body(self) -> Column:
        return _has_typed_value(self.body_path, "struct<_unused: string>")

    def body(self) -> Column:
        """Return each `currency` with its `points`, keeping the last series for a duplicate currency."""
        series = col(f"parsed.{self.body_path}")

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return (
                array_position(reverse(map_keys(series)), entry["key"])
                == size(series) - index
            )

        def parse_series(entry: Column) -> Column:
            def parse_points(point_type: str) -> Column:
                return read_json(
                    entry["value"], f"struct<points: array<{point_type}>>"
                )["points"]

            # A single non-array point makes the fast path return null, so fall back to parsing each point separately.
            fallback_points = transform(
                parse_points("string"), lambda point: read_json(point, "array<string>")
            )
            points = coalesce(parse_points("array<string>"), fallback_points)
            return struct(entry["key"].alias("currency"), points.alias("points"))

        return transform(
            F.filter(map_entries(series), is_last_occurrence), parse_series
        )

    def actual_count(self) -> Column:
        return expr(
            "aggregate(body, 0L, (total, series) -> total + coalesce(array_size(series.points), 0))"
        )


COMPANIES = EntityExportSpec(
    source="companies",
    table="company_exports",
    required_keys=("metadata", "records"),
    count_path="metadata.total",
    body_path="records",
    schema=COMPANY_SCHEMA,
    entity_kind="company",
    dimension="company",
    key="dc_id",
    name="legal_name",
)
GROUPS = EntityExportSpec(
    source="groups",
    table="group_exports",
    required_keys=("export", "result"),
    count_path="export.recordCount",
    body_path="result.groups",
    schema=GROUP_SCHEMA,
    entity_kind="group",
    dimension="corporate_group",
    key="group_id",
    name="display_name",
)
RATES = RateExportSpec(
    source="rates",
    table="rate_exports",
    required_keys=("meta", "rates"),
    count_path="meta.rowCount",
    body_path="rates.series",
)

ENTITY_EXPORTS = (COMPANIES, GROUPS)
EXPORTS = (COMPANIES, GROUPS, RATES)


def read_documents(
    spark: SparkSession, source_dir: str, export: ExportSpec
) -> DataFrame:
    """Read an export's table. JSON compresses well, so repartition if the scan has too few partitions for parsing."""
    documents = read_with_schema(spark, source_dir, export.table)
    stored_bytes = HadoopPath(spark, table_path(source_dir, export.table)).size()
    num_partitions = min(
        stored_bytes // STORED_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        documents.repartition(num_partitions)
        if num_partitions > 1 and num_partitions > documents.rdd.getNumPartitions()
        else documents
    )


def read_document_files(
    spark: SparkSession, directory: str, export: ExportSpec
) -> DataFrame:
    """Read a directory's `<source>-<doc_id>.json` files, such as `groups-7.json`. A higher ID is a later export."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{export.source}-*.json")
        .load(directory)
    )
    return files.selectExpr(
        r"bigint(regexp_extract(path, r'-(\d+)\.json$', 1)) as doc_id",
        "string(content) as doc_text",
    )


def parse_documents(
    documents: DataFrame, export: ExportSpec, **extra_columns: Column
) -> DataFrame:
    """Parse documents into `doc_id`, `doc_status`, `missing_keys` and `body`. Use `get_document_field` for other fields.

    The status is 'not_json' unless the text is exactly one JSON object, 'missing_keys' if a
    required top-level key is absent or null, and otherwise 'accepted'. `extra_columns` are
    additional expressions over `doc_text`, which are null unless the document is accepted.
    """
    # The parser stops after the first value. Wrapping the text in an array with a sentinel detects trailing content.
    wrapped = read_json(
        concat(lit("["), "doc_text", lit(',{"_end":"end"}]')),
        "array<struct<_end: string>>",
    )
    is_object = expr(
        "array_size(listed) = 2 and get(listed, 0) is not null and get(listed, 1)._end = 'end'"
    )
    skeleton_schema = _build_struct_type(
        {export.count_path: "string", **export.skeleton()}
    )

    def key_if_missing(key: str) -> Column:
        return when(
            is_object & isnull(f"parsed.{key}") & ~_has_typed_value(key, "string"), key
        )

    def raise_limit_error(message: str) -> Column:
        return raise_error(
            format_string(f"document %s of {export.table} {message}", "doc_id")
        )

    status = (
        when(is_object & (col("missing_keys") != ""), "missing_keys")
        .when(
            is_object & isnull(f"parsed.{export.body_path}") & export.has_body(),
            raise_limit_error(
                "has a record of over 128 MiB, or a series nested over 1,000 deep"
            ),
        )
        .when(is_object, "accepted")
        .when(
            col("doc_text").rlike(_OVERLONG_KEY_PATTERN),
            raise_limit_error("has a key of over 50,000 characters"),
        )
        .otherwise("not_json")
    )
    parsed_columns = {"parsed": col("parsed"), **extra_columns}
    accepted_columns = (
        when(col("doc_status") == "accepted", value).alias(name)
        for name, value in parsed_columns.items()
    )
    return (
        documents.withColumn("listed", wrapped)
        .withColumn("parsed", when(is_object, read_json("doc_text", skeleton_schema)))
        .withColumn(
            "missing_keys", concat_ws(", ", *map(key_if_missing, export.required_keys))
        )
        .withColumn("doc_status", status)
        .select("doc_id", "doc_status", "missing_keys", *accepted_columns)
        .withColumn("body", export.body())
    )


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that allows duplicate JSON keys and restores the session setting on exit.

    Company and group pages must be parsed inside it: duplicate keys are valid JSON, but Spark
    rejects them in a variant by default.
    """
    return override_session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )


def check_documents(documents: DataFrame, export: ExportSpec) -> DataFrame:
    """Return each document's status and, if it is accepted, its declared and actual element counts."""
    actual_count = when(
        col("doc_status") == "accepted", coalesce(export.actual_count(), lit(0))
    )
    counts = parse_documents(documents, export).select(
        lit(export.source).alias("source"),
        "doc_id",
        col("doc_status").alias("status"),
        "missing_keys",
        get_document_field(export.count_path, "bigint").alias("declared_count"),
        actual_count.cast("bigint").alias("actual_count"),
    )
    count_matches = "if(status = 'accepted', declared_count <=> actual_count, null) as count_matches"
    with allow_duplicate_json_keys(documents.sparkSession):
        return checkpoint(counts.selectExpr("*", count_matches))


def get_rejected_documents(flattened: DataFrame) -> DataFrame:
    """Return the documents that cannot be loaded, with the rejection `reason` and any missing keys."""
    return flattened.filter("doc_status != 'accepted'").selectExpr(
        "doc_id", "missing_keys", "doc_status as reason"
    )


def flatten_pages(documents: DataFrame, export: EntityExportSpec) -> DataFrame:
    """Flatten pages into one row per record, plus one row with a null `record_no` per rejected or empty page.

    A page with numbers that exceed variant precision is parsed again so that its attributes
    keep every digit. The caller must materialise the result inside `allow_duplicate_json_keys`.
    """
    lossless_records = _extract_json_value(
        tag_wide_numbers(col("doc_text")), export.body_path, "array<variant>"
    )
    explode_records = (
        "posexplode_outer(arrays_zip(body, exact)) as (position, readings)"
    )
    records = (
        parse_documents(documents, export, exact=coalesce(lossless_records, array()))
        .selectExpr("doc_id", "doc_status", "missing_keys", explode_records)
        .withColumn("record", col("readings.body").try_cast(export.record_type))
    )
    attributes = expr(
        "coalesce(try_variant_get(readings.exact, '$.attributes'), record.attributes)"
    )
    return records.withColumn(
        "attributes", when(~is_variant_null(attributes), to_compact_json(attributes))
    ).selectExpr(
        *(f"record.{path} as {column}" for column, (path, _) in export.schema.items()),
        "attributes as attributes_json",
        "doc_id",
        "position + 1 as record_no",
        "doc_status",
        "missing_keys",
    )


def get_accepted_records(flattened: DataFrame) -> DataFrame:
    """Return the records of accepted pages, each with its `doc_id` and `record_no`."""
    return flattened.filter("record_no is not null").drop("doc_status", "missing_keys")
