"""Company and group dimensions, their attributes, the rate table and the unified entity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from flowledger.operators.attributes import (
    get_attribute_column,
    explode_attribute_cells,
    with_attribute_cells,
)
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import with_source_as_text
from flowledger.plans import gold, partial_builds, silver
from flowledger.plans.drop import Drop
from flowledger.session import map_concurrently
from flowledger.settings import Settings
from flowledger.sources.documents import (
    COMPANIES,
    ENTITY_EXPORTS,
    GROUPS,
    EntityExportSpec,
    read_documents,
)
from flowledger.sources.warehouse import Warehouse

# Attribute columns that reports can rely on, even if the source data does not populate them.
STANDARD_ATTRIBUTES = (
    "attr_risk_level",
    "attr_risk_level_band",
    "attr_risk_level_score",
    "attr_entity_role",
    "attr_country_of_incorporation",
    "attr_country_of_incorporation_label",
    "attr_country_of_incorporation_iso2",
    "attr_permits",
    "attr_review_months",
    "attr_screened",
    "attr_onboarding_channel",
    "attr_onboarding_checks",
)


def _build_core_dimension(
    warehouse: Warehouse, source_dir: str, export: EntityExportSpec, settings: Settings
) -> DataFrame:
    silver.write_dimension(
        warehouse, export, read_documents(warehouse.spark, source_dir, export), settings
    )
    return warehouse.read(export.core_table)


def core_company(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flatten the nested company exports into one row per company, with a foreign key to its parent group.

    Deduplicates by id, keeping the last exported record in full. Rejected pages, superseded records
    and records without an id are written separately. Countries are returned as a '|'-delimited string.
    """
    companies_df = _build_core_dimension(
        Warehouse(spark, warehouse_dir), source_dir, COMPANIES, settings
    )
    return companies_df.withColumn(
        "countries_of_operation", array_join("countries_of_operation", "|")
    )


def core_corporate_group(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Flatten the paginated group exports into one row per group, using the same rules as `core_company`.

    Attributes have no fixed schema, so they are kept as JSON.
    """
    return _build_core_dimension(
        Warehouse(spark, warehouse_dir), source_dir, GROUPS, settings
    )


def core_exchange_rate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Parse the rate documents' positional tuples into one row per rate point: a GBP rate and its validity interval.

    Points with a missing bound or an unparseable rate are written separately. Duplicates and overlaps are kept.
    """
    warehouse = partial_builds.build_rate_table(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return warehouse.read(silver.RATE_TABLE)


def shape_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all company and group attributes in long format, which supports any number of attribute names.

    One row per entity and populated attribute column, with the value's JSON type and its text.
    """
    drop = Drop(spark, source_dir)
    return union_by_name(
        explode_attribute_cells(
            with_attribute_cells(drop.dimension(export)), export.key
        ).selectExpr(
            f"'{export.entity_kind}' as entity_kind",
            f"{export.key} as entity_id",
            f"* except ({export.key})",
        )
        for export in ENTITY_EXPORTS
    )


def shape_entity_columns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write companies and groups as wide tables, with a queryable column for each attribute found.

    Returns one row per company or group, with the `STANDARD_ATTRIBUTES` columns.
    """
    drop = Drop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def build_wide_dimension(export: EntityExportSpec) -> DataFrame:
        silver.write_wide_dimension(warehouse, export, drop.dimension(export))
        wide_df = warehouse.read(export.wide_table)
        return wide_df.select(
            lit(export.entity_kind).alias("entity_kind"),
            col(export.key).alias("entity_id"),
            col(export.name).alias("name"),
            *(
                get_attribute_column(wide_df, name).alias(name)
                for name in STANDARD_ATTRIBUTES
            ),
        )

    return union_by_name(map_concurrently(spark, build_wide_dimension, ENTITY_EXPORTS))


def mart_entity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Combine groups, companies and counterparties into one entity dimension.

    One row per entity kind and id. Each counterparty is either mapped to a group or left standalone.
    Counterparties with a null id, conflicting duplicates or an id that collides with a group id are written separately.
    """
    drop = Drop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    groups_df, companies_df = drop.groups_and_companies()
    gold.write_entities(
        warehouse, groups_df, companies_df, drop.table("counterparties"), settings
    )
    return with_source_as_text(warehouse.read(gold.ENTITY_TABLE))
