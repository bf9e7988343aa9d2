"""Combine groups, companies and counterparties into a single entity dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowledger.operators.joins import footprint, lookup, union_by_name
from flowledger.operators.keys import latest_per_key
from flowledger.sources.documents import EntityExportSpec
from flowledger.sources.scratch import Metrics

RECORD_ORDER = ["doc_id", "record_no"]
ENTITY_KINDS = ("group", "company", "counterparty")
# Size metrics collected when the dimension is written: the keys of each entity kind, and the company names.
ENTITY_SIZE_EXPRS = {
    f"{kind}_size": footprint(
        "entity_id", "coalesce(group_id, entity_id)", where=f"entity_kind = '{kind}'"
    )
    for kind in ENTITY_KINDS
} | {
    "company_name_size": footprint("entity_id", "name", where="entity_kind = 'company'")
}


def _deduplicate_records(
    records: DataFrame, export_spec: EntityExportSpec
) -> DataFrame:
    return latest_per_key(
        records.filter(f"{export_spec.key} is not null"),
        [export_spec.key],
        RECORD_ORDER,
    )


def get_current_records(records: DataFrame, export_spec: EntityExportSpec) -> DataFrame:
    """Return the latest exported record for each id, without merging fields. Records without an id are dropped."""
    return _deduplicate_records(records, export_spec).drop(*RECORD_ORDER)


def get_discarded_records(
    records: DataFrame, export_spec: EntityExportSpec
) -> DataFrame:
    """Return the records that are not current, with a `reason` of 'missing_id' or 'superseded'."""
    discarded = records.join(
        _deduplicate_records(records, export_spec).select(*RECORD_ORDER),
        RECORD_ORDER,
        "left_anti",
    )
    return discarded.selectExpr(
        "*", f"if({export_spec.key} is null, 'missing_id', 'superseded') as reason"
    )


def split_group_id_collisions(
    counterparties: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split counterparties into (valid, colliding). One that shares a group's id would merge with that group's node."""
    group_ids = groups.selectExpr("group_id as cp_id")
    return counterparties.join(group_ids, "cp_id", "left_anti"), counterparties.join(
        group_ids, "cp_id", "left_semi"
    )


def resolve_entities(
    groups: DataFrame, companies: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Return one row per group, company and counterparty. Each input must be unique by id.

    A counterparty uses its own group, falls back to its company's group, and is otherwise standalone.
    `source` lists the files that an entity's keys reference, whether or not those keys resolve.
    """
    group_rows = groups.selectExpr(
        "group_id as entity_id",
        "'group' as entity_kind",
        "display_name as name",
        "group_id",
        "array('groups.json') as source",
    )
    company_rows = companies.selectExpr(
        "dc_id as entity_id",
        "'company' as entity_kind",
        "legal_name as name",
        "parent_group_id as group_id",
        "array('companies.json') as source",
    )
    parent_groups = companies.select("dc_id", "parent_group_id")
    counterparty_rows = lookup(
        counterparties, parent_groups, ["dc_id"], spread_nulls_by=["cp_id"]
    ).selectExpr(
        "cp_id as entity_id",
        "'counterparty' as entity_kind",
        "cp_name as name",
        "coalesce(group_id, parent_group_id) as group_id",
        """case when group_id is not null then array('counterparty', 'groups.json')
                when dc_id is not null then array('counterparty', 'companies.json')
                else array('counterparty') end as source""",
    )
    is_standalone = "entity_kind = 'counterparty' and group_id is null"
    return union_by_name([group_rows, company_rows, counterparty_rows]).selectExpr(
        "* except (source)",
        f"{is_standalone} as is_standalone",
        f"case when entity_kind = 'group' then 'circle' when {is_standalone} then 'diamond' end as node_shape",
        "source",
    )


@dataclass(frozen=True)
class EntityDimension:
    """The stored entity dimension and its `ENTITY_SIZE_EXPRS` metrics."""

    table: DataFrame
    figures: Metrics

    def of_kind(self, kind: str) -> DataFrame:
        """Return the groups, companies or counterparties, with one row per `entity_id`."""
        return self.table.filter(f"entity_kind = '{kind}'")

    def size(self, kind: str) -> int | None:
        return self.figures.get(f"{kind}_size")
