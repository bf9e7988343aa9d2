"""Nodes and edges of the published network. Groups are drawn as circles, standalone counterparties as diamonds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from flowledger.operators.entities import EntityDimension
from flowledger.operators.flows import MEASURES
from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import footprint
from flowledger.sources.scratch import measured_checkpoint

# Edges follow the money: counterpart to focal group for an inflow, and the reverse for an outflow.
ENDPOINT_EXPRS = (
    "if(direction = 'inflow', counterpart_id, focal_group_id) as source_node_id",
    "if(direction = 'inflow', focal_group_id, counterpart_id) as target_node_id",
)


@dataclass(frozen=True)
class Network:
    """Nodes and directed edges in the curated layer's schema."""

    nodes: DataFrame
    edges: DataFrame


def get_candidate_nodes(entities: EntityDimension) -> DataFrame:
    """Return every entity that is eligible to be a node, whether or not it has a flow."""
    return entities.table.filter("node_shape is not null").selectExpr(
        "entity_id as node_id",
        "name",
        "entity_kind as node_kind",
        "node_shape",
        "is_standalone",
        "group_id",
        "source",
    )


def build_nodes(flows: DataFrame, entities: EntityDimension) -> DataFrame:
    """Return one row per distinct flow endpoint. `node_shape` is null if no entity matches the id."""
    endpoints = flows.selectExpr(
        "explode(array(focal_group_id, counterpart_id)) as node_id"
    ).distinct()
    return endpoints.join(get_candidate_nodes(entities), "node_id", "left")


def with_edge_endpoints(flows: DataFrame) -> DataFrame:
    """Add `source_node_id`, `target_node_id` and `year` to each flow."""
    return flows.selectExpr(*ENDPOINT_EXPRS, "*", "year(month) as year")


def build_edges(flows: DataFrame, entities: EntityDimension) -> DataFrame:
    """Return one directed edge per flow, with the company name denormalized so that drill-downs need no join."""
    return to_edge_rows(with_company_name(flows, entities))


def with_company_name(flows: DataFrame, entities: EntityDimension) -> DataFrame:
    """Add `focal_company_name`."""
    names = entities.of_kind("company").selectExpr(
        "entity_id as focal_company_id", "name as focal_company_name"
    )
    hot_keys = HotKeys(
        flows, ["focal_company_id"], spread_by=["counterpart_id", "month"]
    )
    return hot_keys.lookup(
        flows, names, ["focal_company_id"], entities.size("company_name")
    )


def to_edge_rows(named_flows: DataFrame) -> DataFrame:
    """Project the output of `with_company_name` to the edge table schema, preserving row order."""
    return with_edge_endpoints(named_flows).select(
        "source_node_id",
        "target_node_id",
        "direction",
        "focal_group_id",
        "focal_company_id",
        "focal_company_name",
        "counterpart_id",
        "counterpart_is_group",
        "month",
        "year",
        *MEASURES,
        "source",
    )


def join_node_attributes(
    df: DataFrame, nodes: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Add node columns, given as new_name='node column', by joining on the node id in `join_key`.

    The nodes are broadcast if they are small enough. Otherwise the rows of hot keys are salted across tasks.
    """
    attributes = nodes.selectExpr(
        f"node_id as {join_key}", *(f"{old} as {new}" for new, old in columns.items())
    )
    attributes, metrics = measured_checkpoint(
        attributes, size=footprint(join_key, *columns)
    )
    # A sum of doubles may differ when its task is retried, so it must not be part of the salt.
    hot_keys = HotKeys(
        df,
        [join_key],
        spread_by=[name for name, data_type in df.dtypes if "double" not in data_type],
    )
    return hot_keys.lookup(df, attributes, [join_key], metrics["size"])


def with_source_as_text(df: DataFrame) -> DataFrame:
    """Convert the `source` provenance array to a comma-separated string, for consumers without array support."""
    return df.withColumn("source", array_join("source", ","))
