"""Curated layer: stage nodes and edges, audit the stored data, and publish both atomically (write-audit-publish)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowledger.operators import network
from flowledger.operators.flows import with_provenance
from flowledger.operators.joins import union_by_name
from flowledger.plans import gold
from flowledger.plans.accounting import FLOW_TOTALS, reconcile, reconcile_measures
from flowledger.plans.gold import EDGE_TABLE, FLOW_TABLE, NODE_TABLE
from flowledger.session import run_concurrently
from flowledger.settings import Settings
from flowledger.sources.scratch import Metrics, compute_metrics
from flowledger.sources.stored import StorageLayout
from flowledger.sources.warehouse import Warehouse, transactional

log = logging.getLogger(__name__)

ROW_GROUP_EDGES = 2**16
# This sort order clusters a focal group's edges into one or two row groups per month, so scans can prune the rest
# using min/max statistics. Bloom filters also let scans skip months in which the group has no edges.
EDGE_ORDER = ("month", "focal_group_id", "focal_company_id", "counterpart_id")
# With that sort order these columns rarely repeat within a row group, so dictionary encoding would be wasted work.
_HIGH_CARDINALITY_COLUMNS = (
    "source_node_id",
    "target_node_id",
    "counterpart_id",
    "gbp_volume",
    "gbp_fee_revenue",
)
EDGE_LAYOUT = StorageLayout(
    gold.BY_MONTH.slice_by,
    options={
        "parquet.block.row.count.limit": ROW_GROUP_EDGES,
        "parquet.bloom.filter.enabled#focal_group_id": True,
        "parquet.bloom.filter.expected.ndv#focal_group_id": ROW_GROUP_EDGES // 2,
        **{
            f"parquet.enable.dictionary#{column}": False
            for column in _HIGH_CARDINALITY_COLUMNS
        },
    },
)


@transactional
def publish_network(
    warehouse: Warehouse,
    settings: Settings,
    months: list[str] | None = None,
    new_flows: DataFrame | None = None,
) -> None:
    """Publish the node and edge tables, reading only from the data_mart layer.

    `months` lists the start dates of the edge partitions to rewrite; by default all are rewritten. If no flows
    were deleted, pass every potentially added flow as `new_flows` to append only the new nodes.

    Fails, leaving the previous network visible to readers, unless every edge endpoint matches exactly one node and
    the edges reconcile with the flows on row count and every measure.
    """
    flow_totals, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_edges(warehouse, settings, months),
        lambda: _write_nodes(warehouse, new_flows),
    )
    _validate_network(
        warehouse.read(NODE_TABLE), warehouse.read(EDGE_TABLE, months), flow_totals
    )


def _write_nodes(warehouse: Warehouse, new_flows: DataFrame | None) -> None:
    entities = gold.read_entities(warehouse)
    if new_flows is None or not warehouse.has(NODE_TABLE):
        warehouse.write(
            NODE_TABLE, network.build_nodes(warehouse.read(FLOW_TABLE), entities)
        )
    else:
        candidate_nodes = network.build_nodes(new_flows, entities)
        warehouse.append(
            NODE_TABLE,
            candidate_nodes.join(warehouse.read(NODE_TABLE), "node_id", "left_anti"),
        )


def _write_edges(
    warehouse: Warehouse, settings: Settings, months: list[str] | None
) -> Metrics:
    """Write the edge table and return the totals of the input flows.

    Endpoints and provenance are derived from other columns, so they are added after the shuffle and sort.
    """
    money_flows = warehouse.read(FLOW_TABLE, months)
    named_flows = network.with_company_name(
        money_flows.drop("source"), gold.read_entities(warehouse)
    )

    def to_edges(df: DataFrame) -> DataFrame:
        return network.to_edge_rows(with_provenance(df))

    settings.stop_if_strict(
        to_edges(named_flows.filter("focal_company_name is null")),
        "edges have no company name",
    )
    flow_totals = compute_metrics(money_flows, **FLOW_TOTALS)
    partitioned = (
        named_flows.repartitionByRange(*EDGE_ORDER)
        if flow_totals["rows"] > 2 * ROW_GROUP_EDGES
        else named_flows
    )
    warehouse.write(
        EDGE_TABLE,
        to_edges(partitioned.sortWithinPartitions(*EDGE_ORDER)),
        EDGE_LAYOUT,
        months,
    )
    return flow_totals


def _validate_network(nodes: DataFrame, edges: DataFrame, flow_totals: Metrics) -> None:
    endpoints = edges.selectExpr(
        "explode(array(source_node_id, target_node_id)) as node_id", "0 as nodes"
    )
    by_node_id = union_by_name(
        [endpoints, nodes.selectExpr("node_id", "int(node_shape is not null) as nodes")]
    ).groupBy("node_id")
    integrity_checks = {
        "ends_without_node": "count_if(nodes = 0)",
        "nodes_sharing_an_id": "count_if(nodes > 1)",
    }
    violation_counts, edge_metrics = run_concurrently(
        edges.sparkSession,
        lambda: compute_metrics(
            by_node_id.agg(expr("sum(nodes) as nodes")), **integrity_checks
        ),
        lambda: compute_metrics(
            edges, unnamed="count_if(focal_company_name is null)", **FLOW_TOTALS
        ),
    )
    reconcile(NODE_TABLE, violation_counts, dict.fromkeys(integrity_checks, 0))
    reconcile(EDGE_TABLE, edge_metrics, {"rows": flow_totals["rows"]})
    reconcile_measures(EDGE_TABLE, [edge_metrics], flow_totals)
    if edge_metrics["unnamed"]:
        log.warning("%d edges have no company name", edge_metrics["unnamed"])
