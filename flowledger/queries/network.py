"""Money flows, the published network, and network analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowledger.operators import attributes, flows
from flowledger.operators.graph import LINK_COLUMNS
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import with_source_as_text
from flowledger.plans import gold, partial_builds
from flowledger.plans.drop import Drop
from flowledger.plans.extract_load import load_sheets
from flowledger.reports import audits, connections, rollups
from flowledger.session import scratch_path
from flowledger.settings import DEFAULT_PERIOD, Period, Settings
from flowledger.sources.documents import GROUPS
from flowledger.sources.extracts import unpack_extracts
from flowledger.sources.warehouse import Warehouse


def mart_money_flow(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Aggregate priced transactions and their fees into directed monthly flows, with source lineage.

    One row per company, counterpart, direction and month. A counterpart is the counterparty's
    group, or the counterparty itself if it is standalone. Unmatched facts are written separately.
    Raises if the flows and the unmatched facts do not reconcile with the promoted facts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    gold.write_flows(
        warehouse, *Drop(spark, source_dir, settings).network_inputs(), settings
    )
    return with_source_as_text(warehouse.read(gold.FLOW_TABLE))


def mart_unmatched_facts(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List the priced transactions and fees that cannot be joined to the network, so their references can be fixed.

    The reason is the first failed lookup: company, company group, counterparty, then counterparty group.
    A fee is unmatched if it references no promoted transaction, or one that is itself unmatched.
    """
    attribution = flows.attribute_facts(
        *Drop(spark, source_dir, Settings(period)).network_inputs()
    )
    return attribution.unmatched.drop("month", *flows.TRANSACTION_KEY)


def flows_with_extracts(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the `mart_money_flow` rows after appending the CSV extract rows to the four source sheets."""
    drop = Drop(spark, source_dir)
    extract_dir = scratch_path(spark, "extracts")
    unpack_extracts(drop.table("sheet_extracts"), extract_dir)
    extract_dfs = load_sheets(Warehouse(spark), extract_dir)
    sheets = {
        name: union_by_name([drop.table(name), extract_df])
        for name, extract_df in extract_dfs.items()
    }
    return with_source_as_text(
        Drop(spark, source_dir, Settings(period), **sheets).flows()
    )


def curated_node(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the nodes: a circle per group and a diamond per standalone counterparty that has a flow.

    Companies, and counterparties that belong to a group, are represented by their group's node.
    """
    warehouse = partial_builds.build_curated_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return with_source_as_text(warehouse.read(gold.NODE_TABLE))


def curated_edge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish one directed edge per money flow, supporting slicing by month and year and drill-down to company.

    Edges point from payer to receiver. A company transacting with its own group produces a self-loop.
    """
    warehouse = partial_builds.build_curated_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return with_source_as_text(warehouse.read(gold.EDGE_TABLE))


def network_integrity_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the network, then validate its stored grain, endpoints, direction, hierarchy and labels.

    One row per check, with the number of items checked and violations found. Strict mode raises on any violation.
    """
    warehouse = partial_builds.build_curated_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return audits.check_network_integrity(gold.read_network(warehouse), settings)


def network_census(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count entities, nodes and edges by kind and shape, with the distinct group count for each category."""
    drop = Drop(spark, source_dir, Settings(period)).without_fees()
    network = drop.spooled_network("direction", "counterpart_is_group")
    return rollups.count_network_elements(drop.entities.table, network)


def hierarchy_period_rollup(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up totals at company, group and network level, by month, by year and for the whole period.

    An edge counts towards its focal side only. Raises unless every grouping set sums to the same grand total.
    """
    return rollups.rollup_hierarchy_by_period(
        Drop(spark, source_dir, Settings(period)).edges()
    )


def year_rollup(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll monthly company edges up to the full yearly network: one row per group, counterpart, direction and year."""
    return rollups.aggregate_edges_by_year(
        Drop(spark, source_dir, Settings(period)).edges()
    )


def top_money_flows(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List the ten largest monthly flows in the whole network, with their source lineage."""
    return with_source_as_text(
        rollups.get_top_flows(Drop(spark, source_dir, Settings(period)).flows())
    )


def group_to_group_flows(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report payments between client groups: one row per payer, receiver and month.

    The amounts booked as sent by the payer and as received by the receiver are reported separately, without netting.
    """
    return rollups.compare_intergroup_payments(
        Drop(spark, source_dir, Settings(period)).network_view()
    )


def relationship_fee_revenue(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute fee revenue per group-counterpart pair for finance, both as an amount and in basis points of volume."""
    return rollups.compute_relationship_revenue(
        Drop(spark, source_dir, Settings(period)).network_view()
    )


def relationship_month_change(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify each group-counterpart pair by month as new, continuing, returned or lapsed.

    Each row has the volume and count for both the current and the previous month.
    """
    return rollups.classify_relationship_changes(
        Drop(spark, source_dir, Settings(period)).without_fees().flows(), period
    )


def segment_flows(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate monthly volume and fee revenue by direction and the focal group's commercial tier and risk level."""
    drop = Drop(spark, source_dir, Settings(period))
    groups_df = attributes.widen(
        attributes.with_attribute_cells(drop.dimension(GROUPS)), rollups.RISK_ATTRIBUTES
    )
    return rollups.aggregate_by_segment(drop.flows(), groups_df)


def distinct_counterparts_approx(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct counterpart counts (about 1% error) per group and network-wide, by month and by year."""
    return rollups.estimate_distinct_counterparts(
        Drop(spark, source_dir, Settings(period)).without_fees().edges()
    )


def group_clusters(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find the connected components of the payment graph between client groups.

    One row per group, with its component's minimum id and size, and its own degree (number of linked groups).
    """
    drop = Drop(spark, source_dir, Settings(period)).without_fees()
    return connections.find_group_clusters(
        drop.spooled_network(*LINK_COLUMNS, "counterpart_is_group")
    )


def downstream_reach(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find all nodes reachable from the largest client group along directed edges, with no depth limit.

    One row per reachable node, with its minimum hop count and its predecessor on the shortest path.
    """
    drop = Drop(spark, source_dir, Settings(period)).without_fees()
    return connections.find_downstream_nodes(
        drop.spooled_network(*LINK_COLUMNS, "gbp_volume")
    )


def node_flow_rank(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each node's PageRank, weighted by GBP volume, as a measure of its direct and indirect inflows.

    Runs 20 iterations with a damping factor of 0.85. Scores sum to 1.
    """
    drop = Drop(spark, source_dir, Settings(period)).without_fees()
    return connections.compute_pagerank(
        drop.spooled_network(*LINK_COLUMNS, "gbp_volume")
    )
