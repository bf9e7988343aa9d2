"""Presentation queries over the network: star maps, group rankings and drill-downs.

Volumes are rounded to the penny and ranked in descending order, with ties broken by ascending id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowledger.operators.flows import MEASURES
from flowledger.operators.network import build_edges
from flowledger.plans import gold, partial_builds
from flowledger.plans.drop import Drop
from flowledger.reports import drill, star_map
from flowledger.settings import DEFAULT_PERIOD, Period, Settings
from flowledger.sources.warehouse import Warehouse, generate_folder_name


def star_map_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
    focal_group_id: str | None = None,
    month: date | str | None = None,
    year: int | None = None,
    cap: int | None = star_map.COUNTERPART_CAP,
) -> DataFrame:
    """Publish the network, and export one star map for visualisation to a new folder under `export/star_map`.

    Defaults to the map that shows the most other groups, over the whole period. Returns one
    row per diagram element: nodes, directed edges, the top five companies and '+K more'.
    """
    warehouse = partial_builds.build_curated_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    diagram = star_map.StarMap.of(
        gold.read_network(warehouse), focal_group_id, month, year, cap
    )
    diagram.export(warehouse.path(f"export.star_map.{generate_folder_name()}"))
    return diagram.elements()


def star_map_edges(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build every focal group's star map: labelled edges to and from its top twelve counterparts.

    Counterparts are ranked by inflow plus outflow, and each selected one keeps its edges in both directions.
    """
    counterparts = star_map.get_top_counterparts(
        Drop(spark, source_dir, Settings(period)).flows()
    )
    return star_map.with_edge_labels(star_map.arrows(counterparts))


def star_map_monthly(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    month: date | str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Build every star map by month, selecting the top twelve counterparts within each month.

    Pass a `month` or a `year`, but not both, to filter the result.
    """
    flows = star_map.filter_by_period(
        Drop(spark, source_dir, Settings(period)).flows(), month, year
    )
    partition_cols = ["focal_group_id", "month"]
    return star_map.arrows(
        star_map.get_top_counterparts(flows, partition_cols), partition_cols
    )


def star_map_nodes(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each star map node's role, and its inflow, outflow, count and fees relative to the focal group.

    The focal node also counts its transacting companies, regardless of the counterpart cap.
    """
    drop = Drop(spark, source_dir, Settings(period))
    network = drop.spooled_network(
        "focal_company_id", "counterpart_is_group", "direction", *MEASURES
    )
    return star_map.summarise_nodes(
        star_map.get_top_counterparts(network.edges), network
    )


def focal_group_ranking(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank all client groups by GBP volume and by transacting companies, to choose which to view or drill into."""
    return drill.rank_groups(Drop(spark, source_dir, Settings(period)).network_view())


def group_connected_ranking(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank focal groups by how many other client groups are among their top twelve counterparts."""
    counterparts = star_map.get_top_counterparts(
        Drop(spark, source_dir, Settings(period)).without_fees().flows()
    )
    return star_map.rank_by_connectivity(counterparts)


def drill_walk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the network, then drill down into the group with the most companies and roll it back up.

    Returns one row per step and item: the group's counterparts, its companies, the largest company's
    counterparts and months, and the group's total alongside the sum of its companies.
    """
    warehouse = partial_builds.build_curated_layer(
        Drop(spark, source_dir, settings), Warehouse(spark, warehouse_dir)
    )
    return drill.drill_down_group(gold.read_network(warehouse))


def drill_group_counterparts(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each group's top ten directed relationships, with the counterpart's name and node shape.

    Unlike on the star map, a counterpart's inflow and outflow are ranked separately.
    """
    return drill.get_top_relationships(
        Drop(spark, source_dir, Settings(period)).network_view(), "focal_group_id"
    )


def drill_companies(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Break down every group's total flow by transacting company, ranked within the group."""
    drop = Drop(spark, source_dir, Settings(period))
    return drill.rank_companies_in_groups(build_edges(drop.flows(), drop.entities))


def drill_company_counterparts(
    spark: SparkSession, source_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each company's top ten directed relationships, the finest level of the drill-down."""
    return drill.get_top_relationships(
        Drop(spark, source_dir, Settings(period)).network_view(), "focal_company_id"
    )
