"""Star maps: graphs centred on a focal group, with directed edges (arrows) to and from its top counterparts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from flowledger.errors import UsageError
from flowledger.functions.money import format_flow_label, desc_by_rounded_amount
from flowledger.operators.flows import MEASURES, sum_measures
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import ENDPOINT_EXPRS, Network, join_node_attributes
from flowledger.operators.ranking import with_row_number, top_n_per_group
from flowledger.reports.drill import aggregate_by_company, get_top_companies
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import first_of_month
from flowledger.sources.files import HadoopPath
from flowledger.sources.scratch import checkpoint, measured_checkpoint

COUNTERPART_CAP = 12
TOP_COMPANIES_LIMIT = 5
DIRECTIONS = ("inflow", "outflow")
GROUP_KEY = ("focal_group_id",)


def filter_by_period(
    edges: DataFrame, month: date | str | None = None, year: int | None = None
) -> DataFrame:
    """Filter edges to a month (a date, 'YYYY-MM' or 'YYYY-MM-01') or a year. Return all edges if neither is given."""
    if month is not None and year is not None:
        raise UsageError("slice by a month or by a year, not both")
    if month is not None:
        return edges.filter(f"month = date'{first_of_month(month)}'")
    # Edges are stored by month, so filtering on that column prunes the files of other years.
    return edges if year is None else edges.filter(f"year(month) = {int(year)}")


def get_top_counterparts(
    edges: DataFrame,
    key_cols: Sequence[str] = GROUP_KEY,
    cap: int | None = COUNTERPART_CAP,
) -> DataFrame:
    """Return the top `cap` counterparts per map, ranked by inflow plus outflow. A cap of None keeps all.

    Each row has the total measures, and per-direction measures in the `inflow` and `outflow` structs.
    """

    def build_direction_struct(direction: str) -> Column:
        sum_exprs = ", ".join(
            f"sum({name}) filter (where direction = '{direction}') as {name}"
            for name in MEASURES
        )
        return expr(f"struct('{direction}' as direction, {sum_exprs}) as {direction}")

    totals = sum_measures(
        edges,
        [*key_cols, "counterpart_id", "counterpart_is_group"],
        *map(build_direction_struct, DIRECTIONS),
    )
    return top_n_per_group(
        totals,
        key_cols,
        [desc_by_rounded_amount("gbp_volume"), "counterpart_id"],
        cap,
        "counterpart_rank",
    )


def arrows(counterparts: DataFrame, key_cols: Sequence[str] = GROUP_KEY) -> DataFrame:
    """Return one directed edge for each top counterpart and direction that has transactions."""
    id_cols = [*key_cols, "counterpart_id", "counterpart_is_group"]
    return (
        counterparts.selectExpr(
            *id_cols, "counterpart_rank", "inline(array(inflow, outflow))"
        )
        .filter("txn_count is not null")
        .selectExpr(
            *id_cols, "direction", *ENDPOINT_EXPRS, "counterpart_rank", *MEASURES
        )
    )


def with_edge_labels(map_edges: DataFrame) -> DataFrame:
    """Add a display `label` with each edge's volume, transaction count and fee revenue."""
    return map_edges.withColumn("label", format_flow_label(*MEASURES))


def summarise_nodes(counterparts: DataFrame, network: Network) -> DataFrame:
    """Return each map's nodes with their role and incident edge totals. Directions are relative to the focal group."""
    endpoints = counterparts.selectExpr(
        "*", "explode(array_distinct(array(focal_group_id, counterpart_id))) as node_id"
    )
    direction_sums = (
        expr(f"coalesce(sum({direction}.gbp_volume), 0) as gbp_{direction}")
        for direction in DIRECTIONS
    )
    totals = sum_measures(endpoints, ["focal_group_id", "node_id"], *direction_sums)
    company_counts = network.edges.groupBy("focal_group_id").agg(
        expr("count(distinct focal_company_id) as company_count")
    )
    node_stats = totals.join(
        company_counts.selectExpr("*", "focal_group_id as node_id"),
        ["focal_group_id", "node_id"],
        "left",
    )
    return _format_map_nodes(
        join_node_attributes(
            node_stats, network.nodes, "node_id", name="name", node_shape="node_shape"
        )
    )


def _build_isolated_focal_node(node: DataFrame) -> DataFrame:
    """Build a single node with zero measures for a group that has no flows in the period."""
    zero_amounts = (
        f"0.0D as {name}" for name in ("gbp_inflow", "gbp_outflow", "gbp_fee_revenue")
    )
    zero_counts = (f"0L as {name}" for name in ("txn_count", "company_count"))
    return _format_map_nodes(
        node.selectExpr("*", "node_id as focal_group_id", *zero_amounts, *zero_counts)
    )


def _format_map_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "focal_group_id",
        "node_id",
        "coalesce(nullif(name, ''), node_id) as label",
        "node_shape",
        "case when node_id = focal_group_id then 'focal' when node_shape = 'circle' then 'group' else 'standalone' end"
        " as node_role",
        "gbp_inflow",
        "gbp_outflow",
        "txn_count",
        "gbp_fee_revenue",
        "company_count",
    )


def _compute_connectivity(counterparts: DataFrame) -> tuple[DataFrame, list]:
    totals = counterparts.groupBy("focal_group_id").agg(
        expr("count(*) as shown_counterparts"),
        expr(
            "count_if(counterpart_is_group and counterpart_id != focal_group_id) as circle_count"
        ),
        expr("sum(gbp_volume) as shown_volume"),
    )
    return totals, [
        desc("circle_count"),
        desc_by_rounded_amount("shown_volume"),
        "focal_group_id",
    ]


def rank_by_connectivity(counterparts: DataFrame) -> DataFrame:
    """Rank focal groups by how many other client groups their map shows."""
    totals, sort_order = _compute_connectivity(counterparts)
    return with_row_number(totals, [], sort_order, "connected_rank")


def find_most_connected_group(
    edges: DataFrame, cap: int | None = COUNTERPART_CAP
) -> str | None:
    """Return the id of the group whose map shows the most other groups, or None if there are no edges."""
    totals, sort_order = _compute_connectivity(get_top_counterparts(edges, cap=cap))
    top_group = totals.orderBy(*sort_order).first()
    return top_group and top_group.focal_group_id


@dataclass(frozen=True)
class StarMap:
    """The star map of one focal group. `companies` holds the drill-down data, which ignores the counterpart cap."""

    nodes: DataFrame
    arrows: DataFrame
    companies: DataFrame

    @classmethod
    def of(
        cls,
        network: Network,
        focal_group_id: str | None = None,
        month: date | str | None = None,
        year: int | None = None,
        cap: int | None = COUNTERPART_CAP,
    ) -> StarMap:
        """Build the map for a group and period. Defaults to the most connected group, over all time."""
        edges = filter_by_period(network.edges, month, year)
        if focal_group_id is None:
            focal_group_id = find_most_connected_group(edges, cap)
        focal_edges = edges.filter(col("focal_group_id") == focal_group_id)
        (counterparts, metrics), companies = run_concurrently(
            edges.sparkSession,
            lambda: measured_checkpoint(get_top_counterparts(focal_edges, cap=cap)),
            lambda: checkpoint(aggregate_by_company(focal_edges)),
        )
        if metrics["rows"]:
            nodes = summarise_nodes(counterparts, Network(network.nodes, focal_edges))
        else:
            nodes = _build_isolated_focal_node(
                network.nodes.filter(col("node_id") == focal_group_id)
            )
        return cls(nodes, with_edge_labels(arrows(counterparts)), companies)

    def drill_level(self, limit: int = TOP_COMPANIES_LIMIT) -> DataFrame:
        """Return the top companies, plus one '+K more' row that aggregates the rest."""
        top_companies = get_top_companies(self.companies, limit)
        remaining_totals = sum_measures(
            self.companies.join(top_companies, "focal_company_id", "left_anti"),
            GROUP_KEY,
            expr("count(*) as companies"),
        )
        label_expr = "coalesce(nullif(focal_company_name, ''), focal_company_id)"
        return union_by_name(
            [
                _format_map_elements(
                    top_companies, "'company'", "focal_company_id", label_expr
                ),
                _format_map_elements(
                    remaining_totals,
                    "'more'",
                    "focal_group_id",
                    "concat('+', companies, ' more')",
                ),
            ]
        )

    def elements(self) -> DataFrame:
        """Return one row per displayed element: nodes, arrows and drill-down rows."""
        return union_by_name(
            [
                _format_map_elements(
                    self.nodes, "'node'", "node_id", volume="gbp_inflow + gbp_outflow"
                ),
                _format_map_elements(self.arrows, "direction", "counterpart_id"),
                self.drill_level(),
            ]
        )

    def export(self, output_dir: str) -> None:
        """Write the `nodes`, `arrows` and `companies` directories as JSON Lines for a visualisation tool.

        Raises UsageError if any of them already exists.
        """
        datasets = {
            "nodes": self.nodes,
            "arrows": self.arrows,
            "companies": self.companies,
        }
        spark = self.nodes.sparkSession
        if existing := [
            name
            for name in datasets
            if HadoopPath(spark, f"{output_dir}/{name}").exists()
        ]:
            raise UsageError(
                f"{output_dir} already holds {', '.join(existing)}; choose a new folder"
            )
        map_concurrently(
            spark,
            lambda name: datasets[name].write.json(f"{output_dir}/{name}"),
            datasets,
        )


def _format_map_elements(
    df: DataFrame,
    element_type: str,
    id_col: str,
    label: str = "label",
    volume: str = "gbp_volume",
) -> DataFrame:
    return df.selectExpr(
        "focal_group_id",
        f"{element_type} as element",
        f"{id_col} as element_id",
        f"{label} as label",
        f"{volume} as gbp_volume",
        "txn_count",
    )
