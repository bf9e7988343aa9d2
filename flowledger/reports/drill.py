"""Drill-down and roll-up reports across the hierarchy of groups, companies and counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from flowledger.functions.instants import month_label
from flowledger.functions.money import desc_by_rounded_amount
from flowledger.operators.flows import MEASURES, sum_measures
from flowledger.operators.joins import lookup, union_by_name
from flowledger.operators.network import Network, join_node_attributes
from flowledger.operators.ranking import SortOrder, with_row_number, top_n_per_group
from flowledger.plans.accounting import FLOW_TOTALS, reconcile_measures
from flowledger.session import run_concurrently
from flowledger.sources.scratch import checkpoint, compute_metrics, measured_checkpoint

TOP_RELATIONSHIPS_LIMIT = 10


def _aggregate_by_group(edges: DataFrame) -> DataFrame:
    company_totals = sum_measures(edges, ["focal_group_id", "focal_company_id"])
    return sum_measures(
        company_totals, ["focal_group_id"], expr("count(*) as company_count")
    )


def _order_by_volume(tiebreak_col: str) -> SortOrder:
    return [desc_by_rounded_amount("gbp_volume"), tiebreak_col]


def _order_by_company_count() -> SortOrder:
    return [desc("company_count"), *_order_by_volume("focal_group_id")]


def _get_first_value(df: DataFrame, order_by: SortOrder, column: str) -> str | None:
    first_row = df.orderBy(*order_by).first()
    return first_row and first_row[column]


def find_top_group_by_volume(edges: DataFrame) -> str | None:
    """Return the id of the focal group with the highest volume, or None if there are no edges."""
    volumes = edges.groupBy("focal_group_id").agg(expr("sum(gbp_volume) as gbp_volume"))
    return _get_first_value(
        volumes, _order_by_volume("focal_group_id"), "focal_group_id"
    )


def find_top_group_by_company_count(edges: DataFrame) -> str | None:
    """Return the id of the focal group with the most transacting companies, or None if there are no edges."""
    return _get_first_value(
        _aggregate_by_group(edges), _order_by_company_count(), "focal_group_id"
    )


def rank_groups(network: Network) -> DataFrame:
    """Return every focal group with its totals, ranked by volume and by number of transacting companies."""
    groups = checkpoint(
        join_node_attributes(
            _aggregate_by_group(network.edges),
            network.nodes,
            "focal_group_id",
            name="name",
        )
    )
    volume_ranks, company_ranks = run_concurrently(
        groups.sparkSession,
        lambda: with_row_number(
            groups, [], _order_by_volume("focal_group_id"), "volume_rank"
        ),
        lambda: with_row_number(
            groups, [], _order_by_company_count(), "company_rank"
        ).select("focal_group_id", "company_rank"),
    )
    return volume_ranks.join(company_ranks, "focal_group_id").select(
        "focal_group_id",
        "name",
        *MEASURES,
        "company_count",
        "volume_rank",
        "company_rank",
    )


def aggregate_by_company(edges: DataFrame) -> DataFrame:
    """Sum each company's edge measures across counterparts, months and directions."""
    return sum_measures(
        edges, ["focal_group_id", "focal_company_id", "focal_company_name"]
    )


def get_top_companies(company_totals: DataFrame, limit: int | None) -> DataFrame:
    """Return each group's top `limit` companies by volume, or all if None, with their `rank_in_group`.

    Expects the output of `aggregate_by_company`.
    """
    return top_n_per_group(
        company_totals,
        ["focal_group_id"],
        _order_by_volume("focal_company_id"),
        limit,
        "rank_in_group",
    )


def rank_companies_in_groups(edges: DataFrame) -> DataFrame:
    """Rank every transacting company within its group, and add the group's totals."""
    ranked_companies = get_top_companies(aggregate_by_company(edges), limit=None)
    group_totals = ranked_companies.groupBy("focal_group_id").agg(
        expr("sum(gbp_volume) as group_volume"),
        expr("sum(txn_count) as group_txn_count"),
    )
    return lookup(ranked_companies, group_totals, ["focal_group_id"]).selectExpr(
        "* except (rank_in_group)", "rank_in_group"
    )


def get_top_relationships(
    network: Network, level_col: str, limit: int = TOP_RELATIONSHIPS_LIMIT
) -> DataFrame:
    """Return the top directed relationships by volume per `level_col`: 'focal_group_id' or 'focal_company_id'."""
    totals = sum_measures(network.edges, [level_col, "counterpart_id", "direction"])
    top_df = top_n_per_group(
        totals,
        [level_col],
        [*_order_by_volume("counterpart_id"), "direction"],
        limit,
        "flow_rank",
    )
    return join_node_attributes(
        top_df,
        network.nodes,
        "counterpart_id",
        counterpart_name="name",
        node_shape="node_shape",
    ).select(
        level_col,
        "counterpart_id",
        "counterpart_name",
        "node_shape",
        "direction",
        *MEASURES,
        "flow_rank",
    )


def drill_down_group(network: Network, focal_group_id: str | None = None) -> DataFrame:
    """Drill down into one group and roll it back up: its counterparts, its companies, then the largest
    company's counterparts and months. Defaults to the group with the most companies.

    Raises an error unless the company totals reconcile with the group total.
    """
    if focal_group_id is None:
        focal_group_id = find_top_group_by_company_count(network.edges)
    group_edges = network.edges.filter(col("focal_group_id") == focal_group_id)
    (company_totals, rollup_metrics), group_metrics = run_concurrently(
        group_edges.sparkSession,
        lambda: measured_checkpoint(aggregate_by_company(group_edges), **FLOW_TOTALS),
        lambda: compute_metrics(group_edges, **FLOW_TOTALS),
    )
    reconcile_measures(
        f"companies of group {focal_group_id}", [rollup_metrics], group_metrics
    )
    top_company_id = _get_first_value(
        company_totals, _order_by_volume("focal_company_id"), "focal_company_id"
    )
    company_edges = group_edges.filter(col("focal_company_id") == top_company_id)

    def build_step(
        name: str,
        df: DataFrame,
        id_expr: str,
        label_expr: str,
        direction_expr: str = "'both'",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' as step",
            f"{id_expr} as item_id",
            f"{direction_expr} as direction",
            f"{label_expr} as label",
            *MEASURES,
        )

    def build_counterpart_step(
        name: str, edges: DataFrame, level_col: str
    ) -> DataFrame:
        top_relationships = get_top_relationships(
            Network(network.nodes, edges), level_col
        )
        return build_step(
            name, top_relationships, "counterpart_id", "counterpart_name", "direction"
        )

    def build_group_step(name: str, df: DataFrame) -> DataFrame:
        group_total = join_node_attributes(
            sum_measures(df, ["focal_group_id"]),
            network.nodes,
            "focal_group_id",
            name="name",
        )
        return build_step(name, group_total, "focal_group_id", "name")

    monthly_totals = sum_measures(
        company_edges.withColumn("month", month_label("month")), ["month"]
    )
    return union_by_name(
        [
            build_counterpart_step("group_counterpart", group_edges, "focal_group_id"),
            build_step(
                "company", company_totals, "focal_company_id", "focal_company_name"
            ),
            build_counterpart_step(
                "company_counterpart", company_edges, "focal_company_id"
            ),
            build_step("company_month", monthly_totals, "month", "string(null)"),
            build_group_step("group_total", group_edges),
            build_group_step("company_rollup", company_totals),
        ]
    )
