"""Rollups of the network's edges by hierarchy level, period and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    when,
    xxhash64,
)

from flowledger.functions.instants import month_label
from flowledger.functions.money import desc_by_rounded_amount, sum_columns_match
from flowledger.operators.attributes import get_attribute_column
from flowledger.operators.flows import FLOW_GRAIN, MEASURES, sum_measures
from flowledger.operators.joins import lookup, union_by_name
from flowledger.operators.network import ENDPOINT_EXPRS, Network, join_node_attributes
from flowledger.plans.accounting import FLOW_TOTALS, reconcile_measures
from flowledger.reports.columns import SKETCH_PRECISION
from flowledger.settings import Period
from flowledger.sources.scratch import checkpoint

RELATIONSHIP_KEY = ("focal_group_id", "counterpart_id")
RISK_ATTRIBUTES = ("attr_risk_level", "attr_risk_level_band")


def _sum_for_direction(measure: str, direction: str, alias: str) -> Column:
    return expr(f"sum(if(direction = '{direction}', {measure}, 0)) as {alias}")


def count_network_elements(entities: DataFrame, network: Network) -> DataFrame:
    """Count entities, nodes and edges, and their distinct groups, by kind and shape."""

    def select_elements(
        subject: str, df: DataFrame, kind_expr: str, shape_expr: str, group_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{subject}' as subject",
            f"{kind_expr} as kind",
            f"{shape_expr} as shape",
            f"{group_col} as group_id",
        )

    edge_shape = "if(counterpart_is_group, 'circle', 'diamond')"
    element_dfs = [
        select_elements(
            "entity",
            entities,
            "entity_kind",
            "coalesce(node_shape, 'none')",
            "group_id",
        ),
        select_elements("node", network.nodes, "node_kind", "node_shape", "group_id"),
        select_elements(
            "edge", network.edges, "direction", edge_shape, "focal_group_id"
        ),
    ]
    count_exprs = expr("count(*) as row_count"), expr(
        "count(distinct group_id) as group_count"
    )
    return (
        union_by_name(element_dfs).groupBy("subject", "kind", "shape").agg(*count_exprs)
    )


def rollup_hierarchy_by_period(edges: DataFrame) -> DataFrame:
    """Roll up totals at company, group and network level, by month, by year and over all time.

    Raises unless all nine grouping sets add up to the same grand total.
    """
    # The grouping sets expand each row nine times, so pre-aggregate across counterparts first.
    monthly = sum_measures(
        edges, ["focal_group_id", "focal_company_id", "month", "year", "direction"]
    )
    levels = (["focal_company_id"], ["focal_group_id"], [])
    periods = (["month"], ["year"], [])
    grouping_sets = [level + period for level in levels for period in periods]
    totals = checkpoint(
        monthly.groupingSets(
            grouping_sets, "focal_company_id", "focal_group_id", "month", "year"
        ).agg(
            grouping_id().alias("slicing"),
            _sum_for_direction("gbp_volume", "inflow", "gbp_inflow"),
            _sum_for_direction("gbp_volume", "outflow", "gbp_outflow"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )
    grand_totals = (
        totals.groupBy("slicing")
        .agg(*(expr(sql).alias(name) for name, sql in FLOW_TOTALS.items()))
        .collect()
    )
    for grand_total in grand_totals[1:]:
        reconcile_measures(
            "slices of the network", [grand_total.asDict()], grand_totals[0].asDict()
        )

    level = when(isnotnull("focal_company_id"), "company").when(
        isnotnull("focal_group_id"), "group"
    )
    return totals.select(
        level.otherwise("network").alias("hierarchy_level"),
        coalesce("focal_company_id", "focal_group_id", lit("all")).alias("member_id"),
        coalesce(month_label("month"), col("year").cast("string"), lit("all")).alias(
            "period_label"
        ),
        "gbp_inflow",
        "gbp_outflow",
        *MEASURES,
    )


def node_totals(network: Network) -> DataFrame:
    """Return every node with the count and summed measures of its incident edges. A self-loop counts once."""
    explode_endpoints = (
        "explode(array_distinct(array(source_node_id, target_node_id))) as node_id"
    )
    totals = sum_measures(
        network.edges.selectExpr(explode_endpoints, *MEASURES),
        ["node_id"],
        expr("count(*) as edge_count"),
    )
    nodes = network.nodes.select("node_id", "name", "node_shape")
    return (
        nodes.join(totals, "node_id", "left")
        .select(*nodes.columns, "edge_count", *MEASURES)
        .fillna(0)
    )


def aggregate_edges_by_year(edges: DataFrame) -> DataFrame:
    """Aggregate edges to group level per year, with distinct counts of active months and companies."""
    edge_key = [*RELATIONSHIP_KEY, "counterpart_is_group", "direction", "year"]
    # Two distinct counts would expand every row twice. Instead, group by company first and track months in a bitmask.
    company_totals = sum_measures(
        edges,
        [*edge_key, "focal_company_id"],
        expr("bit_or(1 << month(month)) as month_bits"),
    )
    yearly_totals = sum_measures(
        company_totals,
        edge_key,
        expr("bigint(bit_count(bit_or(month_bits))) as active_months"),
        expr("count(*) as company_count"),
    )
    return yearly_totals.selectExpr(
        *edge_key, *ENDPOINT_EXPRS, *MEASURES, "active_months", "company_count"
    )


def get_top_flows(flows: DataFrame, limit: int = 10) -> DataFrame:
    """Return the network's largest monthly flows by volume, with their rank in `flow_rank`."""
    tiebreak_cols = ["focal_company_id", "counterpart_id", "direction", "month"]
    top_flows = flows.orderBy(
        desc_by_rounded_amount("gbp_volume"), *tiebreak_cols
    ).limit(limit)
    sorted_flows_expr = f"array_sort(collect_list(struct(-round(gbp_volume, 2), {', '.join(tiebreak_cols)}, struct(*) as flow)))"
    ranked_flows = top_flows.selectExpr(f"{sorted_flows_expr} as leaders").selectExpr(
        "posexplode(leaders.flow) as (position, flow)"
    )
    return ranked_flows.selectExpr("position + 1 as flow_rank", "flow.*")


def compare_intergroup_payments(network: Network) -> DataFrame:
    """Compare monthly payments between client groups as recorded by the payer and by the receiver."""
    payments = network.edges.filter("counterpart_is_group").groupBy(
        "source_node_id", "target_node_id", "month"
    )
    totals = payments.agg(
        _sum_for_direction("gbp_volume", "outflow", "gbp_sent"),
        _sum_for_direction("txn_count", "outflow", "sent_count"),
        _sum_for_direction("gbp_volume", "inflow", "gbp_received"),
        _sum_for_direction("txn_count", "inflow", "received_count"),
        expr("sum(gbp_fee_revenue) as gbp_fee_revenue"),
    )
    with_payer = join_node_attributes(
        totals, network.nodes, "source_node_id", source_name="name"
    )
    leading_cols = "source_node_id, source_name, target_node_id, target_name"
    return join_node_attributes(
        with_payer, network.nodes, "target_node_id", target_name="name"
    ).selectExpr(
        *leading_cols.split(", "),
        f"* except ({leading_cols})",
        "source_node_id = target_node_id as is_internal",
    )


def compute_relationship_revenue(network: Network) -> DataFrame:
    """Compute each relationship's fee revenue, in GBP and in basis points of its volume."""
    revenue_cols = {
        direction: f"{direction}_fee_revenue" for direction in ("inflow", "outflow")
    }
    direction_sums = (
        _sum_for_direction("gbp_fee_revenue", direction, name)
        for direction, name in revenue_cols.items()
    )
    totals = sum_measures(network.edges, RELATIONSHIP_KEY, *direction_sums)
    return join_node_attributes(
        totals, network.nodes, "counterpart_id", counterpart_name="name"
    ).selectExpr(
        *RELATIONSHIP_KEY,
        "counterpart_name",
        *MEASURES,
        *revenue_cols.values(),
        "if(round(gbp_volume, 2) > 0, 10000 * gbp_fee_revenue / gbp_volume, null) as fee_bps",
    )


def classify_relationship_changes(edges: DataFrame, period: Period) -> DataFrame:
    """Classify relationships as new, continuing, returned or lapsed, by month within the period."""
    window = Window.partitionBy(*RELATIONSHIP_KEY).orderBy("month")
    lag_lead_cols = {
        "months_since_last": months_between("month", lag("month").over(window)),
        "months_until_next": months_between(lead("month").over(window), "month"),
        "last_volume": lag("gbp_volume").over(window),
        "last_count": lag("txn_count").over(window),
    }
    active_months = sum_measures(edges, [*RELATIONSHIP_KEY, "month"]).withColumns(
        lag_lead_cols
    )
    # Emit a row for each active month, plus a 'lapsed' row for the next month if it has no activity.
    active_row_expr = """struct(
        month,
        case when months_since_last = 1 then 'continuing'
             when months_since_last > 1 then 'returned' else 'new' end as status,
        gbp_volume,
        txn_count,
        if(months_since_last = 1, last_volume, 0) as previous_volume,
        if(months_since_last = 1, last_count, 0) as previous_txn_count)"""
    lapsed_row_expr = """struct(
        add_months(month, 1) as month,
        if(months_until_next = 1, null, 'lapsed') as status,
        0.0D as gbp_volume,
        0L as txn_count,
        gbp_volume as previous_volume,
        txn_count as previous_txn_count)"""
    statuses = active_months.selectExpr(
        *RELATIONSHIP_KEY, f"inline(array({active_row_expr}, {lapsed_row_expr}))"
    )
    return statuses.filter("status is not null").filter(period.contains("month"))


def diff_flows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the flows that differ between two versions of the network, with their before and after measures."""
    versions = {"before": before, "after": after}
    unioned = union_by_name(
        flows.selectExpr(
            *FLOW_GRAIN, *(f"{name} as {name}_{version}" for name in MEASURES)
        )
        for version, flows in versions.items()
    )
    comparison = unioned.groupBy(*FLOW_GRAIN).agg(
        *(
            expr(f"coalesce(max({name}_{version}), 0) as {name}_{version}")
            for name in MEASURES
            for version in versions
        )
    )
    is_unchanged = (
        sum_columns_match("gbp_volume_after", "gbp_volume_before")
        & sum_columns_match("gbp_fee_revenue_after", "gbp_fee_revenue_before")
        & expr("txn_count_after = txn_count_before")
    )
    change_type = "case when txn_count_before = 0 then 'added' when txn_count_after = 0 then 'removed' else 'changed' end"
    return comparison.filter(~is_unchanged).withColumn("change", expr(change_type))


def aggregate_by_segment(edges: DataFrame, wide_groups: DataFrame) -> DataFrame:
    """Aggregate monthly totals by the focal group's commercial tier and risk level.

    The risk attribute is a scalar for some groups and an object with a band field for others.
    """
    placeholder = lit("(none)")
    segments = wide_groups.select(
        col("group_id").alias("focal_group_id"),
        coalesce("commercial_tier", placeholder).alias("commercial_tier"),
        coalesce(
            *(get_attribute_column(wide_groups, name) for name in RISK_ATTRIBUTES),
            placeholder,
        ).alias("risk_level"),
    )
    group_totals = lookup(
        sum_measures(edges, ["focal_group_id", "month", "direction"]),
        segments,
        ["focal_group_id"],
    )
    segment_key = ["commercial_tier", "risk_level", "month", "direction"]
    totals = sum_measures(group_totals, segment_key, expr("count(*) as group_count"))
    return totals.select(*segment_key, "group_count", *MEASURES)


def estimate_distinct_counterparts(edges: DataFrame) -> DataFrame:
    """Estimate the distinct counterparts of each group and of the network, by month and by year.

    Distinct counts are not additive, but HyperLogLog sketches can be merged, so the edges are read only once.
    """
    monthly = edges.groupBy("focal_group_id", "month", "year").agg(
        expr("sum(txn_count) as txn_count"),
        hll_sketch_agg(xxhash64("counterpart_id"), SKETCH_PRECISION).alias(
            "counterparts"
        ),
    )
    return (
        monthly.withColumn(
            "period_label", explode(array(month_label("month"), expr("string(year)")))
        )
        .selectExpr(
            "*",
            "stack(2, 'group', focal_group_id, 'network', 'all') as (hierarchy_level, member_id)",
        )
        .groupBy("hierarchy_level", "member_id", "period_label")
        .agg(
            expr("sum(txn_count) as txn_count"),
            expr(
                "hll_sketch_estimate(hll_union_agg(counterparts)) as approx_counterparts"
            ),
        )
    )
