"""Warehouse audits. They read the stored tables, so they also detect corruption introduced after the build."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowledger.errors import ReconciliationError
from flowledger.functions.money import sum_columns_match, totals_match
from flowledger.operators.facts import FEED, TRANSACTION_STREAMS, FactStream
from flowledger.operators.flows import MEASURES, sum_measures
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import Network, join_node_attributes
from flowledger.plans import gold, silver
from flowledger.plans.accounting import FACT_TOTALS, FLOW_TOTALS
from flowledger.plans.drop import Drop
from flowledger.reports.checks import count_violations, evaluate_checks
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import Settings
from flowledger.sources.scratch import Metrics, compute_metrics, create_small_dataframe
from flowledger.sources.warehouse import Warehouse

MAIN_TABLES = {
    "raw": ("deposit", "withdrawal"),
    "live": ("deposit", "withdrawal", "fee", "counterparty"),
    "core": (
        "company",
        "corporate_group",
        "exchange_rate",
        "deposit_fx",
        "withdrawal_fx",
        "fee_fx",
    ),
    "shape": (
        "company",
        "corporate_group",
        "deposit",
        "withdrawal",
        "fee",
        "deposit_quarantine",
        "withdrawal_quarantine",
        "fee_quarantine",
    ),
    "data_mart": ("entity", "money_flow"),
    "curated": ("node", "edge"),
}
# Layer -> the side tables holding the rows it excluded from the previous layer, named as in `_compute_layer_totals`.
EXCLUSION_TABLES_BY_LAYER = {
    "raw": ["out_of_period"],
    "live": [],
    "shape": ["quarantined", "dropped", "fed_quarantined"],
    "data_mart": ["unmatched"],
    "curated": [],
}
CONSERVATION_SCHEMA = (
    "layer string, txn_count bigint, txn_removed bigint, gbp_volume double, volume_removed double,"
    " gbp_fee_revenue double, fees_removed double, conserved boolean"
)
DRILL_TOLERANCE = 0.01


def list_table_row_counts(warehouse: Warehouse, side_tables: bool = False) -> DataFrame:
    """Return the row count of each layer's main tables, or of all tables if `side_tables` is set."""
    all_tables = (table.split(".") for table in warehouse.tables())
    selected_tables = [
        (layer, name)
        for layer, name in all_tables
        if side_tables or name in MAIN_TABLES[layer]
    ]
    row_counts = map_concurrently(
        warehouse.spark,
        lambda table: warehouse.read(".".join(table)).count(),
        selected_tables,
    )
    tables_per_layer = Counter(layer for layer, _ in selected_tables)
    rows = [
        (layer, name, count, tables_per_layer[layer])
        for (layer, name), count in zip(selected_tables, row_counts)
    ]
    return create_small_dataframe(
        warehouse.spark,
        rows,
        "layer string, table_name string, row_count bigint, layer_tables bigint",
    )


def _compute_layer_totals(drop: Drop, warehouse: Warehouse) -> dict[str, Metrics]:
    """Compute totals for the source, each layer and each side table, directly from their rows."""

    def make_count_task(
        read_fn: Callable[[FactStream], DataFrame], count_expr: str = "count(*)"
    ) -> Callable[[], Metrics]:
        return lambda: compute_metrics(
            union_by_name(map(read_fn, TRANSACTION_STREAMS)), txn_count=count_expr
        )

    def make_feed_count_task(table: str) -> Callable[[], Metrics]:
        return lambda: (
            compute_metrics(read(table), txn_count="count_if(fact_kind != 'fee')")
            if FEED in streams
            else {}
        )

    read = warehouse.read
    streams = silver.get_priced_streams(warehouse)
    metric_tasks = {
        "source": make_count_task(lambda stream: drop.table(stream.source)),
        "raw": make_count_task(lambda stream: read(stream.raw_table)),
        "out_of_period": make_count_task(
            lambda stream: read(stream.out_of_period_table)
        ),
        "live": make_count_task(lambda stream: read(stream.live_table)),
        "quarantined": make_count_task(lambda stream: read(stream.quarantine_table)),
        "dropped": make_count_task(
            lambda stream: read(stream.dropped_table),
            "coalesce(sum(dropped_copies), 0)",
        ),
        "fed": make_feed_count_task(FEED.live_table),
        "fed_quarantined": make_feed_count_task(FEED.quarantine_table),
        "shape": lambda: compute_metrics(
            silver.read_promoted(warehouse, streams), **FACT_TOTALS
        ),
        "unmatched": lambda: compute_metrics(
            gold.read_unmatched(warehouse), **FACT_TOTALS
        ),
        "data_mart": lambda: compute_metrics(read(gold.FLOW_TABLE), **FLOW_TOTALS),
        "curated": lambda: compute_metrics(read(gold.EDGE_TABLE), **FLOW_TOTALS),
    }
    return dict(
        zip(metric_tasks, run_concurrently(warehouse.spark, *metric_tasks.values()))
    )


def reconcile_layers(drop: Drop, warehouse: Warehouse) -> DataFrame:
    """Reconcile transaction count, volume and fee revenue from the source through each layer.

    Raises `ReconciliationError` unless each layer plus its excluded rows equals the previous layer.
    Amounts are null in the layers before FX conversion. Facts inserted by a feed enter at the live layer.
    """
    totals = _compute_layer_totals(drop, warehouse.snapshot())
    rows, upstream = [], totals["source"]
    for layer, exclusion_tables in EXCLUSION_TABLES_BY_LAYER.items():
        retained = {
            name: totals[layer][name] for name in MEASURES if name in totals[layer]
        }
        if layer == "live":
            inserted_count = totals["fed"].get("txn_count", 0)
            retained, upstream = (
                {"txn_count": metrics["txn_count"] + inserted_count}
                for metrics in (retained, upstream)
            )
        removed = {
            name: sum(totals[table].get(name, 0) for table in exclusion_tables)
            for name in retained
        }
        is_reconciled = all(
            totals_match(retained[name] + removed[name], upstream[name])
            for name in retained
            if name in upstream
        )
        if not is_reconciled:
            raise ReconciliationError(
                f"layer {layer} holds {retained} and removed {removed}, but was given {upstream}"
            )
        measure_pairs = (
            (retained.get(name), removed.get(name))
            for name in ("txn_count", "gbp_volume", "gbp_fee_revenue")
        )
        rows.append((layer, *chain(*measure_pairs), is_reconciled))
        upstream = retained
    return create_small_dataframe(warehouse.spark, rows, CONSERVATION_SCHEMA)


def _build_grain_checks(edges: DataFrame) -> list[DataFrame]:
    grain_counts = edges.groupBy(
        "focal_group_id", "focal_company_id", "counterpart_id", "direction", "month"
    ).count()
    return [count_violations(grain_counts, unique_grain="count > 1")]


def _build_hierarchy_checks(edges: DataFrame) -> list[DataFrame]:
    company_totals = sum_measures(
        edges.filter("focal_company_id is not null"),
        ["focal_group_id", "focal_company_id"],
    )
    company_rollup = sum_measures(company_totals, ["focal_group_id"]).selectExpr(
        "focal_group_id", "gbp_volume as company_volume", "txn_count as company_txns"
    )
    group_totals = sum_measures(edges, ["focal_group_id"]).join(
        company_rollup, "focal_group_id", "left"
    )
    is_lossless = sum_columns_match(
        "company_volume", "gbp_volume", DRILL_TOLERANCE
    ) & expr("company_txns = txn_count")
    return [
        count_violations(
            company_totals.groupBy("focal_company_id").count(),
            one_group_per_company="count > 1",
        ),
        count_violations(group_totals, drill_lossless=~is_lossless.eqNullSafe(True)),
    ]


def _build_edge_checks(network: Network) -> list[DataFrame]:
    nodes = network.nodes.groupBy("node_id").agg(
        expr("count(*) as node_rows"),
        expr("every(node_shape <=> 'circle') as is_circle"),
    )
    endpoints = network.edges.selectExpr(
        "explode(array(source_node_id, target_node_id)) as node_id"
    ).distinct()
    edges = join_node_attributes(
        network.edges, nodes, "counterpart_id", is_circle="is_circle"
    )
    direction_matches_sql = """
        case direction when 'inflow' then source_node_id = counterpart_id and target_node_id = focal_group_id
                       when 'outflow' then source_node_id = focal_group_id and target_node_id = counterpart_id end"""
    return [
        count_violations(
            endpoints.join(nodes, "node_id", "left"),
            endpoint_is_node="not node_rows <=> 1",
        ),
        count_violations(
            edges,
            direction_consistent=f"{direction_matches_sql} is not true",
            year_matches_month="(year = year(month)) is not true",
            group_counterpart_is_circle="if(counterpart_is_group, is_circle is not true, null)",
            company_named="focal_company_name is null",
        ),
    ]


def check_network_integrity(
    network: Network, settings: Settings = Settings()
) -> DataFrame:
    """Run eight checks on grain, endpoints, direction, hierarchy and labels. Strict mode raises on any failure."""
    checks = [
        *_build_grain_checks(network.edges),
        *_build_hierarchy_checks(network.edges),
        *_build_edge_checks(network),
    ]
    return evaluate_checks(checks, settings)
