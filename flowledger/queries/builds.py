"""Warehouse-level jobs: build, recovery, restatement and audit."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowledger.errors import InjectedFailure
from flowledger.interruptions import FaultInjectingWarehouse
from flowledger.operators.facts import DEPOSITS, FEES
from flowledger.operators.flows import MEASURES, aggregate_money_flows, sum_measures
from flowledger.operators.joins import union_by_name
from flowledger.operators.network import join_node_attributes
from flowledger.plans import gold
from flowledger.plans.accounting import read_audit_reports
from flowledger.plans.build import build_warehouse
from flowledger.plans.drop import Drop
from flowledger.plans.hierarchy import refresh_hierarchy
from flowledger.plans.restatement import restate_month
from flowledger.plans.revaluation import revalue
from flowledger.reports import audits, rollups
from flowledger.session import run_concurrently
from flowledger.settings import DEFAULT_PERIOD, Period, Settings
from flowledger.sources.documents import ENTITY_EXPORTS
from flowledger.sources.tables import read_with_schema, read_raw_table
from flowledger.sources.warehouse import Warehouse
from flowledger.streaming.inbox import compute_chunk_boundaries, get_log_chunk

RESTATED_MONTH = "2025-09"


def _build_and_get_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, settings: Settings
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    build_warehouse(Drop(spark, source_dir, settings), warehouse)
    return warehouse


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build all six layers and return the published network as an edge list for graph visualization.

    One row per company, counterpart, direction and month, with the name and shape of both endpoints.
    Every source transaction is counted in one edge, rejected with a reason, or dropped as a duplicate.
    """
    network = gold.read_network(
        _build_and_get_warehouse(spark, source_dir, warehouse_dir, settings)
    )
    edges = join_node_attributes(
        network.edges,
        network.nodes,
        "source_node_id",
        source_name="name",
        source_shape="node_shape",
    )
    edges = join_node_attributes(
        edges,
        network.nodes,
        "target_node_id",
        target_name="name",
        target_shape="node_shape",
    )
    endpoint_columns = (
        f"{endpoint}_{column}"
        for endpoint in ("source", "target")
        for column in ("node_id", "name", "shape")
    )
    return edges.select(
        *endpoint_columns,
        "focal_group_id",
        "focal_company_id",
        "counterpart_id",
        "direction",
        "month",
        *MEASURES,
    )


def warehouse_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Simulate recovery: inject a failure in the shape layer, resume the build, then rerun it once it is complete.

    Returns edge totals per focal group and month, which match those of an uninterrupted build.
    """
    source_data = Drop(spark, source_dir, settings)
    warehouse = Warehouse(spark, warehouse_dir)
    with suppress(InjectedFailure):
        build_warehouse(
            source_data, FaultInjectingWarehouse(warehouse, stop_at=FEES.dropped_table)
        )
    for _ in range(2):
        build_warehouse(source_data, warehouse, resume=True)
    group_keys = ["focal_group_id", "month"]
    totals = sum_measures(
        warehouse.read(gold.EDGE_TABLE), group_keys, expr("count(*) as edge_count")
    )
    return totals.select(*group_keys, "edge_count", *MEASURES)


def month_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
    month: date | str = RESTATED_MONTH,
) -> DataFrame:
    """Build the warehouse, overwrite one month of deposits with `restated_deposits`, and return all money flows.

    Deposits in that month that are missing from the restatement are deleted, and restated rows dated
    outside it are rejected. The flows match those of a full rebuild from the corrected deposits.
    """
    warehouse = _build_and_get_warehouse(spark, source_dir, warehouse_dir, settings)
    restate_month(
        warehouse,
        DEPOSITS,
        month,
        read_raw_table(spark, source_dir, "restated_deposits"),
        settings,
    )
    return warehouse.read(gold.FLOW_TABLE).drop("source")


def restatement_preview(
    spark: SparkSession,
    source_dir: str,
    period: Period = DEFAULT_PERIOD,
    month: date | str = RESTATED_MONTH,
) -> DataFrame:
    """Dry-run `month_restatement` so that its changes can be approved before they are applied.

    One row per flow that would be added, removed or changed, with the measures before and after.
    """
    source_data = Drop(spark, source_dir, Settings(period))
    in_month = (
        Period.of_months(month, month).contains(DEPOSITS.layout.date).eqNullSafe(True)
    )
    deposits = union_by_name(
        [
            source_data.table(DEPOSITS.source).filter(~in_month),
            source_data.table("restated_deposits").filter(in_month),
        ]
    )
    restated_data = Drop(spark, source_dir, source_data.settings, deposits=deposits)
    (transactions, fees, entities), restated_txns = run_concurrently(
        spark, source_data.network_inputs, lambda: restated_data.transactions
    )
    return rollups.diff_flows(
        aggregate_money_flows(transactions, fees, entities),
        aggregate_money_flows(restated_txns, fees, entities),
    )


def rate_revaluation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the warehouse, revalue all facts with the `rate_feed` revisions, and return each flow before and after.

    Facts may be repriced, quarantined or released from quarantine. A flow missing on one side has zeros there.
    """
    warehouse = _build_and_get_warehouse(spark, source_dir, warehouse_dir, settings)
    column_renames = dict(
        zip(MEASURES, ("previous_volume", "previous_txn_count", "previous_fee_revenue"))
    )
    join_keys = [
        "focal_group_id",
        "focal_company_id",
        "counterpart_id",
        "direction",
        "month",
    ]
    previous_flows = (
        warehouse.read(gold.FLOW_TABLE)
        .select(*join_keys, *MEASURES)
        .withColumnsRenamed(column_renames)
    )
    revalue(warehouse, read_with_schema(spark, source_dir, "rate_feed"), settings)
    return previous_flows.join(
        warehouse.read(gold.FLOW_TABLE).select(*join_keys, *MEASURES), join_keys, "full"
    ).fillna(0)


def hierarchy_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
    deliveries: int = 3,
) -> DataFrame:
    """Build from the first batch of company and group exports, load the rest incrementally, and return the network.

    Facts are not repriced. One row per company, counterpart, direction and month, with the endpoint names. The
    result matches a full build from all the exports, regardless of how they are split into batches.
    """
    documents = {
        export: read_with_schema(spark, source_dir, export.table)
        for export in ENTITY_EXPORTS
    }
    boundaries = {
        export: compute_chunk_boundaries(df, deliveries, "doc_id")
        for export, df in documents.items()
    }

    def get_batch(batch_index: int) -> dict:
        return {
            export: get_log_chunk(df, boundaries[export], batch_index, "doc_id")
            for export, df in documents.items()
        }

    warehouse = Warehouse(spark, warehouse_dir)
    initial_tables = {export.table: df for export, df in get_batch(0).items()}
    build_warehouse(Drop(spark, source_dir, settings, **initial_tables), warehouse)
    for batch_index in range(1, deliveries):
        refresh_hierarchy(warehouse, get_batch(batch_index), settings)
    network = gold.read_network(warehouse)
    edges = join_node_attributes(
        network.edges, network.nodes, "focal_group_id", focal_group_name="name"
    )
    edges = join_node_attributes(
        edges,
        network.nodes,
        "counterpart_id",
        counterpart_name="name",
        counterpart_shape="node_shape",
    )
    endpoint_columns = (
        f"{endpoint}_{column}"
        for endpoint in ("focal_group", "focal_company", "counterpart")
        for column in ("id", "name")
    )
    return edges.select(
        *endpoint_columns, "counterpart_shape", "direction", "month", *MEASURES
    )


def stage_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the warehouse and return the run's entries in the audit table.

    One row per stage that could lose or duplicate rows, with its input, output, quarantined and dropped row counts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return read_audit_reports(
        warehouse, run_id=build_warehouse(Drop(spark, source_dir, settings), warehouse)
    )


def conservation_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the warehouse and reconcile transaction counts, volumes and fees across the stored layers.

    One row per layer, with its retained and rejected totals. Fails if any layer does not reconcile.
    """
    warehouse = _build_and_get_warehouse(spark, source_dir, warehouse_dir, settings)
    return audits.reconcile_layers(Drop(spark, source_dir, settings), warehouse)


def warehouse_inventory(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the warehouse and list the main tables in each layer with their row counts."""
    return audits.list_table_row_counts(
        _build_and_get_warehouse(spark, source_dir, warehouse_dir, settings)
    )
