"""Tests that nodes and edges are published atomically, and only after passing validation."""

import shutil
from pathlib import Path

import duckdb
import pytest

from flowledger import (
    Drop,
    Settings,
    Warehouse,
    build_warehouse,
    refresh_hierarchy,
    restate_month,
    revalue,
)
from flowledger.errors import InjectedFailure, ReconciliationError
from flowledger.interruptions import FaultInjectingWarehouse
from flowledger.operators.facts import DEPOSITS
from flowledger.operators.flows import with_provenance
from flowledger.plans import gold
from flowledger.plans.change_log import open_change_log
from flowledger.plans.publishing import ROW_GROUP_EDGES, publish_network
from flowledger.reports.rollups import node_totals
from flowledger.reports.star_map import StarMap
from flowledger.sources.documents import COMPANIES
from flowledger.streaming.live import FlowUpsertJob
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.drops import (
    CLEAN_FACTS,
    DIMENSIONS,
    make_company,
    make_company_page,
    payment,
    rate_message,
    transaction,
    write_source_tables,
)
from tests.watching import capture_spark_events, count_input_rows

BUILT_TOTALS = [
    ("G1", "First group", "circle", 3, 135.0, 4, 6.5),
    ("G2", "Second group", "circle", 1, 8.0, 1, 0.0),
    ("P1", "Loner", "diamond", 1, 120.0, 2, 6.0),
]
INCREMENTAL_TABLES = {
    "restated_deposits": [transaction("T9", 1.0, day="2025-09-09")],
    "rate_feed": [rate_message(1, "2025-07-01", "2025-08-01", "0.25")],
    "payment_feed": [payment(1, "deposit", "new")],
}


def make_moved_company_df(source: Drop):
    return source.spark.createDataFrame(
        [(2, make_company_page(make_company("C1", "G2")))],
        "doc_id bigint, doc_text string",
    )


UPDATES = {
    "build": build_warehouse,
    "restatement": lambda source, target: restate_month(
        target, DEPOSITS, "2025-09", source.table("restated_deposits")
    ),
    "revaluation": lambda source, target: revalue(target, source.table("rate_feed")),
    "refresh": lambda source, target: refresh_hierarchy(
        target, {COMPANIES: make_moved_company_df(source)}
    ),
    "batch": lambda source, target: FlowUpsertJob(target).catch_up(
        source.table("payment_feed")
    ),
}


class LossyWarehouse(Warehouse):
    """Warehouse that simulates data loss by dropping inflow rows when writing the edge table."""

    def write_aside(self, table, df, *args, **metrics):
        df = df.filter("direction = 'outflow'") if table == gold.EDGE_TABLE else df
        return super().write_aside(table, df, *args, **metrics)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    source = Drop(
        spark,
        write_source_tables(
            tmp_path_factory.mktemp("drop"),
            **DIMENSIONS,
            **CLEAN_FACTS,
            **INCREMENTAL_TABLES,
        ),
    )
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    build_warehouse(source, warehouse)
    return source, warehouse


@pytest.fixture
def warehouse(spark, built, tmp_path):
    return Warehouse(spark, shutil.copytree(built[1].root, tmp_path / "copy"))


@pytest.mark.parametrize("update", UPDATES)
def test_rejected_update_leaves_all_tables_unchanged(spark, built, warehouse, update):
    open_change_log(warehouse, "inbox", partners=True)
    manifest_before = warehouse.manifest()
    with pytest.raises(ReconciliationError, match="curated.edge: rows is"):
        UPDATES[update](built[0], LossyWarehouse(spark, warehouse.root))
    assert warehouse.manifest() == manifest_before
    assert_same_rows(node_totals(gold.read_network(warehouse)), BUILT_TOTALS)


def test_retry_after_crash_succeeds_and_existing_readers_keep_their_snapshot(
    built, warehouse
):
    source = built[0]
    network_before = gold.read_network(warehouse)
    with pytest.raises(InjectedFailure):
        UPDATES["restatement"](
            source, FaultInjectingWarehouse(warehouse, gold.EDGE_TABLE)
        )
    assert any(path.startswith("curated/node/") for path in warehouse.unused())
    assert_matches_sql(
        node_totals(gold.read_network(warehouse)), source.source_dir, "node_totals"
    )
    UPDATES["restatement"](source, warehouse)
    assert_matches_sql(
        node_totals(gold.read_network(warehouse)),
        source.source_dir,
        "node_totals_after_restatement",
    )
    assert_same_rows(node_totals(network_before), BUILT_TOTALS)


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        (lambda df: df.filter("entity_id != 'P1'"), "ends_without_node is 1"),
        (
            lambda df: df.union(df.filter("entity_id = 'G2'")),
            "nodes_sharing_an_id is 1",
        ),
        (
            lambda df: df.union(df.filter("entity_id = 'C2'")),
            "rows is 3, but should be 2",
        ),
    ],
)
def test_error_message_names_the_failed_check(warehouse, damage, fault):
    warehouse.write(gold.ENTITY_TABLE, damage(warehouse.read(gold.ENTITY_TABLE)))
    with pytest.raises(ReconciliationError, match=fault):
        publish_network(warehouse, Settings(), ["2025-07-01"])
    assert_same_rows(node_totals(gold.read_network(warehouse)), BUILT_TOTALS)


def test_curated_layer_depends_only_on_data_mart(built, warehouse):
    warehouse.enter(
        {name: {} for name in warehouse.manifest() if not name.startswith("data_mart.")}
    )
    publish_network(warehouse, Settings(strict=True))
    for table in (gold.NODE_TABLE, gold.EDGE_TABLE):
        assert_same_rows(warehouse.read(table), built[1].read(table))


def test_single_group_star_map_skips_most_row_groups(spark, warehouse, tmp_path):
    edge_count = 8 * ROW_GROUP_EDGES
    group_id_expr = "'G' || sha2(string(id % 250000), 256)"
    flows_df = spark.range(edge_count).selectExpr(
        f"{group_id_expr} as focal_group_id",
        "'C1' as focal_company_id",
        "'P1' as counterpart_id",
        "false as counterpart_is_group",
        "'inflow' as direction",
        "date'2025-07-01' as month",
        "1D as gbp_volume",
        "1L as txn_count",
        "0D as gbp_fee_revenue",
    )
    groups_df = spark.range(250_000).selectExpr(
        f"{group_id_expr} as entity_id",
        "'group' as entity_kind",
        "'circle' as node_shape",
    )
    warehouse.write(
        gold.ENTITY_TABLE,
        warehouse.read(gold.ENTITY_TABLE).unionByName(
            groups_df, allowMissingColumns=True
        ),
    )
    warehouse.write(gold.FLOW_TABLE, with_provenance(flows_df), gold.BY_MONTH)
    publish_network(warehouse, Settings())
    network = gold.read_network(warehouse)
    group_id = flows_df.first().focal_group_id
    rows_read = count_input_rows(
        spark, lambda: StarMap.of(network, group_id), tmp_path / "log"
    )
    assert 0 < rows_read - network.nodes.count() < ROW_GROUP_EDGES
    files = [
        str(Path(file.removeprefix("file:"))).replace("%3D", "=")
        for file in network.edges.inputFiles()
    ]
    probe_sql = f"select count(*), count_if(bloom_filter_excludes) from parquet_bloom_probe({files}, 'focal_group_id', '{group_id}')"
    [(row_group_count, excluded_count)] = duckdb.sql(probe_sql).fetchall()
    assert row_group_count >= 8 and excluded_count > row_group_count / 2


def test_edge_endpoint_and_source_columns_are_not_shuffled(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "out")
    build_warehouse(
        Drop(spark, write_source_tables(tmp_path / "in", **DIMENSIONS, **CLEAN_FACTS)),
        warehouse,
    )
    unshuffled_df = warehouse.read(gold.EDGE_TABLE)
    monkeypatch.setattr("flowledger.plans.publishing.ROW_GROUP_EDGES", 1)
    events = capture_spark_events(
        spark, lambda: publish_network(warehouse, Settings()), tmp_path / "log"
    )
    assert_same_rows(warehouse.read(gold.EDGE_TABLE), unshuffled_df)
    plan_nodes = (
        node
        for event in events
        for node in event.get("physicalPlanDescription", "").split("\n\n")
    )
    shuffles = [node for node in plan_nodes if "rangepartitioning" in node]
    assert shuffles and not any(
        "source#" in node or "node_id#" in node for node in shuffles
    )
