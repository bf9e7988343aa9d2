import re
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from flowledger.errors import (
    ContractError,
    DataQualityError,
    InjectedFailure,
    ReconciliationError,
    UnpublishedTableError,
)
from flowledger.interruptions import FaultInjectingWarehouse
from flowledger.operators import flows
from flowledger.operators.facts import DEPOSITS, STREAMS
from flowledger.plans import gold, partial_builds, silver
from flowledger.plans.accounting import AUDIT_TABLE, StageReport
from flowledger.plans.build import build_warehouse
from flowledger.plans.drop import Drop
from flowledger.plans.restatement import restate_month
from flowledger.plans.revaluation import revalue
from flowledger.queries import (
    builds,
    dimensions,
    landing,
    network,
    pricing,
    profiling,
    sql,
)
from flowledger.reports import audits, matches
from flowledger.reports.pricing import build_rate_lineage
from flowledger.session import map_concurrently, run_concurrently
from flowledger.settings import Period, Settings
from flowledger.sources.files import HadoopPath
from flowledger.sources.tables import read_with_schema
from flowledger.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.drops import (
    CLEAN_FACTS,
    DIMENSIONS,
    make_arrow_table,
    make_company,
    make_company_page,
    make_document_rows,
    fee,
    make_rate_document,
    rate_message,
    transaction,
    write_source_tables,
)
from tests.watching import track_replaced_partitions

JULY = date(2025, 7, 1)
SEPTEMBER = date(2025, 9, 1)
STRICT_SETTINGS = Settings(strict=True)
UNNAMED_COMPANY = make_company("C1", "G1", name=None)
CLEAN_TABLES = DIMENSIONS | CLEAN_FACTS
DIRTY_TABLES = {
    "deposits": [
        transaction("T1", 100.0),
        transaction("early", day="2025-06-30 23:59:59"),
        transaction("undated", day=None),
        transaction("clash", 1.0),
        transaction("clash", 2.0),
        transaction(None),
        transaction("gap", currency="EUR", day="2025-08-15"),
        transaction("blank", None),
        transaction("stranger", company="C9", party="P9"),
        transaction("imposter", party="G1"),
        transaction("orphan", party="P4"),
    ],
    "fees": [
        fee("F4", "gap"),
        fee("F5", "stranger"),
        fee("F6", "T1", kind="deposit"),
        fee("F7", None),
    ],
    "counterparties": [
        {"cp_id": "G1"},
        {"cp_id": "P4", "group_id": ""},
        {"cp_id": "P1", "cp_name": "Loner"},
    ],
    "restated_deposits": [
        transaction("T2", 1.0, day="2025-09-09"),
        *[transaction("T4", 9.0, day="2025-09-30 23:00:00")] * 2,
        transaction("T5", day="2025-10-01"),
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    tables = {
        name: CLEAN_TABLES.get(name, []) + DIRTY_TABLES.get(name, [])
        for name in CLEAN_TABLES | DIRTY_TABLES
    }
    drop = Drop(spark, write_source_tables(tmp_path_factory.mktemp("drop"), **tables))
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    build_warehouse(drop, warehouse)
    return drop, warehouse


@pytest.fixture
def own_copy(spark, built, tmp_path):
    return built[0], Warehouse(spark, shutil.copytree(built[1].root, tmp_path / "copy"))


def test_network_matches_expected_edges_and_nodes(built):
    published_network = gold.read_network(built[1])
    assert_same_rows(
        published_network.edges.select(
            "source_node_id",
            "target_node_id",
            "focal_company_name",
            "month",
            *flows.MEASURES,
        ),
        [
            ("P1", "G1", "One Ltd", JULY, 120.0, 2, 6.0),
            ("G2", "G1", "One Ltd", SEPTEMBER, 8.0, 1, 0.0),
            ("G1", "G1", "Two Ltd", JULY, 7.0, 1, 0.5),
        ],
    )
    assert_same_rows(
        published_network.nodes.select("node_id", "node_shape"),
        [("G1", "circle"), ("G2", "circle"), ("P1", "diamond")],
    )


def test_rejected_rows_are_stored_with_reason(built):
    warehouse = built[1]
    assert_same_rows(
        warehouse.read("raw.deposit_out_of_period").select(
            "transaction_id", "set_aside_reason"
        ),
        [("early", "out_of_period"), ("undated", "missing_date")],
    )
    assert_same_rows(
        silver.read_quarantined(warehouse, STREAMS).select(
            "fact_id", "quarantine_reason"
        ),
        [
            *[("clash", "bad_key")] * 2,
            (None, "bad_key"),
            ("gap", "fx_no_rate_point"),
            ("blank", "amount_missing"),
        ],
    )
    assert_same_rows(
        warehouse.read(gold.UNMATCHED_TABLE).select("fact_id", "reason"),
        [
            ("stranger", "unknown_company"),
            ("imposter", "unknown_counterparty"),
            ("orphan", "unknown_counterpart_group"),
            ("F5", "transaction_unmatched"),
            *((fee_id, "no_transaction") for fee_id in ("F4", "F6", "F7")),
        ],
    )
    assert_same_rows(warehouse.read("shape.deposit_dropped"), [("T1", 1, "2025-07")])
    assert_same_rows(
        warehouse.read(gold.INVALID_COUNTERPARTY_TABLE).select("cp_id", "reason"),
        [("G1", "id_of_a_group")],
    )


def test_build_without_broadcast_joins_writes_same_tables(
    spark, built, nothing_fits_a_broadcast
):
    warehouse = Warehouse(spark)
    build_warehouse(built[0], warehouse)
    for table in built[1].tables():
        assert_same_rows(warehouse.read(table), built[1].read(table))


def test_task_retries_do_not_lose_or_duplicate_rows(spark, built):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    drop, baseline_warehouse = built
    fees_df = drop.table("fees")
    flaky_drop = Drop(
        spark,
        drop.source_dir,
        fees=fees_df.mapInArrow(yield_then_fail_first_attempt, fees_df.schema),
    )
    warehouse = partial_builds.build_shape_layer(flaky_drop, Warehouse(spark))
    gold.write_flows(warehouse, *flaky_drop.network_inputs(), drop.settings)
    for table in warehouse.tables():
        assert_same_rows(warehouse.read(table), baseline_warehouse.read(table))


def test_live_and_quarantine_tables_have_no_pricing_columns(built):
    for stream in STREAMS:
        assert built[1].read(stream.live_table).drop("month_slice").columns == list(
            stream.layout.columns
        )
        assert not {"fx_rate", "fx_rate_id", "gbp_amount"} & set(
            built[1].read(stream.quarantine_table).columns
        )


def test_resumed_build_skips_completed_steps(spark, built, tmp_path):
    drop = built[0]
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(InjectedFailure):
        build_warehouse(drop, FaultInjectingWarehouse(warehouse, "shape.fee_dropped"))
    assert warehouse.tables() == []
    build_warehouse(drop, warehouse, resume=True)
    rewritten_tables = {
        table
        for table in warehouse.tables()
        if len(HadoopPath(spark, warehouse.path(table)).folders()) > 1
    }
    assert rewritten_tables == {"core.fee_fx", "shape.fee"}
    assert warehouse.tables() == built[1].tables()
    for table in warehouse.tables():
        assert_same_rows(warehouse.read(table), built[1].read(table))


def test_changed_sources_and_settings_overwrite_previous_build(
    spark, own_copy, tmp_path
):
    warehouse = own_copy[1]
    july_settings = Settings(Period.of_months("2025-07", "2025-07"), strict=True)
    drop = Drop(
        spark,
        write_source_tables(
            tmp_path / "other", **DIMENSIONS, deposits=[transaction("T1", 3.0)]
        ),
        july_settings,
    )
    build_warehouse(drop, warehouse, resume=True)
    assert_same_rows(
        warehouse.read(gold.EDGE_TABLE).select("month", *flows.MEASURES),
        [(JULY, 3.0, 1, 0.0)],
    )
    assert (
        audits.reconcile_layers(drop, warehouse)
        .filter("txn_count = 1 and txn_removed = 0")
        .count()
        == 5
    )
    assert warehouse.read(AUDIT_TABLE).count() == 2 * 13


def test_restatement_overwrites_one_raw_partition_and_is_idempotent(spark, own_copy):
    drop, warehouse = own_copy
    with track_replaced_partitions(warehouse) as replaced:
        for _ in range(2):
            restate_month(
                warehouse,
                DEPOSITS,
                "2025-09",
                read_with_schema(spark, drop.source_dir, "restated_deposits"),
            )
            assert_matches_sql(
                warehouse.read(gold.FLOW_TABLE).drop("source"),
                drop.source_dir,
                "month_restatement",
            )
    assert {
        table: partitions for table, partitions in replaced.items() if "raw." in table
    } == {"raw.deposit": {"2025-09"}}
    assert not any("fee" in table or "withdrawal" in table for table in replaced)
    assert_same_rows(
        warehouse.read("raw.deposit_restated_2025_09_out_of_month").select(
            "transaction_id"
        ),
        [("T5",)],
    )


def test_restatement_preserves_unaffected_partitions_in_every_layer(
    spark, tmp_path, either_size
):
    def make_txn(month_day: str, txn_id: str, amount: float = 1.0) -> dict:
        return transaction(txn_id, amount, day=f"2025-{month_day}")

    other_month_rows = [
        make_txn("07-01", "rival"),
        make_txn("08-01", "rival"),
        make_txn("08-02", "freed"),
        make_txn("10-01", "taken"),
        make_txn("11-01", "T"),
    ]
    september_rows = [
        make_txn("09-01", "freed"),
        make_txn("09-02", "gone"),
        make_txn("09-03", "changed"),
    ]
    restated_rows = [
        make_txn("09-03", "changed", 5.0),
        make_txn("09-04", "taken"),
        *[make_txn("09-05", "new")] * 2,
    ]
    fees = [
        fee(f"F{txn_id}", txn_id, day="2025-12-05")
        for txn_id in ("rival", "freed", "taken", "gone", "changed", "new")
    ]
    tables = DIMENSIONS | {
        "fees": [*fees, fee("lost", "?", day="2025-11-05")],
        "withdrawals": [make_txn("09-09", "gone")],
    }
    warehouse = Warehouse(spark, tmp_path / "restated")
    rebuilt = Warehouse(spark, tmp_path / "fresh")
    drop = Drop(
        spark,
        write_source_tables(
            tmp_path / "old",
            **tables,
            deposits=other_month_rows + september_rows,
            restated_deposits=restated_rows,
        ),
    )
    amended_drop = Drop(
        spark,
        write_source_tables(
            tmp_path / "new", **tables, deposits=other_month_rows + restated_rows
        ),
    )
    run_concurrently(
        spark,
        lambda: build_warehouse(drop, warehouse),
        lambda: build_warehouse(amended_drop, rebuilt),
    )

    with track_replaced_partitions(warehouse) as replaced:
        restate_month(warehouse, DEPOSITS, "2025-09", drop.table("restated_deposits"))
    other_replaced = {
        (table, partition)
        for table in replaced
        for partition in replaced[table]
        if not re.search("-(08|09|10)", partition)
    }
    assert other_replaced == {
        (gold.NODE_TABLE, ""),
        (gold.UNMATCHED_TABLE, "2025-12-01"),
    }
    map_concurrently(
        spark,
        lambda table: assert_same_rows(warehouse.read(table), rebuilt.read(table)),
        rebuilt.tables(),
    )


def test_revaluation_reprices_releases_and_quarantines_facts_idempotently(
    spark, own_copy, tmp_path
):
    revisions = [
        rate_message(1, "2025-07-01", "2025-08-01", "0.25"),
        rate_message(2, "2025-08-01", "2025-09-01", "0.6"),
        rate_message(3, "2025-09-01", "2025-09-03", "1"),
        rate_message(4, "2025-09-01", "2026-01-01", "junk"),
    ]
    warehouse = own_copy[1]
    messages_df = Drop(
        spark, write_source_tables(tmp_path / "in", rate_feed=revisions)
    ).table("rate_feed")
    for _ in range(2):
        with track_replaced_partitions(warehouse) as replaced:
            revalue(warehouse, messages_df)
        assert not any(table.startswith(("raw.", "live.")) for table in replaced)
        assert_same_rows(
            warehouse.read(gold.EDGE_TABLE).select(
                "counterpart_id", "month", *flows.MEASURES
            ),
            [
                ("P1", JULY, 110.0, 2, 7.0),
                ("P1", date(2025, 8, 1), 60.0, 1, 1.0),
                ("G1", JULY, 7.0, 1, 0.5),
            ],
        )
    assert_same_rows(
        warehouse.read("core.exchange_rate_revision_set_aside").select("message_id"),
        [(4,)],
    )


def test_revaluation_before_and_after_flows_match_full_builds(spark, small_tables):
    result_df = builds.rate_revaluation(spark, small_tables)
    key_cols = result_df.columns[:5]
    before_cols = result_df.columns[5:8]
    after_cols = result_df.columns[8:]
    assert_matches_sql(
        result_df.filter("txn_count > 0").select(key_cols + after_cols),
        small_tables,
        "revalued_flows",
    )
    baseline_flows = run_sql(small_tables, sql.statement("monthly_flows"))
    expected = [
        [row[column] for column in key_cols + after_cols] for row in baseline_flows
    ]
    assert_same_rows(
        result_df.filter("previous_txn_count > 0").select(key_cols + before_cols),
        expected,
    )


def test_restatement_preview_reports_flow_changes(spark, built):
    assert_same_rows(
        builds.restatement_preview(spark, built[0].source_dir).select(
            "counterpart_id", "month", "gbp_volume_before", "gbp_volume_after", "change"
        ),
        [
            ("P1", JULY, 120.0, 100.0, "changed"),
            ("G2", SEPTEMBER, 8.0, 0.0, "removed"),
            ("P1", SEPTEMBER, 0.0, 9.0, "added"),
        ],
    )


def test_restatement_requires_ingested_month_within_period(spark, built):
    restated_df = built[0].table("restated_deposits")
    with pytest.raises(ValueError, match="outside the period"):
        restate_month(built[1], DEPOSITS, "2026-01", restated_df)
    with pytest.raises(UnpublishedTableError):
        restate_month(Warehouse(spark), DEPOSITS, "2025-09", restated_df)


@pytest.mark.parametrize(
    ("query", "tables", "message"),
    [
        (
            landing.bronze_raw_monthly,
            {"deposits": [transaction("T", day=None)]},
            "1 deposits lie outside",
        ),
        (
            pricing.shape_validate_keys,
            {"fees": [fee(None, "a"), fee(None, "b")]},
            "1 duplicate keys in stream fee",
        ),
        (
            pricing.shape_gbp_facts,
            {"deposits": [transaction("T")] * 2},
            "1 duplicate keys in stream deposit",
        ),
        (
            dimensions.core_company,
            {
                "company_exports": make_document_rows(
                    make_company_page(make_company(None, "G1"))
                )
            },
            "have no id",
        ),
        (
            dimensions.core_exchange_rate,
            {"rate_exports": make_document_rows(make_rate_document({"EUR": [[]]}))},
            "are faulty",
        ),
        (
            dimensions.mart_entity,
            {"counterparties": [{"cp_id": "G1"}]},
            "1 counterparty rows",
        ),
        (
            network.mart_money_flow,
            {"fees": [fee("F", "nothing")]},
            "1 promoted facts have no place",
        ),
        (
            network.curated_edge,
            {"company_exports": make_document_rows(make_company_page(UNNAMED_COMPANY))},
            "no company name",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_strict_mode_raises_on_invalid_data(spark, tmp_path, query, tables, message):
    with pytest.raises(DataQualityError, match=message):
        query(
            spark,
            write_source_tables(tmp_path, **CLEAN_TABLES | tables),
            settings=STRICT_SETTINGS,
        )


def test_missing_column_fails_jobs_before_any_write(spark, tmp_path):
    source_dir = write_source_tables(tmp_path / "in", **CLEAN_TABLES)
    pq.write_table(
        make_arrow_table("fees", []).drop_columns("link_id"),
        f"{source_dir}/fees.parquet",
    )
    with pytest.raises(
        ContractError, match="fees is missing expected columns: link_id"
    ):
        builds.warehouse_build(spark, source_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(ContractError):
        profiling.fee_fanout_histogram(spark, source_dir)


def test_extra_column_is_kept_in_raw_and_dropped_from_live(spark, tmp_path):
    source_dir = write_source_tables(tmp_path / "in")
    deposits = make_arrow_table("deposits", [transaction("T")]).append_column(
        "Note (new)", pa.array(["kept"])
    )
    pq.write_table(deposits, f"{source_dir}/deposits.parquet")
    assert (
        "Note (new)"
        not in landing.bronze_live(spark, source_dir, tmp_path / "out").columns
    )
    assert (
        Warehouse(spark, tmp_path / "out").read("raw.deposit").first()["Note (new)"]
        == "kept"
    )


def test_stage_report_raises_on_row_count_mismatch():
    assert StageReport("stage", 100, 94, quarantined=5, dropped=1).verified().conserved
    with pytest.raises(ReconciliationError):
        StageReport("stage", 100, 90).verified()


def test_data_mart_reconciles_with_large_offsetting_amounts(spark, tmp_path):
    small_deposits = [
        transaction(f"T{index}", 0.01, party="P2") for index in range(100)
    ]
    deposits = [
        transaction("slip", 1e15),
        *small_deposits,
        transaction("reversal", -1e15),
    ]
    result_df = network.mart_money_flow(
        spark, write_source_tables(tmp_path, **DIMENSIONS, deposits=deposits)
    )
    assert_same_rows(
        result_df.select("counterpart_id", "gbp_volume"), [("P1", 0.0), ("G2", 1.0)]
    )


def test_missing_fee_revenue_fails_data_mart_reconciliation(
    spark, built, monkeypatch, tmp_path
):
    original_fn = flows.with_fee_revenue
    monkeypatch.setattr(
        flows,
        "with_fee_revenue",
        lambda df, fees_df, *args: original_fn(df, fees_df.limit(0), *args),
    )
    with pytest.raises(ReconciliationError, match="gbp_fee_revenue"):
        network.mart_money_flow(spark, built[0].source_dir, tmp_path)
    assert not Warehouse(spark, tmp_path).has(gold.FLOW_TABLE)


@pytest.mark.parametrize(
    ("table", "kept"),
    [
        ("live.deposit", "transaction_id != 'T2'"),
        (gold.EDGE_TABLE, "direction = 'inflow'"),
    ],
)
def test_reconciliation_detects_layer_with_missing_rows(built, own_copy, table, kept):
    drop, warehouse = own_copy
    warehouse.write(table, built[1].read(table).filter(kept))
    with pytest.raises(ReconciliationError, match=f"layer {table.split('.')[0]}"):
        audits.reconcile_layers(drop, warehouse)


def test_lineage_detects_prices_inconsistent_with_rate_table(built):
    promoted_df = silver.read_promoted(built[1], STREAMS)
    rates_df = built[1].read(silver.RATE_TABLE)
    altered_rates_df = rates_df.selectExpr(
        "* except (rate)", "if(rate_id = 2, 0.9D, rate) as rate"
    )
    lineage_df = build_rate_lineage(promoted_df, altered_rates_df)
    assert_same_rows(
        lineage_df.select("rate_id", "fact_count", "violations"), [(1, 1, 0), (2, 2, 2)]
    )
    with pytest.raises(ReconciliationError, match="facts_naming_no_point is 1"):
        build_rate_lineage(promoted_df, rates_df.filter("rate_id != 1"))


@pytest.mark.parametrize(
    ("column", "damage", "failed"),
    [
        (
            "transaction_id",
            "coalesce(transaction_id, 'T2')",
            {"one_match_per_fact": 2, "base_identity": 1},
        ),
        ("fx_quarantine_reason", "string(null)", {"rate_or_reason": 1}),
        (
            "fx_rate_id",
            "if(fx_rate_id = 1, 999999, fx_rate_id)",
            {"rate_id_known": 1, "point_agrees": 1},
        ),
        (
            "fx_rate",
            "if(transaction_id in ('T1', 'T3'), 2, fx_rate)",
            {"base_identity": 2, "point_agrees": 1},
        ),
    ],
)
def test_match_audit_detects_each_corruption_type(
    built, own_copy, column, damage, failed
):
    own_copy[1].write(
        "core.deposit_fx",
        built[1].read("core.deposit_fx").withColumn(column, expr(damage)),
    )
    failed_checks_df = (
        matches.audit_matches(own_copy[1])
        .filter("not passed")
        .select("stream", "check_name", "violations")
    )
    assert_same_rows(
        failed_checks_df, [("deposit", *check) for check in failed.items()]
    )


def test_lineage_raises_on_corrupt_match_table(spark, built, own_copy, monkeypatch):
    own_copy[1].write(
        "core.deposit_fx",
        built[1].read("core.deposit_fx").withColumn("fx_rate_id", lit(999999)),
    )
    monkeypatch.setattr(partial_builds, "shape_and_rates", lambda *_, **__: own_copy[1])
    with pytest.raises(DataQualityError, match="deposit rate_id_known"):
        pricing.fx_lineage(spark, built[0].source_dir, own_copy[1].root)
