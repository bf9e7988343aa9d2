"""Regression tests for the physical plan properties that large runs depend on."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from flowledger.operators.asof import AsOfIndex
from flowledger.operators.facts import DEPOSITS, FEES, match_rates
from flowledger.operators.joins import footprint, lookup
from flowledger.plans import gold, partial_builds, silver
from flowledger.plans.build import build_warehouse
from flowledger.plans.drop import Drop
from flowledger.plans.restatement import restate_month
from flowledger.queries import network, profiling, views
from flowledger.sources.scratch import measured_checkpoint
from flowledger.sources.warehouse import Warehouse
from tests.drops import CLEAN_FACTS, DIMENSIONS, transaction, write_source_tables
from tests.watching import capture_spark_events


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star_map_plan(spark, small_tables):
    return get_executed_plan(views.star_map_edges(spark, small_tables))


def test_star_map_plan_has_no_quadratic_join_single_partition_or_python_udf(
    star_map_plan,
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow", star_map_plan
    )


def test_period_filter_is_pushed_down_and_group_limit_precedes_shuffle(star_map_plan):
    assert "GreaterThanOrEqual(tx_date,2025-07-01" in star_map_plan
    assert re.search(r"WindowGroupLimit .* 12, Partial", star_map_plan)


def test_profiling_query_prunes_unused_columns(spark, small_tables):
    schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(profiling.amount_sanity(spark, small_tables)),
    )
    assert set(schemas) == {
        "struct<tx_value_ccy:double>",
        "struct<fee_amount_ccy:double>",
    }


def test_facts_are_priced_without_a_shuffle(spark, small_tables, configured):
    drop = Drop(spark, small_tables)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            match_rates(drop.live(FEES), FEES.layout, drop.rate_book)
        )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_rates_too_large_to_broadcast_are_joined_on_currency_and_time_bucket(
    spark, small_tables, nothing_fits_a_broadcast
):
    drop = Drop(spark, small_tables)
    plan = get_executed_plan(match_rates(drop.live(FEES), FEES.layout, drop.rate_book))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(_owner#\d+, _cell#", plan
    )


def test_shuffled_rate_join_bypasses_gbp_rows_and_spreads_midnight_fees(
    spark, tmp_path, nothing_fits_a_broadcast, configured
):
    fees_df = spark.range(0, 6000, numPartitions=1).selectExpr(
        "string(id) as fee_id",
        "if(id % 2 = 0, 'GBP', 'EUR') as fee_currency",
        "timestamp_ntz'2025-07-11' as fee_date",
    )
    rate_lookup = Drop(spark, write_source_tables(tmp_path, **DIMENSIONS)).rate_book
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched_rows = (
            match_rates(fees_df, FEES.layout, rate_lookup)
            .selectExpr("fx_rate", "spark_partition_id() as task")
            .collect()
        )
    partition_sizes = {
        rate: Counter(row.task for row in matched_rows if row.fx_rate == rate)
        for rate in (1.0, 0.5)
    }
    assert partition_sizes[1.0] == {8: 3000}, "the task after the eight of the shuffle"
    assert (
        partition_sizes[0.5].total() == 3000
        and max(partition_sizes[0.5].values()) < 1500
    )


def test_build_runs_one_asof_join_per_stream_and_checkpoints_no_fact_table(
    spark, tmp_path, nothing_fits_a_broadcast, monkeypatch
):
    join_calls = []
    checkpointed_columns = []
    dataframe_cls = type(spark.range(0))
    original_join = AsOfIndex.join
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        AsOfIndex,
        "join",
        lambda *args, **kwargs: join_calls.append(1) or original_join(*args, **kwargs),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    build_warehouse(
        Drop(spark, write_source_tables(tmp_path, **DIMENSIONS, **CLEAN_FACTS)),
        Warehouse(spark),
    )
    assert len(join_calls) == 3 and not {"transaction_id", "fee_id", "fact_id"} & set(
        checkpointed_columns
    )


def test_without_broadcasts_transactions_are_shuffled_by_id_once_for_key_check_and_fee_join(
    spark, tmp_path, nothing_fits_a_broadcast, configured
):
    drop = Drop(
        spark, write_source_tables(tmp_path / "in", **DIMENSIONS, **CLEAN_FACTS)
    )
    warehouse = Warehouse(spark)
    partial_builds.build_entity_table(drop, warehouse)

    def flatten_plan(node: dict) -> list[str]:
        return [
            node["simpleString"],
            *(
                operator
                for child in node["children"]
                for operator in flatten_plan(child)
            ),
        ]

    def find_id_shuffles(node: dict) -> list[list[str]]:
        is_id_shuffle = re.match(
            r"Exchange hashpartitioning\((_id_hash|transaction_id|fact_id)#",
            node["simpleString"],
        )
        return [flatten_plan(node)] * bool(is_id_shuffle) + [
            subtree for child in node["children"] for subtree in find_id_shuffles(child)
        ]

    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events = capture_spark_events(
            spark,
            lambda: gold.rebuild_flows(
                partial_builds.build_shape_layer(drop, warehouse), drop.settings
            ),
            tmp_path / "log",
        )
    plans = [
        event["sparkPlanInfo"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    shuffles = [
        " ".join(subtree) for plan in plans for subtree in find_id_shuffles(plan)
    ]
    assert (
        sum("transaction_id#" in subtree for subtree in shuffles) == 2
    ), "one for each of the two streams"
    assert sum("link_id#" in subtree for subtree in shuffles) == 3
    assert warehouse.figures(gold.FLOW_TABLE)["gbp_fee_revenue"] == 6.5


def test_broadcast_decision_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr("flowledger.operators.joins.BROADCAST_BYTE_LIMIT", 10_000)

    def is_broadcast(key_length: int) -> bool:
        dimension_df = spark.range(10).selectExpr(f"lpad(id, {key_length}, '0') as key")
        dimension_df, metrics = measured_checkpoint(dimension_df, size=footprint("key"))
        facts_df = spark.range(100).selectExpr("string(id) as key")
        return "Broadcast" in get_executed_plan(
            lookup(facts_df, dimension_df, ["key"], metrics["size"])
        )

    assert is_broadcast(key_length=10) and not is_broadcast(key_length=1000)


def test_volume_only_report_does_not_read_fees(spark, small_tables):
    assert "fee_amount_ccy" not in get_executed_plan(
        network.relationship_month_change(spark, small_tables)
    )


def test_skew_join_applies_even_between_aggregations_on_the_join_key(spark, configured):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 5000)) as key"
    )
    dimension_df = (
        spark.range(5000)
        .groupBy(expr("string(id) as key"))
        .agg(expr("max(id) as weight"))
    )
    with configured(skew_join_conf):
        totals_df = (
            lookup(skewed_df, dimension_df, ["key"])
            .groupBy("key")
            .agg(expr("sum(id * weight)"))
        )
        assert len(totals_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(totals_df)


def test_restatement_too_large_to_broadcast_finds_key_conflicts_without_shuffling_other_months(
    spark, tmp_path, monkeypatch
):
    restated = [transaction(f"T{i}", day="2025-09-09") for i in range(2, 2000)]
    drop = Drop(
        spark,
        write_source_tables(
            tmp_path, **DIMENSIONS, **CLEAN_FACTS, restated_deposits=restated
        ),
    )
    build_warehouse(drop, warehouse := Warehouse(spark))
    monkeypatch.setattr("flowledger.operators.joins.BROADCAST_BYTE_LIMIT", 100_000)
    monkeypatch.setattr(
        silver, "write_priced_facts", Mock(wraps=silver.write_priced_facts)
    )
    restate_month(warehouse, DEPOSITS, "2025-09", drop.table("restated_deposits"))
    assert [
        row.transaction_id
        for row in warehouse.read(DEPOSITS.quarantine_table).collect()
    ] == ["T2", "T2"]
    assert "Exchange hashpartitioning" not in get_executed_plan(
        silver.write_priced_facts.call_args.args[2]
    )
