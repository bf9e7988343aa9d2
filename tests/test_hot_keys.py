from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from flowledger.operators.hot_keys import HotKeys
from flowledger.operators.joins import BROADCAST_BYTE_LIMIT, lookup
from flowledger.operators.network import join_node_attributes
from tests.comparing import assert_same_rows

OVER_BROADCAST_LIMIT = BROADCAST_BYTE_LIMIT + 1
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and another third have a null key."""
    key_expr = "case id % 3 when 0 then '0' when 1 then string(id % 700) end as key"
    return spark.range(0, 9000, numPartitions=2).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(600).selectExpr("string(id) as key", "id * 2 as weight")


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(rows, dimension, how):
    joined_df = HotKeys(rows, ["key"], spread_by=["id"]).lookup(
        rows, dimension, ["key"], OVER_BROADCAST_LIMIT, how
    )
    assert_same_rows(joined_df, rows.join(dimension, "key", how))


def test_unrepresentative_or_empty_key_counts_do_not_change_result(rows, dimension):
    for sample_df in (rows.filter("key = '5'"), rows.filter("id < 0")):
        joined_df = HotKeys(sample_df, ["key"], spread_by=["id"]).lookup(
            rows, dimension, ["key"], OVER_BROADCAST_LIMIT
        )
        assert_same_rows(joined_df, rows.join(dimension, "key", "left"))


def test_salting_spreads_hot_and_null_keys_across_partitions(
    rows, dimension, configured
):
    hot_keys = HotKeys(rows, ["key"], spread_by=["id"])
    with configured(NO_AQE_OR_BROADCAST_CONF):
        assert (
            max_partition_share(lookup(rows, dimension, ["key"], OVER_BROADCAST_LIMIT))
            > 1 / 3
        )
        assert (
            max_partition_share(
                hot_keys.lookup(rows, dimension, ["key"], OVER_BROADCAST_LIMIT)
            )
            < 1 / 4
        )


def test_join_node_attributes_spreads_hub_node_across_partitions(
    rows, dimension, configured, nothing_fits_a_broadcast
):
    nodes_df = dimension.selectExpr("key as node_id", "string(weight) as name")
    with configured(NO_AQE_OR_BROADCAST_CONF):
        joined_df = join_node_attributes(rows, nodes_df, "key", label="name")
        assert max_partition_share(joined_df) < 1 / 4
        assert_same_rows(
            joined_df, rows.join(nodes_df.toDF("key", "label"), "key", "left")
        )


def test_null_keys_are_spread_without_key_counts(rows, dimension, configured):
    rows = rows.filter("id % 3 > 0")
    with configured(NO_AQE_OR_BROADCAST_CONF):
        joined_df = lookup(rows, dimension, ["key"], spread_nulls_by=["id"])
        assert max_partition_share(joined_df) < 1 / 4
        assert_same_rows(joined_df, rows.join(dimension, "key", "left"))


def test_broadcast_lookup_skips_key_counting(rows, dimension):
    failing_df = rows.selectExpr("string(raise_error('counted')) as key")
    assert (
        HotKeys(failing_df, ["key"], spread_by=["id"])
        .lookup(rows, dimension, ["key"], 1)
        .count()
        == 9000
    )
