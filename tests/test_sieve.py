"""Tests for using a Bloom filter to find rows that may match a set of keys, without a shuffle."""

from flowledger.operators.joins import (
    split_by_bloom_filter,
    apply_bloom_filter,
    union_by_name,
)
from tests.comparing import assert_same_rows


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 1000 = 0, null, string(id % 1500)) as key", "id"
    )
    keys_df = df.filter("id % 100 = 0").select("key")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, 30)
    assert_same_rows(union_by_name([candidates_df, unmatched_df]), df)
    assert unmatched_df.filter("id % 100 = 0").isEmpty() and unmatched_df.count() > 2700
    assert apply_bloom_filter(df, keys_df.limit(0), 0).isEmpty()
