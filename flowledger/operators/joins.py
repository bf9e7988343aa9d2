"""Skew-tolerant joins that decide whether to broadcast based on measured sizes.

A `size` is an upper bound on a join side in bytes. It comes from the `footprint` aggregate,
collected when that side was written or checkpointed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

BROADCAST_BYTE_LIMIT = 128 * 2**20
# Estimated size of a narrow row in a join's hash table, excluding its string data.
ESTIMATED_ROW_BYTES = 100
# The Bloom filter has one 64-bit word for about this many keys. The word count is capped to keep the broadcast small.
BLOOM_KEYS_PER_WORD = 6
MOST_SIEVE_WORDS = 2**21


def footprint(*text_columns: str, where: str = "true") -> str:
    """Return a SQL aggregate that estimates the total `size` of narrow rows with these string columns."""
    text_bytes = (f"coalesce(octet_length({column}), 0)" for column in text_columns)
    return f"coalesce(sum(if({where}, {' + '.join([f'{ESTIMATED_ROW_BYTES}L', *text_bytes])}, 0)), 0)"


def fits_broadcast(size: int) -> bool:
    """Return whether `size` bytes is within the broadcast limit."""
    return size <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if `size` is within the limit, and a sort-merge join otherwise."""
    return df.hint("broadcast" if fits_broadcast(size) else "merge")


def has_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return reduce(or_, map(isnull, keys))


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    size: int | None = None,
    how: str = "left",
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows with possibly skewed or null keys to a dimension that has one row per key.

    The dimension is broadcast if its `size` is within the limit; without a size, Spark's own
    statistics decide. A larger one is shuffled, and adaptive query execution (AQE) splits the skewed
    partitions. AQE only does so if the join shuffles both sides itself and no later step relies on
    its output partitioning. Adding a hash of the keys to the join keys ensures both, even between two
    aggregations on the same keys. Rows with a null key never match, and are distributed across
    partitions by the `spread_nulls_by` columns.
    """
    if size is not None and fits_broadcast(size):
        return rows.join(broadcast(dimension), list(keys), how)
    rows, dimension = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (rows, dimension)
    )
    if spread_nulls_by:
        salted_hash = when(has_null(keys), xxhash64(*spread_nulls_by)).otherwise(
            col("_key_hash")
        )
        rows = rows.withColumn("_key_hash", salted_hash)
    dimension = dimension if size is None else dimension.hint("merge")
    return rows.join(dimension, ["_key_hash", *keys], how).drop("_key_hash")


def salted_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    enrich_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join the columns that `enrich_keys` adds to the keys back onto the rows, salting to avoid skew.

    Keys are salted by the `spread_by` column. `enrich_keys` receives the distinct salted keys, so a key appears at most
    as often as there are shuffle partitions. Rows are dropped if their key is null or `enrich_keys` filters it out.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    enriched_keys = enrich_keys(salted.select(*keys, "_salt").distinct())
    return salted.join(enriched_keys.hint("merge"), [*keys, "_salt"]).drop("_salt")


def semi_join(rows: DataFrame, keys_df: DataFrame, size: int) -> DataFrame:
    """Return the rows whose key is in `keys_df`, which must have only the key columns and may contain duplicates."""
    return lookup(
        rows, _prepare_join_keys(keys_df, size), keys_df.columns, size, "left_semi"
    )


def anti_join(rows: DataFrame, keys_df: DataFrame, size: int) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, the complement of `semi_join`."""
    return lookup(
        rows, _prepare_join_keys(keys_df, size), keys_df.columns, size, "left_anti"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches (including false positives) and definite non-matches.

    The keys in `keys_df`, at most `max_keys` of them, are broadcast as a blocked Bloom filter of bounded size.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(
        f"pmod({key_hash}, {min(max_keys // BLOOM_KEYS_PER_WORD + 1, MOST_SIEVE_WORDS)})"
    )
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (46, 52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        broadcast(bloom_filter), might_contain, "left_anti"
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Return only the possible matches from `split_by_bloom_filter`."""
    return split_by_bloom_filter(rows, keys_df, max_keys)[0]


def _prepare_join_keys(keys_df: DataFrame, size: int) -> DataFrame:
    """Deduplicate keys unless they are broadcast, since a shuffle would send all copies of a key to one task."""
    return keys_df if fits_broadcast(size) else keys_df.distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
