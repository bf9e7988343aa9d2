"""Exact deduplication in stages: compare by length, then by prefix hash, then by full-text hash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
    xxhash64,
)

from flowledger.llm.frames import with_group_aggregates, checkpoint_scope
from flowledger.sources.scratch import spool

PREFIX_LENGTH = 64
# Maximum number of 64-bit words in the candidate bitmap (one two-column row each), regardless of corpus size.
SIEVE_WORDS = 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text, treating null as empty."""
    return sha2(ascii_lower(coalesce(text, lit(""))), 256)


def find_exact_duplicates(
    documents: DataFrame, prefix_characters: int = PREFIX_LENGTH, **carried: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carried` columns for each document.

    Texts are duplicates if they match after ASCII lowercasing, and the highest id in each group is kept.
    Documents are grouped by length, then by prefix hash. Only those that still share a group have their
    full text lowercased and hashed. Text is never shuffled.

    Null text is treated as empty and rows with a null id are dropped. Each occurrence of a repeated row counts
    towards its group and is returned with the same result. Empty input gives empty output. Other columns are ignored.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    rows = documents.filter("doc_id is not null").select(
        col("doc_id").cast("bigint"),
        text.alias("text"),
        octet_length(text).alias("length"),
        xxhash64(ascii_lower(left(text, lit(prefix_characters)))).alias("prefix"),
        *(value.alias(f"carried_{name}") for name, value in carried.items()),
    )
    with checkpoint_scope(documents.sparkSession) as checkpoint:
        group_counts = checkpoint(rows.groupBy("length", "prefix").count())
        flagged = _with_candidate_flag(rows, _find_candidate_groups(group_counts))
        digests = spool(
            flagged.withColumn(
                "digest", when(col("suspect"), text_digest(col("text")))
            ).drop("text")
        )
    singletons = digests.filter("not suspect").withColumns(
        {"keep_id": col("doc_id"), "group_size": expr("1L")}
    )
    aggregates = {"keep_id": (F.max, col("doc_id")), "group_size": (F.sum, lit(1))}
    grouped = with_group_aggregates(
        digests.filter("suspect"), ["digest"], "doc_id", **aggregates
    )
    return grouped.unionByName(singletons).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id as kept",
        *(f"carried_{name} as {name}" for name in carried),
    )


def _find_candidate_groups(group_counts: DataFrame) -> DataFrame:
    """Return the (length, prefix) groups with more than one document, given the `count` of each group."""
    shared_lengths = (
        group_counts.groupBy("length")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    same_length = _with_candidate_flag(
        group_counts, shared_lengths.select("length")
    ).filter("suspect")
    return same_length.filter("count > 1").select("length", "prefix")


def _with_candidate_flag(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a `suspect` column that is true for every row in the given groups, without shuffling `rows`.

    The groups are hashed into a bounded bitmap (a single-hash Bloom filter). Collisions cause false
    positives, which add work to the next stage but never change the result.
    """
    hash_sql = f"xxhash64({', '.join(groups.columns)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {SIEVE_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap = groups.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = rows.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    is_set = coalesce(col("bits").bitwiseAND(bit_mask) != 0, lit(False))
    return joined.withColumn("suspect", is_set).drop("word", "bits")
