"""Deduplication and uniqueness validation for business keys.

Rows equal in every column are exact duplicates and count once. A key is valid if it is not null and
all its rows are exact duplicates of one row.

Most keys occur once, so a table is first pre-filtered by shuffling 8-byte hashes of its keys.
Hashes only route rows; duplicates and conflicts are always determined from the actual values.

* If the suspect hashes are small enough to broadcast, all other rows skip the shuffle.
* The suspect rows (or all rows, if the hashes are too large to broadcast) are shuffled once, by key.
* The rows of a hot key are never gathered in one task. They are counted by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when, xxhash64

from flowledger.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    footprint,
    lookup,
    union_by_name,
)
from flowledger.sources.scratch import measured_checkpoint, spool_with_metrics, spool

HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class KeySplit:
    """Deduplicated rows with their `copies` count, split into valid (`sound`) and invalid (`unsound`) keys."""

    sound: DataFrame
    unsound: DataFrame
    # Rows from either split that had exact duplicates, and the total number of duplicates removed.
    copied: DataFrame
    surplus_copies: int
    # Keys (including null) that occur on two or more rows, with their `row_count` and `version_count`.
    repeated: DataFrame


class KeyCheck:
    """Key uniqueness check that uses hashes to pre-filter a table for null or duplicate keys.

    If `suspects` is given, only it is scanned. It must have a row for each row with a null or duplicate key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], suspects: DataFrame | None = None
    ):
        self._keys = keys
        self._is_hot = f"_rows > {HOT_KEY_ROWS}"
        hashes = _doubtful_hashes(rows if suspects is None else suspects, keys)
        self._doubtful, self._sizes = measured_checkpoint(
            hashes, all=footprint(), hot=footprint(where=self._is_hot)
        )

    @property
    def shuffles_all(self) -> bool:
        """Whether the suspect hashes are too large to broadcast, so that every row is shuffled by key."""
        return not fits_broadcast(self._sizes["all"])

    @property
    def is_sound(self) -> Column:
        return _is_key_not_null(self._keys) & expr("copies = _key_rows")

    def divide(self, rows: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Return the rows that skip the shuffle, if any, and the rest deduplicated, with `copies` and `_key_rows`."""
        keys = self._keys
        suspects = rows
        unique_dfs = []
        counted_dfs = []
        if not self.shuffles_all:
            suspects, unique_df = _split_by_key_hash(
                rows, keys, self._doubtful, self._sizes["all"]
            )
            unique_dfs.append(
                unique_df.selectExpr("*", "1L as copies", "1L as _key_rows")
            )
        if self._sizes["hot"]:
            hot_df, suspects = _split_by_key_hash(
                suspects, keys, self._doubtful.filter(self._is_hot), self._sizes["hot"]
            )
            counted_dfs.append(_count_duplicates_skewed(hot_df, keys))
        return unique_dfs, union_by_name(
            [*counted_dfs, _count_together(suspects, keys)]
        )

    def judge(self, rows: DataFrame) -> DataFrame:
        """Return each distinct row with `copies` and `is_sound`, as one plan with no intermediate materialization.

        `rows` must be the rows that were pre-filtered, optionally with extra columns derived from their own.
        """
        unique_dfs, counted_df = self.divide(rows)
        return (
            union_by_name([*unique_dfs, counted_df])
            .withColumn("is_sound", self.is_sound)
            .drop("_key_rows")
        )


def split_by_key_validity(rows: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Deduplicate the rows and separate those with a valid key from those with a null or conflicting key."""
    key_check = KeyCheck(rows, keys)
    unique_dfs, counted_df = key_check.divide(rows)
    materialize = measured_checkpoint if unique_dfs else spool_with_metrics
    deduped_df, metrics = materialize(
        counted_df, surplus="coalesce(sum(copies - 1), 0)"
    )
    grouped_by_key = deduped_df.filter("_key_rows > 1").groupBy(*keys)
    return KeySplit(
        sound=union_by_name([*unique_dfs, deduped_df.filter(key_check.is_sound)]).drop(
            "_key_rows"
        ),
        unsound=deduped_df.filter(~key_check.is_sound).drop("_key_rows"),
        copied=deduped_df.filter("copies > 1").drop("_key_rows"),
        surplus_copies=metrics["surplus"],
        repeated=grouped_by_key.agg(
            expr("sum(copies) as row_count"), expr("count(*) as version_count")
        ),
    )


def _is_key_not_null(keys: Sequence[str]) -> Column:
    return expr(" and ".join(f"{key} is not null" for key in keys))


def _doubtful_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_hash` of every possibly duplicated key. Null keys count twice so that even one is included."""
    weight = when(_is_key_not_null(keys), 1).otherwise(2)
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"))
        .agg(F.sum(weight).alias("_rows"))
        .filter("_rows > 1")
    )


def _split_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose key hash is in `hashes` and the rest."""
    hashes = broadcast_if_small(hashes, size)
    hash_matches = xxhash64(*keys) == col("_hash")
    return rows.join(hashes, hash_matches, "left_semi"), rows.join(
        hashes, hash_matches, "left_anti"
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(expr("count(*) as copies"))


def _count_together(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the rows and add `copies` and `_key_rows`, in a single shuffle."""
    deduped_df = _count_duplicates(rows.repartition(*keys))
    return deduped_df.withColumn(
        "_key_rows", F.sum("copies").over(Window.partitionBy(*keys))
    )


def _count_duplicates_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Skew-safe `_count_together`: duplicates combine before the shuffle, and distinct rows spread over all tasks."""
    # Wrap the key in a struct to make the join null-safe.
    deduped_df = spool(_count_duplicates(rows)).withColumn("_key", struct(*keys))
    key_counts = deduped_df.groupBy("_key").agg(expr("sum(copies) as _key_rows"))
    key_counts, metrics = measured_checkpoint(
        key_counts, size=footprint(*(f"_key.{key}" for key in keys))
    )
    return lookup(deduped_df, key_counts, ["_key"], metrics["size"]).drop("_key")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, which must have no ties except between exact duplicates."""
    # One aggregate per column rather than one over a struct, so that unused columns are pruned.
    agg_exprs = (
        max_by(column, struct(*order)).alias(column)
        for column in rows.columns
        if column not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs)
