"""Lookup joins that handle skew by salting hot keys instead of relying on adaptive query execution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr, pmod, when, xxhash64

from flowledger.operators.joins import fits_broadcast, has_null, lookup
from flowledger.sources.scratch import measured_checkpoint

# Hot keys are salted into splits, sized so that this many add up to an average shuffle partition.
SPLITS_PER_PARTITION = 4


class HotKeys:
    """The skewed values of `keys` in `facts`, each with a salt count proportional to its frequency.

    Frequencies are computed lazily, in one pass over the key columns, when a lookup first needs a shuffle. Salts are
    derived from the `spread_by` columns, so they are deterministic across task retries. The counts never affect results.
    """

    def __init__(
        self, facts: DataFrame, *keys: Sequence[str], spread_by: Sequence[str]
    ):
        self._facts = facts
        self._keys = keys
        self._spread_by = spread_by

    @cached_property
    def _salts(self) -> DataFrame:
        """The salt count per hot key hash. Each join key adds at most `SPLITS_PER_PARTITION` rows per shuffle partition."""
        key_hashes = explode(array(*(xxhash64(*key) for key in self._keys))).alias(
            "_key_hash"
        )
        counts = self._facts.select(key_hashes).groupBy("_key_hash").count()
        counts, metrics = measured_checkpoint(counts, total="coalesce(sum(count), 0)")
        num_partitions = int(
            self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_split = (
            metrics["total"]
            // (len(self._keys) * num_partitions * SPLITS_PER_PARTITION)
            + 1
        )
        return counts.selectExpr(
            "_key_hash", f"ceil(count / {rows_per_split}) as _salts"
        ).filter("_salts > 1")

    def lookup(
        self,
        df: DataFrame,
        dimension: DataFrame,
        join_keys: Sequence[str],
        size: int | None,
        how: str = "left",
    ) -> DataFrame:
        """Salted `joins.lookup` for the facts or rows derived from them. Hot dimension rows are replicated per salt."""
        if size is None or fits_broadcast(size):
            return lookup(df, dimension, join_keys, size, how, self._spread_by)

        def with_salt_counts(side: DataFrame) -> DataFrame:
            hashed = side.withColumn("_key_hash", xxhash64(*join_keys))
            return hashed.join(broadcast(self._salts), "_key_hash", "left").fillna(
                {"_salts": 1}
            )

        row_hash = xxhash64(*self._spread_by)
        # Null keys never match, so their rows can go to any partition.
        df = with_salt_counts(df).withColumn(
            "_salt",
            when(has_null(join_keys), row_hash).otherwise(pmod(row_hash, "_salts")),
        )
        dimension = with_salt_counts(dimension).withColumn(
            "_salt", expr("explode(sequence(0L, _salts - 1))")
        )
        joined = df.drop("_salts").join(
            dimension.drop("_salts").hint("merge"),
            ["_key_hash", "_salt", *join_keys],
            how,
        )
        return joined.drop("_key_hash", "_salt")
