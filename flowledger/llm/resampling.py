"""Importance resampling: sample documents that resemble a target corpus (Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modeled as bags of hashed word n-grams. The log ratio of the two models is small enough to broadcast,
so documents are weighted without a shuffle. Adding Gumbel noise to the weights and keeping the top scores samples
without replacement. The cutoff is found with quickselect, so only the documents above it are sorted.

Logarithms are stored as fixed-point integers (thousandths), and the noise is derived from each document's ID. The
sample is therefore deterministic regardless of cluster, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowledger.errors import UsageError
from flowledger.llm.arrays import lengths_to_offsets
from flowledger.llm.frames import select_document_columns
from flowledger.llm.hashed_ngrams import NgramHasher, WordBuffer
from flowledger.llm.quickselect import key_comparison_sql, select_kth_key
from flowledger.llm.tasks import Columns, map_partitions, map_chunks, pieces
from flowledger.operators.joins import union_by_name
from flowledger.operators.ranking import with_row_number
from flowledger.session import map_concurrently
from flowledger.sources.scratch import spool_with_metrics

LOG_SCALE = 1000
# Small enough for a chunk's working arrays to stay in the CPU cache.
CHUNK_BYTES = 2**18
_SAMPLE_ORDER_COLUMNS = ("negated_score", "doc_id")


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model whose `gains` hold the target-to-corpus log-likelihood ratio of each hash bucket."""

    features: NgramHasher
    gains: Sequence[int]

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features` and `weight` (the features' mean gain, floored) for each row.

        ASCII letters are lowercased. Null text and text without features get a weight of 0. Texts are never
        truncated or shuffled. Null and duplicate IDs are passed through. Only `doc_id` and `text` are read.
        """
        gains = documents.sparkSession.sparkContext.broadcast(
            np.array(self.gains, np.int64)
        )
        schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
        return map_chunks(
            select_document_columns(documents),
            "text",
            partial(_compute_chunk_weights, self.features, gains),
            schema,
            size=CHUNK_BYTES,
        )


def _compute_chunk_weights(
    features: NgramHasher, gains: Broadcast, piece: pa.RecordBatch
) -> Columns:
    words, (feature_counts, gain_sums) = WordBuffer.of(piece["text"]), np.zeros(
        (2, len(piece)), np.int64
    )
    for buckets, offsets in features.buckets_of(words):
        feature_counts += np.diff(offsets)
        gain_sums += np.diff(lengths_to_offsets(gains.value.take(buckets))[offsets])
    return (
        piece["doc_id"],
        np.diff(words.offsets),
        feature_counts,
        gain_sums // np.maximum(feature_counts, 1),
    )


def count_features(features: NgramHasher, texts: DataFrame) -> list[int]:
    """Count the features in each hash bucket across all texts. Each task pre-aggregates to one count per bucket."""
    partial_counts = map_partitions(
        texts.selectExpr("string(text) as text"),
        partial(_count_partition_features, features),
        "bucket int, n bigint",
    )
    counts = dict(partial_counts.groupBy("bucket").sum("n").collect())
    return [counts.get(bucket, 0) for bucket in range(features.buckets)]


def _count_partition_features(
    features: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(features.buckets, np.int64)
    for chunk in pieces(batches, "text", size=CHUNK_BYTES):
        for buckets, _ in features.buckets_of(WordBuffer.of(chunk["text"])):
            np.add.at(counts, buckets, 1)
    yield np.flatnonzero(counts), counts[counts > 0]


def fit_importance_model(
    documents: DataFrame, target: DataFrame, features: NgramHasher = NgramHasher()
) -> ImportanceModel:
    """Fit an importance model from the `text` of all rows in `documents` and `target`, using add-one smoothing.

    Null texts are ignored and duplicate rows are each counted. An empty table is treated as a uniform distribution.
    """
    corpus_counts, target_counts = map_concurrently(
        documents.sparkSession, partial(count_features, features), [documents, target]
    )
    corpus_total, target_total = (
        float(sum(counts) + features.buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_count + 1) * corpus_total / ((corpus_count + 1) * target_total)
        for corpus_count, target_count in zip(corpus_counts, target_counts)
    )
    return ImportanceModel(
        features, [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]
    )


def resample(
    weighted_df: DataFrame, percent: float = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Sample from the output of `ImportanceModel.weigh`, returning every row with `score`, `rank` and `kept` added.

    Of the documents with at least `least_words` words, the top `percent` percent by score (rounded down) are
    sampled, with ties broken by the smaller ID. Sampled rows are ranked in that order from 1, and all other rows have
    a null rank. Rows with a null ID have a null score and are ineligible. Duplicate rows are each eligible and get
    consecutive ranks until the sample size is reached. Empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise UsageError("the share to draw lies between 0 and 100 percent")
    uniform_sql = f"(bigint(conv(left(sha2('{int(seed)}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}"
    scored = weighted_df.selectExpr(
        "doc_id",
        "n_words",
        "n_features",
        "weight",
        f"weight + floor(-{LOG_SCALE} * ln(-ln({uniform_sql}))) as score",
    )
    columns = scored.columns
    is_eligible = f"n_words >= {int(least_words)} and doc_id is not null"
    scored, metrics = spool_with_metrics(
        scored.withColumn("negated_score", -scored.score),
        field=f"count_if({is_eligible})",
    )
    sample_size = metrics["field"] * Fraction(str(percent)) // 100
    if not sample_size:
        return scored.selectExpr(*columns, "bigint(null) as rank", "false as kept")
    cutoff_key = select_kth_key(
        scored.filter(is_eligible), _SAMPLE_ORDER_COLUMNS, sample_size, seed=seed
    )
    within_cutoff = expr(
        f"{is_eligible} and {key_comparison_sql(_SAMPLE_ORDER_COLUMNS, '<=', cutoff_key)}"
    )
    ranked = with_row_number(
        scored.filter(within_cutoff), [], [*_SAMPLE_ORDER_COLUMNS, "n_words"], "rank"
    )
    return union_by_name([ranked, scored.filter(~within_cutoff)]).selectExpr(
        *columns,
        f"if(rank <= {sample_size}, rank, null) as rank",
        f"(rank <= {sample_size}) is true as kept",
    )
