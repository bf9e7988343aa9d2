"""Language identification using a nearest-centroid classifier on TF-IDF vectors of character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    CharacterLookupTable,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)
from flowledger.llm.frames import select_document_columns
from flowledger.llm.kmeans import spherical_kmeans, normalize_rows
from flowledger.llm.tasks import (
    Columns,
    column,
    map_groups,
    map_partitions,
    map_chunks,
    pieces,
)
from flowledger.operators.joins import fits_broadcast
from flowledger.sources.scratch import measured_checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13
NUM_FEATURES = 2**FEATURE_BITS
MIN_TEXTS_PER_CENTROID = 20
# Distances are quantized into this many bins. Each length bucket spans a factor of two in letter count.
NUM_DISTANCE_BINS = 200
NUM_LENGTH_BUCKETS = 33
RADIUS_MARGIN = 0.05

_CHUNK_LIMITS = {"size": 2**17, "rows": 32}
_WINDOW = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COMBINING_MARK_FLAG = 1 << 21


def _normalize_character(character: str) -> int:
    """Return the lowercase code point for a letter, a flagged code point for a combining mark, or 0 for a separator."""
    category = unicodedata.category(character)[0]
    return (
        ord(character.lower()[0])
        if category == "L"
        else ord(character) | _COMBINING_MARK_FLAG if category == "M" else 0
    )


_NORMALIZATION_TABLE = CharacterLookupTable(_normalize_character)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts (within words, including word boundaries) and its letter count."""
    padded = [f" {text} " for text in to_python_strings(texts)]
    joined = "".join(padded) + " " * MAX_NGRAM_LENGTH
    offsets = lengths_to_offsets([len(text) for text in padded])
    counts = np.zeros(len(padded) * NUM_FEATURES, np.float32)
    letter_counts = np.zeros(len(padded), np.int64)
    for start in range(0, offsets[-1], _WINDOW):
        size = min(_WINDOW, offsets[-1] - start)
        code_points = _NORMALIZATION_TABLE[
            to_code_points(joined[start : start + size + MAX_NGRAM_LENGTH])
        ].view(np.uint32)
        bounds, in_word = np.clip(offsets - start, 0, size), code_points != 0
        letter_counts += np.diff(
            np.searchsorted(
                np.flatnonzero(in_word & (code_points < _COMBINING_MARK_FLAG)), bounds
            )
        )
        row_starts = np.repeat(
            np.arange(len(padded), dtype=np.uint32) * NUM_FEATURES, np.diff(bounds)
        )
        hashes = np.ones(size, np.uint32)
        keys = np.empty((MAX_NGRAM_LENGTH, size), np.intp)
        for last_pos in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[last_pos : last_pos + size]
            ) * _HASH_MULTIPLIER
            interior_masks = [in_word[pos : pos + size] for pos in range(1, last_pos)]
            valid = (
                np.logical_and.reduce(interior_masks)
                if interior_masks
                else in_word[:size] | in_word[last_pos : last_pos + size]
            )
            keys[last_pos] = row_starts + (hashes >> (32 - FEATURE_BITS)) * valid
        counts += np.bincount(keys.ravel(), minlength=len(counts))
    counts = counts.reshape(-1, NUM_FEATURES)
    # Discard n-grams that span multiple words, which were mapped to feature 0.
    counts[:, 0] = 0
    return counts, letter_counts


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(np.sqrt(counts) * idf)


@dataclass(frozen=True)
class LanguageModel:
    """Unit `centroids`, their language indices (`owners`), and rejection `radii` by language and length bucket."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radii: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `rejected` for each row.

        `lang_pred` is the language of the nearest centroid (ties go to the first language), and `score` is the cosine
        similarity to it. A text is `rejected` if its distance exceeds the radius for that language and length, as is
        typical of an unknown language. Null text or text without letters is labelled `und` with score 0 and rejected,
        as is every text if the model had no training data. Text is never truncated. Null or duplicate ids are
        passed through, and empty input gives empty output. No other columns are read.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
        return map_chunks(
            select_document_columns(documents),
            "text",
            partial(_predict_chunk, broadcast_model),
            schema,
            **_CHUNK_LIMITS,
        )

    def closeness(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's highest cosine similarity per language, and its length bucket (0 if it has no letters)."""
        counts, letter_counts = count_ngrams(texts)
        similarities = np.clip(
            _to_tfidf_vectors(counts, self.idf) @ self.centroids.T, 0, 1
        )
        first_centroids = np.searchsorted(self.owners, np.arange(len(self.languages)))
        return (
            np.maximum.reduceat(similarities, first_centroids, axis=1),
            np.frexp(letter_counts)[1],
        )


def _predict_chunk(shared: Broadcast, piece: pa.RecordBatch) -> Columns:
    model = shared.value
    if not model.languages:
        return piece["doc_id"], *(
            [value] * len(piece) for value in (UNDETERMINED, 0.0, True)
        )
    similarities, length_buckets = model.closeness(piece["text"])
    best = similarities.argmax(axis=1)
    scores = np.round(similarities.max(axis=1), 6) * (length_buckets > 0)
    predictions = [
        model.languages[index] if bucket else UNDETERMINED
        for index, bucket in zip(best, length_buckets)
    ]
    return (
        piece["doc_id"],
        predictions,
        scores,
        (length_buckets == 0) | (1 - scores > model.radii[best, length_buckets]),
    )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all rows. Each language's centroids are fitted by spherical k-means on at
    most `sample_per_language` distinct texts, sampled by hash. Rejection radii also use all rows: each is the
    `coverage` quantile of the distances for a language and length bucket, plus a margin.
    """
    rows = labelled.selectExpr("string(lang) as lang", "string(text) as text")
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Oversample so that enough texts fall below the cutoff, since the distinct count is only an estimate.
    cutoff = (1.25 * sample_per_language + 20) / approx_count_distinct("text")
    cutoffs, metrics = measured_checkpoint(
        rows.groupBy("lang").agg(cutoff.alias("cutoff"))
    )
    if not fits_broadcast(metrics["rows"] * centroids_per_language * NUM_FEATURES * 8):
        raise UsageError(
            f"the centroids of {metrics['rows']} languages are too large to send to every task"
        )
    if not metrics["rows"]:
        return LanguageModel([], *[np.empty(0)] * 4)

    idf = _compute_idf(rows)
    hashed_rows = rows.withColumn(
        "draw", pmod(xxhash64("text"), lit(2**53)) / 2**53
    ).join(broadcast(cutoffs), "lang")
    sample = (
        hashed_rows.filter("draw < cutoff").select("lang", "draw", "text").distinct()
    )
    vectors = map_chunks(
        sample,
        "text",
        partial(_vectorize_chunk, idf),
        "lang string, draw double, vector binary",
        **_CHUNK_LIMITS,
    )
    fit_centroids = partial(
        _fit_language_centroids, centroids_per_language, sample_per_language
    )
    clusters = map_groups(
        vectors, ["lang"], fit_centroids, "lang string, centroids binary"
    )
    languages, packed_centroids = zip(*sorted(clusters.collect()))
    centroids = [
        np.frombuffer(buffer, np.float32).reshape(-1, NUM_FEATURES)
        for buffer in packed_centroids
    ]
    centroid_labels = np.repeat(
        np.arange(len(languages)), [len(lang_centroids) for lang_centroids in centroids]
    )
    initial_radii = np.ones((len(languages), NUM_LENGTH_BUCKETS))
    model = LanguageModel(
        list(languages),
        idf,
        np.concatenate(centroids).astype(np.float64),
        centroid_labels,
        initial_radii,
    )
    return replace(model, radii=_fit_radii(model, rows, coverage))


def _compute_idf(rows: DataFrame) -> np.ndarray:
    partial_counts = map_partitions(
        rows.select("text"),
        _count_document_frequencies,
        "feature int, documents bigint",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
        .sort_by("feature")
    )
    doc_frequencies = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_frequencies[0]) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each feature's document frequency in a partition. The unused feature 0 holds the total document count."""
    doc_frequencies = np.zeros(NUM_FEATURES, np.int64)
    for chunk in pieces(batches, "text", **_CHUNK_LIMITS):
        doc_frequencies += np.count_nonzero(count_ngrams(chunk["text"])[0], axis=0)
        doc_frequencies[0] += len(chunk)
    if doc_frequencies[0]:
        yield np.arange(NUM_FEATURES), doc_frequencies


def _vectorize_chunk(idf: np.ndarray, piece: pa.RecordBatch) -> Columns:
    vectors = _to_tfidf_vectors(count_ngrams(piece["text"])[0], idf)
    return (
        piece["lang"],
        piece["draw"],
        to_binary_array(vectors.ravel(), np.arange(len(piece) + 1) * NUM_FEATURES),
    )


def _fit_language_centroids(
    centroids: int, sample_size: int, drawn: pa.Table
) -> Columns:
    sample = drawn.sort_by("draw").slice(0, sample_size)
    vectors = (
        flatten_bytes(column(sample, "vector"))[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    num_clusters = min(centroids, max(len(vectors) // MIN_TEXTS_PER_CENTROID, 1))
    return [sample["lang"][0].as_py()], [
        spherical_kmeans(vectors, num_clusters).tobytes()
    ]


def _fit_radii(model: LanguageModel, rows: DataFrame, coverage: float) -> np.ndarray:
    """Fit rejection radii by language and length bucket, interpolating empty buckets from their neighbours."""
    compute_distances = partial(
        _distances_to_own_language, rows.sparkSession.sparkContext.broadcast(model)
    )
    distances = map_chunks(
        rows,
        "text",
        compute_distances,
        "language int, band int, step int",
        **_CHUNK_LIMITS,
    )
    quantiles = distances.groupBy("language", "band").agg(
        percentile("step", coverage).alias("step")
    )
    radii = model.radii.copy()
    by_language = quantiles.groupBy("language").agg(
        expr("sort_array(collect_list((band, step)))")
    )
    for language, bucket_quantiles in by_language.collect():
        radii[language] = (
            np.interp(np.arange(NUM_LENGTH_BUCKETS), *zip(*bucket_quantiles))
            / NUM_DISTANCE_BINS
            + RADIUS_MARGIN
        )
    return radii


def _distances_to_own_language(shared: Broadcast, piece: pa.RecordBatch) -> Columns:
    similarities, length_buckets = shared.value.closeness(piece["text"])
    lang_indices = np.searchsorted(
        np.array(shared.value.languages, object),
        np.array(piece["lang"].to_pylist(), object),
    )
    return (
        lang_indices,
        length_buckets,
        np.ceil(
            (1 - similarities[np.arange(len(piece)), lang_indices]) * NUM_DISTANCE_BINS
        ).astype(np.int32),
    )
