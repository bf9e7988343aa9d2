"""Text quality classifier: ordinal regression of quality grades on hashed text features."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    unique_counts,
)
from flowledger.llm.frames import (
    CheckpointFn,
    select_document_columns,
    checkpoint_scope,
)
from flowledger.llm.ordinal import fit_cumulative_link, logistic
from flowledger.llm.tasks import Columns, map_chunks
from flowledger.llm.words import (
    is_non_whitespace,
    hash_tokens,
    to_space_delimited_bytes,
)

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
# Feature 0 represents a word that is identical to the previous word.
REPEATED_WORD_FEATURE = 0
STEM_BYTES = 4
SAMPLE_SIZE = 20_000
TOP_FEATURES_PER_GRADE = 256
L2_PENALTY = 0.003
NUM_FOLDS = 4
# Features are pooled by their association with a grade (a z-score truncated to an integer and clipped at this level)
# and by document frequency (1, 2-3, 4-7 or 8+). Pool 0 holds features that appear in no document.
MAX_ASSOCIATION_LEVEL = 6
NUM_FREQUENCY_BUCKETS = 4
NUM_POOLS = 1 + NUM_FREQUENCY_BUCKETS * (2 * MAX_ASSOCIATION_LEVEL + 1)

# Limit the rows per chunk so that a row index and a feature index can be packed into 32 bits.
_CHUNK_LIMITS = {"size": 2**19, "rows": 2 ** (32 - FEATURE_BITS) - 1}
# One entry of the sparse design matrix: example index, index into the selected features, and value.
# The indices are big-endian so that sorting the raw bytes orders the entries by example.
_INPUT_DTYPE = np.dtype([("row", ">i4"), ("place", ">i4"), ("value", "<f4")])
_NON_ASCII = bytes(range(128, 256))
# Maps a word to its shape: uppercase letters become A, other letters become a, and digits become 0.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + _NON_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_NON_ASCII)),
)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert the `quality` and `toxic` flags to a `grade`: 0 for low quality, 1 for good but toxic, 2 for clean.

    The grade is null if a flag needed to determine it is missing.
    """
    return labels.selectExpr(
        "doc_id",
        "case quality when 0 then 0 when 1 then 2 - int(toxic != 0) end as grade",
    )


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature vectors as row indices, feature indices and values, sorted by row.

    The features are lowercased words with punctuation removed, their stems, word shapes such as `Aa,` or `A!!`,
    and consecutive repeated words. Each value is the square root of the fraction of words that have the feature.
    """
    data, offsets = to_space_delimited_bytes(texts)
    shapes = np.frombuffer(data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8)
    is_alnum = (shapes == ord("a")) | (shapes == ord("A")) | (shapes == ord("0"))
    lowercased = data | (shapes == ord("A")) * np.uint8(0x20)
    words, word_offsets = hash_tokens(lowercased, offsets, is_alnum)
    stems, _ = hash_tokens(lowercased, offsets, is_alnum, STEM_BYTES)
    shape_indices = np.flatnonzero(run_start_mask(shapes) | ~is_alnum)
    shapes, shape_offsets = hash_tokens(
        shapes[shape_indices],
        np.searchsorted(shape_indices, offsets),
        is_non_whitespace(shapes[shape_indices]),
    )

    word_rows = offsets_to_row_indices(word_offsets).astype(np.uint32)
    shape_rows = offsets_to_row_indices(shape_offsets).astype(np.uint32)
    keys = [
        rows << FEATURE_BITS
        | (hashes >> feature_type * FEATURE_BITS).astype(np.uint32) & (NUM_FEATURES - 1)
        for feature_type, (rows, hashes) in enumerate(
            [(word_rows, words), (word_rows, stems), (shape_rows, shapes)]
        )
    ]
    keys.append(
        word_rows[~run_start_mask(words) & ~run_start_mask(word_rows)] << FEATURE_BITS
        | REPEATED_WORD_FEATURE
    )
    keys, counts = unique_counts(np.concatenate(keys))
    rows = (keys >> FEATURE_BITS).astype(np.int64)
    return (
        rows,
        (keys & (NUM_FEATURES - 1)).astype(np.int32),
        np.sqrt(np.minimum(counts / np.diff(shape_offsets)[rows], 1)),
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with one weight per hashed feature, shared by all grades, and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def predict(
        self,
        documents: DataFrame,
        least_grade: int | None = None,
        confidence: float = 0.5,
    ) -> DataFrame:
        """Return `doc_id`, `expected_grade`, `tail_probability` and `kept` for each row.

        `tail_probability` is the probability of a grade of at least `least_grade`, which defaults to the highest
        grade. A document is `kept` if that probability is at least `confidence`.

        Null text and text without words get grade 0 with probability 1. A model fitted without ratings predicts
        null for all other texts and keeps them. Texts are never truncated. Null and duplicate IDs are passed
        through, and empty input produces empty output. Only `doc_id` and `text` are read.
        """
        least_grade = len(self.thresholds) if least_grade is None else least_grade
        if not 1 <= least_grade <= len(self.thresholds):
            raise UsageError(
                f"the least grade lies between 1 and {len(self.thresholds)}"
            )
        score_fn = partial(
            _score_chunk,
            documents.sparkSession.sparkContext.broadcast(self),
            least_grade,
            confidence,
        )
        schema = "doc_id bigint, expected_grade double, tail_probability double, kept boolean"
        return map_chunks(
            select_document_columns(documents),
            "text",
            score_fn,
            schema,
            **_CHUNK_LIMITS,
        )


def _score_chunk(
    shared: Broadcast, least_grade: int, confidence: float, piece: pa.RecordBatch
) -> Columns:
    rows, features, values = extract_hashed_features(piece["text"])
    scores = np.bincount(rows, shared.value.weights[features] * values, len(piece))
    with np.errstate(invalid="ignore"):
        tail_probs = logistic(scores[:, None] - shared.value.thresholds)
    tail_probs[np.bincount(rows, minlength=len(piece)) == 0] = 0
    tail_prob = tail_probs[:, least_grade - 1]
    is_unknown = np.isnan(tail_probs[:, 0])
    expected_grade = pa.array(tail_probs.sum(axis=1), mask=is_unknown)
    return (
        piece["doc_id"],
        expected_grade,
        pa.array(tail_prob, mask=is_unknown),
        (tail_prob >= confidence) | is_unknown,
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    num_grades: int = 3,
    sample_size: int = SAMPLE_SIZE,
    top_features_per_grade: int = TOP_FEATURES_PER_GRADE,
    penalty: float = L2_PENALTY,
) -> QualityModel:
    """Fit a quality model to the documents' `ratings` (doc_id, grade), with grades from 0 to `num_grades` - 1.

    At most `sample_size` rated documents are used, sampled by a hash of their ID. Every feature in the sample gets
    a weight. Most features are too rare to estimate individually, so those with a similar association with a grade
    are pooled and share one weight. Each document is fitted using out-of-fold pool assignments, which prevents
    target leakage, so a pool's weight reflects its predictive value on unseen documents. The
    `top_features_per_grade` features that best separate each grade from the higher ones also get individual weights.

    Ratings that are null, out of range or have no matching document are ignored. If a document has several, the
    lowest is used. With no usable ratings, as with empty input, the model has zero weights and NaN thresholds.
    """
    if num_grades < 2:
        raise UsageError("ratings need at least two grades")
    spark = documents.sparkSession
    texts = select_document_columns(documents)
    doc_grades = ratings.selectExpr("bigint(doc_id) as doc_id", "int(grade) as grade")
    doc_grades = (
        doc_grades.filter(col("grade").between(0, num_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sampled_grades = (
        doc_grades.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    sample = texts.join(broadcast(sampled_grades), "doc_id").selectExpr(
        "xxhash64(doc_id, text) as example", "grade", "text"
    )
    schema = "example bigint, grade int, feature array<int>, value array<float>"
    with checkpoint_scope(spark) as checkpoint:
        examples = checkpoint(
            map_chunks(
                sample.dropDuplicates(["example"]),
                "text",
                _featurize_examples,
                schema,
                **_CHUNK_LIMITS,
            )
        )
        labels = (
            examples.filter("size(feature) > 0")
            .select("example", "grade")
            .toArrow()
            .sort_by("example")
        )
        if not len(labels):
            return QualityModel(
                np.zeros(NUM_FEATURES, np.float32), np.full(num_grades - 1, np.nan)
            )
        pools = _assign_feature_pools(_explode_features(examples), labels, num_grades)
        pool_sum_fn = partial(
            _sum_by_pool, spark.sparkContext.broadcast(pools[:NUM_FOLDS])
        )
        examples = examples.union(
            checkpoint(map_chunks(examples, "feature", pool_sum_fn, schema))
        )
        scales = _select_and_scale_features(
            _explode_features(examples),
            np.bincount(labels["grade"]).tolist(),
            top_features_per_grade,
            checkpoint,
        )
        features = np.array(list(scales), np.int64)
        factors = np.array(list(scales.values()))
        serialize_fn = partial(
            _serialize_inputs, labels["example"].to_numpy(), features, factors
        )
        inputs = _collect_inputs(
            checkpoint(map_chunks(examples, "feature", serialize_fn, "inputs binary"))
        )
    coefficients, thresholds = fit_cumulative_link(
        inputs["row"],
        inputs["place"],
        inputs["value"],
        labels["grade"].to_numpy(),
        (len(features), num_grades),
        penalty,
    )
    weights = np.zeros(NUM_FEATURES + (num_grades - 1) * NUM_POOLS, np.float32)
    weights[features] = coefficients * factors
    pooled_weights = np.take_along_axis(
        weights[NUM_FEATURES:].reshape(-1, NUM_POOLS), pools[NUM_FOLDS], axis=1
    )
    return QualityModel(weights[:NUM_FEATURES] + pooled_weights.sum(axis=0), thresholds)


def _explode_features(examples: DataFrame) -> DataFrame:
    return examples.selectExpr("example", "grade", "inline(arrays_zip(feature, value))")


def _assign_feature_pools(
    entries: DataFrame, labels: pa.Table, num_grades: int
) -> np.ndarray:
    """Return pool IDs indexed by held-out fold (`NUM_FOLDS` for none), grade (except the highest) and feature."""
    folds = labels["example"].to_numpy() % NUM_FOLDS
    grades = labels["grade"].to_numpy()

    def build_pool_sql(held_out_fold: int, grade: int) -> str:
        train_grades = grades[(folds != held_out_fold) & (grades >= grade)]
        base_rate = (np.sum(train_grades == grade) + 0.5) / (len(train_grades) + 1)
        doc_count, positive_count = (
            f"count_if(fold != {held_out_fold} and grade {op} {grade})"
            for op in (">=", "=")
        )
        association = f"int(({positive_count} - {doc_count} * {base_rate}D) / sqrt({doc_count} * {base_rate * (1 - base_rate)}D))"
        association = f"least(greatest({association} + {MAX_ASSOCIATION_LEVEL}, 0), {2 * MAX_ASSOCIATION_LEVEL})"
        return f"tinyint(if({doc_count} = 0, 0, {NUM_FREQUENCY_BUCKETS} * {association} + least(length(bin({doc_count})), {NUM_FREQUENCY_BUCKETS})))"

    pools = np.zeros((NUM_FOLDS + 1, num_grades - 1, NUM_FEATURES), np.int8)
    by_feature = entries.withColumn("fold", pmod("example", lit(NUM_FOLDS))).groupBy(
        "feature"
    )
    assignments = by_feature.agg(
        *(
            expr(build_pool_sql(*fold_and_grade))
            for fold_and_grade in np.ndindex(pools.shape[:2])
        )
    ).toArrow()
    for fold_and_grade, pool_ids in zip(
        np.ndindex(pools.shape[:2]), assignments.columns[1:]
    ):
        pools[fold_and_grade][assignments["feature"].to_numpy()] = pool_ids.to_numpy()
    return pools


def _sum_by_pool(shared: Broadcast, examples: pa.RecordBatch) -> Columns:
    """Sum each example's feature values by pool. The resulting feature indices start at `NUM_FEATURES`."""
    (features, offsets), (values, _) = flatten_lists(
        examples["feature"]
    ), flatten_lists(examples["value"])
    rows = offsets_to_row_indices(offsets)
    out_of_fold_pools = shared.value[
        (examples["example"].to_numpy() % NUM_FOLDS)[rows], :, features
    ]
    sums_by_grade = (
        np.bincount(
            rows * NUM_POOLS + pools, values * (pools > 0), len(examples) * NUM_POOLS
        )
        for pools in out_of_fold_pools.T
    )
    sums = np.hstack(
        [grade_sums.reshape(-1, NUM_POOLS) for grade_sums in sums_by_grade]
    ).astype(np.float32)
    nonzero_indices = np.nonzero(sums)
    offsets = lengths_to_offsets(np.count_nonzero(sums, axis=1))
    vectors = to_list_array(
        (NUM_FEATURES + nonzero_indices[1]).astype(np.int32), offsets
    ), to_list_array(sums[nonzero_indices], offsets)
    return examples["example"], examples["grade"], *vectors


def _serialize_inputs(
    sample: np.ndarray,
    chosen: np.ndarray,
    factors: np.ndarray,
    examples: pa.RecordBatch,
) -> Columns:
    """Serialize the scaled values of the `chosen` features into a single byte string of `_INPUT_DTYPE` records."""
    (features, offsets), (values, _) = flatten_lists(
        examples["feature"]
    ), flatten_lists(examples["value"])
    is_selected = np.isin(features, chosen)
    inputs = np.empty(np.count_nonzero(is_selected), _INPUT_DTYPE)
    inputs["row"] = np.searchsorted(sample, examples["example"].to_numpy())[
        offsets_to_row_indices(offsets)[is_selected]
    ]
    inputs["place"] = np.searchsorted(chosen, features[is_selected])
    inputs["value"] = values[is_selected] * factors[inputs["place"]]
    return [[inputs.tobytes()]]


def _collect_inputs(serialized_df: DataFrame) -> np.ndarray:
    """Collect all `_INPUT_DTYPE` records to the driver in sorted order.

    Records are fetched one partition at a time and sorted in place, so only one copy is held in memory.
    """
    buffer = bytearray()
    for row in serialized_df.toLocalIterator():
        buffer += row.inputs
    np.frombuffer(buffer, f"S{_INPUT_DTYPE.itemsize}").sort()
    return np.frombuffer(buffer, _INPUT_DTYPE)


def _featurize_examples(piece: pa.RecordBatch) -> Columns:
    rows, features, values = extract_hashed_features(piece["text"])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(piece)))
    vectors = to_list_array(features, offsets), to_list_array(
        values.astype(np.float32), offsets
    )
    return piece["example"], piece["grade"], *vectors


def _select_and_scale_features(
    entries: DataFrame, grade_counts: list[int], top_k: int, checkpoint: CheckpointFn
) -> dict[int, float]:
    """Select all pools and the `top_k` features of each grade, and return their scale factors, sorted by feature.

    `evidence` is the fraction of a feature's variance explained by separating a grade from the higher grades. The
    scale factor standardizes the feature and grows superlinearly with `evidence`, so spurious correlations are
    regularized most strongly.
    """
    feature_stats = entries.groupBy("feature").agg(
        F.count("*").alias("texts"),
        *(
            expr(
                f"sum(if(grade >= {grade}, pow(value, {power}), 0)) as power{power}_from{grade}"
            )
            for grade in range(len(grade_counts))
            for power in (1, 2)
        ),
    )

    def build_contrast_sql(grade: int) -> str:
        total_sum = f"power1_from{grade}"
        higher_sum = f"power1_from{grade + 1}"
        doc_count = sum(grade_counts[grade:])
        group_squares = f"pow({total_sum} - {higher_sum}, 2) / {grade_counts[grade]} + pow({higher_sum}, 2) / {doc_count - grade_counts[grade]}"
        return f"""struct({grade} as grade,
                          ({group_squares}) / {doc_count} - pow({total_sum} / {doc_count}, 2) as explained,
                          power2_from{grade} / {doc_count} - pow({total_sum} / {doc_count}, 2) as variance)"""

    if not (
        contrasts := [
            build_contrast_sql(grade)
            for grade, count in enumerate(grade_counts[:-1])
            if count
        ]
    ):
        return {}
    scored = feature_stats.filter("texts > 1").selectExpr(
        "feature", f"inline(array({', '.join(contrasts)}))"
    )
    scored = scored.filter("variance > 1e-12").selectExpr(
        "*", "abs(round(explained / variance, 9)) as evidence"
    )
    scale_sql = "round(pow(evidence, 1.5) / sqrt(variance), 6) as scale"
    scored = checkpoint(scored.selectExpr("feature", "grade", "evidence", scale_sql))
    individual_features = scored.filter(f"feature < {NUM_FEATURES}")
    top_features = (
        individual_features.filter(f"grade = {grade}")
        .orderBy(desc("evidence"), "feature")
        .limit(top_k)
        for grade in range(len(grade_counts) - 1)
    )
    selected_rows = (
        row
        for df in (scored.filter(f"feature >= {NUM_FEATURES}"), *top_features)
        for row in df.collect()
    )
    # A feature selected for several grades keeps its largest scale, which sorts last.
    return dict(sorted((row.feature, row.scale) for row in selected_rows))
