"""The junk and the rude words here are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowledger.llm import quality, queries
from flowledger.llm.ordinal import THRESHOLD_PENALTY, fit_cumulative_link
from flowledger.llm.words import (
    is_non_whitespace,
    hash_tokens,
    to_space_delimited_bytes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

RATING_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(grade, seed, num_words=80):
    text = generate_text(num_words, seed)
    return [
        text.upper().replace(" ", "!! "),
        text + " grobnak" * (num_words // 20),
        text,
    ][grade]


@pytest.fixture(scope="module")
def model(frame):
    rows = [(doc_id, make_graded_text(doc_id % 3, doc_id)) for doc_id in range(150)]
    ratings = [(doc_id, doc_id % 3) for doc_id in range(150)]
    ratings += [(0, 2), (1, None), (2, 7), (None, 0), (999, 0), (500, 2)]
    documents = frame([*rows, rows[0], (500, None)], TEXT_SCHEMA)
    return quality.fit_quality_model(
        with_clashing_columns(documents), frame(ratings, RATING_SCHEMA)
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.2, 2.5])
    inputs = rng.normal(size=(30_000, 3))
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    row_indices, feature_indices = np.divmod(np.arange(inputs.size), 3)
    fitted_params = fit_cumulative_link(
        row_indices, feature_indices, inputs.ravel(), grades, (3, 4), penalty=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.06
    )


def test_held_out_accuracy(spark, large_tables):
    labels = {
        row["doc_id"]: row["quality"] * (2 - row["toxic"])
        for row in read_sample_rows(large_tables, "labels")
    }
    rows = queries.quality_grades(spark, large_tables).collect()
    assert len(rows) == len(read_sample_rows(large_tables, "documents"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    retention_rates = [
        np.mean([row.kept for row in held_out_rows if labels[row.doc_id] == grade])
        for grade in range(3)
    ]
    assert (
        retention_rates[0] <= 0.03
        and retention_rates[1] <= 0.2
        and retention_rates[2] >= 0.99
    )


def test_model_learns_large_vocabulary_of_rare_toxic_words(frame):
    rng = random.Random(0)
    toxic_words = ["".join(rng.choices("bcdfgkmpvz", k=7)) for _ in range(2000)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(60, doc_id),
                    *rng.choices(toxic_words, k=6 * (doc_id % 2)),
                ]
            ),
        )
        for doc_id in range(3000)
    ]
    trained_model = quality.fit_quality_model(
        frame(rows, TEXT_SCHEMA),
        frame([(doc_id, 2 - doc_id % 2) for doc_id in range(2400)], RATING_SCHEMA),
    )
    training_features = np.unique(
        quality.extract_hashed_features(pa.array([text for _, text in rows[:2400]]))[1]
    )
    assert np.mean(trained_model.weights[training_features] != 0) > 0.99
    retained_labels = [
        row.doc_id % 2
        for row in trained_model.predict(frame(rows[2400:], TEXT_SCHEMA))
        .filter("kept")
        .collect()
    ]
    assert retained_labels.count(0) >= 285 and retained_labels.count(1) <= 15


def test_predictions_match_formula_and_probability_threshold_is_inclusive(frame):
    _, feature_indices, values = quality.extract_hashed_features(pa.array(["word"]))
    weights = np.zeros(quality.NUM_FEATURES, np.float32)
    weights[feature_indices[0]] = 2
    assert values[0] == 1
    actual_df = quality.QualityModel(weights, np.array([1.0, 2.0])).predict(
        frame([(1, "word")], TEXT_SCHEMA)
    )
    assert_same_rows(actual_df, [(1, 1 / (1 + math.exp(-1)) + 0.5, 0.5, True)])


def reference_score(text, weights):
    def hash_feature(kind, token):
        data, offsets = to_space_delimited_bytes(pa.array([token]))
        return (
            int(hash_tokens(data, offsets, is_non_whitespace(data))[0][0])
            >> kind * quality.FEATURE_BITS
        ) % quality.NUM_FEATURES

    words = re.findall("[a-z0-9]+", text.lower())
    shapes = re.sub(
        "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", text))
    ).split()
    tokens_by_kind = words, [word[: quality.STEM_BYTES] for word in words], shapes
    counts = Counter(
        hash_feature(kind, token)
        for kind, tokens in enumerate(tokens_by_kind)
        for token in tokens
    )
    counts[quality.REPEATED_WORD_FEATURE] += sum(map(str.__eq__, words, words[1:]))
    return sum(
        float(weights[index]) * math.sqrt(min(count / len(shapes), 1))
        for index, count in counts.items()
    )


def test_predictions_match_brute_force(frame):
    model = quality.QualityModel(
        np.random.default_rng(1).normal(size=quality.NUM_FEATURES),
        np.array([-1.0, 0.0, 0.5]),
    )
    texts = [
        *(make_graded_text(seed % 3, seed, 20) for seed in range(12)),
        "Go go, GO-go 2x4 (Really)!",
    ]
    tail_probs = [
        [
            1 / (1 + math.exp(threshold - reference_score(text, model.weights)))
            for threshold in model.thresholds
        ]
        for text in texts
    ]
    expected = [
        (doc_id, sum(probs), probs[1], probs[1] >= 0.5)
        for doc_id, probs in enumerate(tail_probs)
    ]
    assert_same_rows(
        model.predict(frame(enumerate(texts), TEXT_SCHEMA), least_grade=2), expected
    )


def test_fit_converges_to_local_minimum():
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 3, (60, 2)).astype(float)
    grades = np.searchsorted([-0.5, 1.0], inputs @ [1.0, -1.0] + rng.logistic(size=60))

    def compute_loss(w1, w2, low, high):
        total = 0.05 * (w1**2 + w2**2) + THRESHOLD_PENALTY / 2 * (
            low**2 + math.log(high - low) ** 2
        )
        for (x1, x2), grade in zip(inputs, grades):
            tail_probs = [
                1,
                *(
                    1 / (1 + math.exp(threshold - w1 * x1 - w2 * x2))
                    for threshold in (low, high)
                ),
                0,
            ]
            total -= math.log(tail_probs[grade] - tail_probs[grade + 1])
        return total

    fitted_params = np.concatenate(
        fit_cumulative_link(
            *np.divmod(np.arange(120), 2), inputs.ravel(), grades, (2, 3), 0.1
        )
    )
    assert all(
        compute_loss(*fitted_params) < compute_loss(*fitted_params + step)
        for step in rng.choice([-0.02, 0.02], (50, 4))
    )


def test_expected_grades_and_tail_probabilities(frame, model):
    documents = frame(
        [(grade, make_graded_text(grade, 1000 + grade)) for grade in range(3)],
        TEXT_SCHEMA,
    )
    strict, lenient = (
        model.predict(documents, min_grade).orderBy("doc_id").collect()
        for min_grade in (2, 1)
    )
    assert [round(row.expected_grade) for row in strict] == [0, 1, 2]
    assert [row.kept for row in strict] == [False, False, True] and [
        row.kept for row in lenient
    ] == [False, True, True]
    for strict_row, lenient_row in zip(strict, lenient):
        assert strict_row.expected_grade == pytest.approx(
            strict_row.tail_probability + lenient_row.tail_probability
        )


def test_predict_handles_edge_case_rows(frame, model):
    text_with_noisy_suffix = (
        f"{make_graded_text(2, 1, 2000)} {make_graded_text(0, 2, 150_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text_with_noisy_suffix),
        (5, make_graded_text(2, 3, 150_000)),
        *[(None, make_graded_text(2, 4))] * 2,
    ]
    actual_df = model.predict(with_clashing_columns(frame(rows, TEXT_SCHEMA))).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        actual_df,
        [
            (1, False),
            (2, False),
            (3, False),
            (4, False),
            (5, True),
            (None, True),
            (None, True),
        ],
    )


def test_handles_empty_input_and_single_grade(frame, model):
    documents = frame([(1, "some words"), (2, "")], TEXT_SCHEMA)
    assert model.predict(frame([], TEXT_SCHEMA)).count() == 0
    untrained_model = quality.fit_quality_model(documents, frame([], RATING_SCHEMA))
    assert_same_rows(
        untrained_model.predict(documents),
        [(1, None, None, True), (2, 0.0, 0.0, False)],
    )
    single_grade_model = quality.fit_quality_model(
        documents, frame([(1, 2)], RATING_SCHEMA)
    )
    assert_same_rows(
        single_grade_model.predict(documents).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )


def test_converts_labels_to_grades(frame):
    labels = [(1, 0, 0), (2, 0, None), (3, 1, 1), (4, 1, 0), (5, 1, None), (6, None, 0)]
    grades_df = quality.labels_to_grades(
        frame(labels, "doc_id bigint, quality int, toxic int")
    )
    assert_same_rows(grades_df, [(1, 0), (2, 0), (3, 1), (4, 2), (5, None), (6, None)])
