import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowledger.llm import language, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Syllables for two synthetic languages. The second has Latin and Cyrillic variants.
NORTH = "sk ør en ik ja hv"
SOUTH = "la mi to ra bu ne"
SOUTH_CYRILLIC = "ла ми то ра бу не"


@pytest.fixture(scope="module")
def model(frame):
    languages = [(NORTH, "north"), (SOUTH, "south"), (SOUTH_CYRILLIC, "south")]
    rows = [
        (generate_text(20 + seed, seed, syllables), lang)
        for seed in range(60)
        for syllables, lang in languages
    ]
    rows += [
        (None, "ghost"),
        ("12 !", "ghost"),
        (generate_text(50, 1), None),
        *[rows[0]] * 300,
    ]
    return language.fit_language_model(
        with_clashing_columns(frame(rows, LABELLED_TEXT_SCHEMA))
    )


def test_held_out_accuracy(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(medium_tables, "documents")
    }
    rows = queries.language_predictions(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert np.mean([row.rejected for row in rows if row.held_out]) <= 0.05


def test_fits_multiple_centroids_per_language_and_rejects_unknown_languages(
    frame, model
):
    texts = [
        generate_text(40, 99, syllables)
        for syllables in (NORTH, SOUTH, SOUTH_CYRILLIC, "qz xw yp fg", "αβ γδ εζ")
    ]
    rows = (
        model.predict(frame(enumerate(texts), TEXT_SCHEMA)).orderBy("doc_id").collect()
    )
    assert model.languages == ["north", "south"] and len(model.centroids) > 2
    assert [row.lang_pred for row in rows[:3]] == ["north", "south", "south"]
    assert (
        min(row.score for row in rows[1:3]) > 0.5**0.5
    ), "one centroid cannot be this near to both scripts"
    assert [row.rejected for row in rows] == [False, False, False, True, True]


def reference_feature_counts(text):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        ngrams = (
            code_points[start : start + length]
            for length in range(1, 5)
            for start in range(len(code_points) - length + 1)
        )
        for ngram in filter(any, ngrams):
            hash_value = 1
            for code_point in ngram:
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
            counts[hash_value >> 32 - language.FEATURE_BITS] += 1
    counts.pop(0, None)
    return counts


def l2_normalise(vector):
    norm = math.hypot(*vector.values())
    return Counter({feature: value / norm for feature, value in vector.items()})


def test_fit_and_predict_match_brute_force_and_break_ties_by_language_order(frame):
    languages = {"north": NORTH, "south": SOUTH, "twin of north": NORTH}
    rows = [
        (generate_text(30, seed, syllables), lang)
        for lang, syllables in languages.items()
        for seed in range(8)
    ]
    doc_frequencies = Counter(
        feature for text, _ in rows for feature in reference_feature_counts(text)
    )

    def compute_tfidf(text):
        idf = {
            feature: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[feature]))
            for feature in reference_feature_counts(text)
        }
        return l2_normalise(
            {
                feature: count**0.5 * idf[feature]
                for feature, count in reference_feature_counts(text).items()
            }
        )

    def find_nearest_centroid(text):
        similarities = {
            lang: sum(v * centroid[f] for f, v in compute_tfidf(text).items())
            for lang, centroid in centroids.items()
        }
        return max(similarities, key=similarities.get), pytest.approx(
            max(similarities.values()), abs=1e-5
        )

    centroids = {
        lang: l2_normalise(
            sum(
                (compute_tfidf(text) for text, label in rows if label == lang),
                Counter(),
            )
        )
        for lang in languages
    }
    texts = [
        f"{generate_text(north_words, north_words, NORTH).title()}, 12 {generate_text(20 - north_words, north_words, SOUTH)}!"
        for north_words in range(21)
    ]
    fitted_model = language.fit_language_model(
        frame(rows, LABELLED_TEXT_SCHEMA), centroids_per_language=1
    )
    predictions = (
        fitted_model.predict(frame(enumerate(texts), TEXT_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(find_nearest_centroid, texts)
    )
    assert {row.lang_pred for row in predictions} == {"north", "south"}


def test_handles_edge_case_rows(frame, model):
    mostly_north_text = (
        generate_text(500, 1, SOUTH) + " " + generate_text(120_000, 2, NORTH)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́ 😀"),
        (4, mostly_north_text),
        (None, "SKØR"),
        (5, "mito"),
        (5, "mito"),
    ]
    result_df = model.predict(
        with_clashing_columns(frame(rows, TEXT_SCHEMA))
    ).selectExpr("doc_id", "lang_pred", "score > 0")
    classified_rows = [
        (4, "north", True),
        (None, "north", True),
        (5, "south", True),
        (5, "south", True),
    ]
    assert_same_rows(
        result_df,
        [(1, "und", False), (2, "und", False), (3, "und", False), *classified_rows],
    )


def test_handles_empty_input(frame, model):
    assert model.predict(frame([], TEXT_SCHEMA)).count() == 0
    empty_model = language.fit_language_model(frame([], LABELLED_TEXT_SCHEMA))
    assert_same_rows(
        empty_model.predict(frame([(1, "text")], TEXT_SCHEMA)), [(1, "und", 0.0, True)]
    )


def test_ngram_counts_are_independent_of_window_size_and_batching(monkeypatch):
    texts = ["Ab, ab", generate_text(30, 1), "", "c"]
    batch_counts, letter_counts = language.count_ngrams(pa.array(texts))
    monkeypatch.setattr(language, "_WINDOW", 5)
    assert (
        batch_counts
        == np.concatenate(
            [language.count_ngrams(pa.array([text]))[0] for text in texts]
        )
    ).all()
    assert letter_counts[0] == 4 and batch_counts[0].sum() == 2 * (2 + 3 + 2 + 1)
