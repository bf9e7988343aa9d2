import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from flowledger.errors import UsageError
from flowledger.llm.negatives import mine_negatives
from flowledger.llm.shared_lists import SearchQueries, QuantizedVectors, TopKSearch
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_sample_rows, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_negatives(rows, anchor_interval, max_positives=5, max_negatives=10):
    valid_vectors = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_vectors[vec_id] = min(
                valid_vectors.get(vec_id, (label, vector)), (label, vector)
            )
    valid_vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, (label, vector) in valid_vectors.items()
    }
    for anchor_id, (anchor_label, anchor_vector) in valid_vectors.items():
        candidates = (
            (vec_id, *row)
            for vec_id, row in valid_vectors.items()
            if vec_id != anchor_id and anchor_id % anchor_interval == 0
        )
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in candidates
            if len(vector) == len(anchor_vector)
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:max_positives]:
            hard_negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and -30 * positive_score <= -100 * row[0] <= -90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                hard_negatives[:max_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, -positive_score, -negative_score


def make_clustered_vectors(
    count: int, dimensions: int, seed: int, noise: float = 0.1
) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(12, dimensions))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(12, size=count)] + noise * rng.normal(
        size=(count, dimensions)
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 50, 2**28]), st.integers(1, 5))
def test_top_k_search_matches_brute_force(seed, max_value, dimensions):
    rng = np.random.default_rng(seed)
    anchors, candidates = (
        QuantizedVectors(
            rng.integers(-max_value, max_value + 1, (count, dimensions)),
            rng.integers(3, size=count),
        )
        for count in (150, 400)
    )
    score_bounds = np.sort(
        rng.integers(-2 * max_value**2, 4 * max_value**2, (2, 200)), axis=0
    )
    search_queries = SearchQueries(rng.integers(150, size=200), *score_bounds)
    search = TopKSearch(anchors, candidates, search_queries, 4)
    scores = anchors.values @ candidates.values.T
    for anchor, min_score, max_score, neighbors in zip(
        search_queries.anchors, *score_bounds, search.found
    ):
        anchor_scores = scores[anchor]
        eligible = np.flatnonzero(
            (anchor_scores >= min_score)
            & (anchor_scores <= max_score)
            & (candidates.tags != anchors.tags[anchor])
        )
        assert (
            neighbors[neighbors >= 0].tolist()
            == sorted(eligible, key=lambda row: -anchor_scores[row])[:4]
        )


def test_top_k_search_stops_early_on_tight_clusters():
    anchors, candidates = (
        np.floor(256 * make_clustered_vectors(count, 32, count)).astype(np.int64)
        for count in (2000, 20_000)
    )
    unbounded_queries = SearchQueries(
        np.arange(2000), np.full(2000, -(2**62)), np.full(2000, 2**62)
    )
    search = TopKSearch(
        QuantizedVectors(anchors, np.zeros(2000)),
        QuantizedVectors(candidates, np.ones(20_000)),
        unbounded_queries,
        5,
    )
    assert search.products < 0.3 * 2000 * 20_000
    assert (search.scores[:50] == -np.sort(-anchors[:50] @ candidates.T)[:, :5]).all()


def test_sample_negatives_match_brute_force(frame, large_tables):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows(large_tables, "embeddings")
    ]
    assert_same_rows(
        mine_negatives(frame(rows, VECTOR_SCHEMA), expr("vec_id % 100 = 0")),
        brute_force_negatives(rows, 100),
    )


def test_small_blocks_with_skewed_vectors_and_labels_match_brute_force(
    frame, either_size
):
    vectors = make_clustered_vectors(600, 6, 1, noise=0.7)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector.tolist(), vec_id % 4 * (vec_id % 5))
        for vec_id, vector in enumerate(vectors)
    ]
    actual_df = mine_negatives(
        frame(rows, VECTOR_SCHEMA).repartition(3),
        expr("vec_id % 4 = 0"),
        2,
        3,
        block_values=6400,
    )
    assert_same_rows(actual_df, brute_force_negatives(rows, 4, 2, 3))


def test_handles_edge_case_rows_and_score_boundaries(frame):
    def make_vector(score: int) -> list[float]:
        return [score / 256, 0.0]

    rows = [
        (0, make_vector(1), 1),
        (1, make_vector(100), 1),
        (2, make_vector(-5), 1),
        (3, make_vector(0), 1),
    ]
    rows += [
        (11 + i, make_vector(score), 2)
        for i, score in enumerate([29, 30, 90, 90, 91, 0, -2])
    ]
    rows += [
        (21, None, 2),
        (22, make_vector(50), None),
        (None, make_vector(50), 2),
        (30, [0.0, 0.0], 2),
        (40, [1.0], 2),
    ]
    rows += [
        (31 + i, [0.2, invalid_value], 2)
        for i, invalid_value in enumerate([None, math.nan, math.inf])
    ]
    rows += [
        (12, make_vector(30), 2),
        (13, make_vector(80), 3),
        (50, [], 1),
        (51, [], 1),
        (52, [], 2),
        (60, make_vector(9), 7),
    ]
    actual_df = mine_negatives(
        with_clashing_columns(frame(rows, VECTOR_SCHEMA)), expr("vec_id % 10 = 0")
    )
    assert_same_rows(actual_df, brute_force_negatives(rows, 10))
    within_bounds = [
        (0, 1, 1, 13, 100, 90),
        (0, 1, 2, 14, 100, 90),
        (0, 1, 3, 12, 100, 30),
    ]
    assert_same_rows(
        actual_df.filter("anchor_id = 0"),
        [*within_bounds, (0, 3, 1, 16, 0, 0), (0, 3, 2, 30, 0, 0)],
    )


def test_handles_empty_input_and_rejects_int64_score_overflow(frame):
    assert mine_negatives(frame([], VECTOR_SCHEMA), lit(True)).isEmpty()
    with pytest.raises(UsageError, match="vector 7"):
        mine_negatives(
            frame([(7, [1e300], 1), (8, [1.0], 1)], VECTOR_SCHEMA), lit(True)
        )
