import numpy as np
import pytest

from flowledger.llm import embeddings, queries, statements
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    query_duckdb,
    compute_connected_components,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_sample_vectors_match_sql(spark, medium_tables):
    expected = query_duckdb(medium_tables, statements.EMBEDDING_GROUPS_SQL)
    assert_same_rows(queries.embedding_groups(spark, medium_tables), expected)


def test_near_threshold_pairs_and_dense_clusters_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(0)
    center_ids = np.concatenate(
        [np.arange(1500) // 3, np.full(300, 500), np.full(200, 501)]
    )
    noise_scales = rng.uniform(0.1, 0.16, len(center_ids)) * (center_ids != 501)
    noise = rng.normal(size=(len(center_ids), 64)) * noise_scales[:, None]
    vectors = (rng.normal(size=(502, 64))[center_ids] + noise).astype(np.float32)
    labels = rng.integers(0, 2, len(center_ids))
    unit_vectors = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    ).tolist()
    groups = compute_connected_components(list(range(len(center_ids))), edges)

    result_df = embeddings.group_similar_vectors(
        frame(zip(groups, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, (min_id, degree) in groups.items()
        ],
    )


def brute_force_clusters(vectors, threshold, first_id=0):
    unit_vectors = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    edges = (
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)) + first_id
    )
    groups = compute_connected_components(
        list(range(first_id, first_id + len(vectors))), edges.tolist()
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in groups.items()
    ]


def test_dense_cluster_with_many_centroids_preserves_all_edges(frame):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1800, 64)).astype(np.float32)
    vectors[:600] = rng.normal(size=64) + 0.055 * vectors[:600]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        embeddings.group_similar_vectors(frame(rows, VECTOR_SCHEMA), cells=200),
        brute_force_clusters(vectors, 0.98),
    )


@pytest.mark.parametrize("block_vectors", [25, 1024])
def test_counts_cross_cell_edges_once_with_mixed_dimensions(
    frame, monkeypatch, block_vectors
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block_vectors)
    rng, rows, expected = np.random.default_rng(2), [], []
    for shape in [(900, 8), (200, 5), (300, 12)]:
        vectors = rng.normal(size=shape).astype(np.float32)
        expected += brute_force_clusters(vectors, 0.8, len(rows))
        rows += [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(vectors.tolist(), len(rows))
        ]
    assert_same_rows(
        embeddings.group_similar_vectors(frame(rows, VECTOR_SCHEMA), threshold=0.8),
        expected,
    )


def test_batching_bounds_shuffle_size_and_preserves_all_edges(frame, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAST_WAVE_VALUES", 1)
    rng = np.random.default_rng(3)
    shuffle_sizes = []
    original_map_groups = embeddings.map_groups
    vectors = (
        rng.normal(size=(300, 400)).repeat(2, axis=0) + rng.normal(0, 0.142, (600, 400))
    ).astype(np.float32)
    monkeypatch.setattr(
        embeddings,
        "map_groups",
        lambda df, *args: shuffle_sizes.append(df.count())
        or original_map_groups(df, *args),
    )

    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        embeddings.group_similar_vectors(frame(rows, VECTOR_SCHEMA), cells=6),
        brute_force_clusters(vectors, 0.98),
    )
    assert len(shuffle_sizes) > 1 and max(shuffle_sizes) < 2 * len(rows)


def test_cell_count_scales_with_rows_per_label(frame, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 200)
    vectors = np.random.default_rng(4).normal(size=(2205, 16)).tolist()
    labels = ["a"] * 2000 + ["b"] * 200 + ["c"] * 5
    df = frame(
        zip(range(2205), vectors, labels),
        "vec_id bigint, embedding array<double>, scope string",
    )
    centroids = embeddings._fit_centroids(
        df.selectExpr("*", "0 as fingerprint"), None, embeddings.MAX_SAMPLE_VALUES, 0.98
    )
    assert sorted(map(len, centroids.values())) == [embeddings.MIN_CELLS, 20]


def test_handles_edge_case_rows(frame, nothing_fits_a_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [3.0, 4.0], 1),
        (21, [3e200, 4e200], 1),
        (22, [3e-200, 4e-200], 1),
        (23, [3.0, 4.0], 2),
    ]
    rows += [
        (24, [3.0, 4.0], None),
        (25, [3.0, 4.0], None),
        (26, [-3.0, -4.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [
        (27, [3.0, 4.0, 0.0], 1),
        (28, [3.0, 4.0, 0.1], 1),
        (29, [1.0], 1),
        (29, [1.0], 1),
    ]
    result_df = embeddings.group_similar_vectors(
        with_clashing_columns(frame(rows, VECTOR_SCHEMA.replace("float", "double")))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24, 25, 26)]
    clustered = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (27, 1, 27, True),
        (28, 1, 27, False),
    ]
    assert_same_rows(
        result_df, [*singletons, *clustered, (29, 1, 29, True), (29, 1, 29, True)]
    )


def test_handles_empty_input(frame):
    assert (
        embeddings.group_similar_vectors(frame([], VECTOR_SCHEMA), within=None).count()
        == 0
    )
