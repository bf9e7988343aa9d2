"""Spherical k-means: cluster a bounded sample of unit vectors by cosine similarity."""

from __future__ import annotations

import numpy as np

DOT_PRODUCTS_PER_BATCH = 2**21


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each row's `count` nearest centroids by cosine similarity, sorted by index."""
    nearest = np.empty((len(vectors), min(count, len(centroids))), np.int32)
    batch_size = max(DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ centroids.T
        for rank in range(nearest.shape[1]):
            nearest[start : start + batch_size, rank] = best = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return np.sort(nearest, axis=1)


def spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, iterations: int = 10, seed: int = 0
) -> np.ndarray:
    """Fit up to `num_clusters` unit centroids to one or more unit vectors. Empty clusters are dropped."""
    centroids = vectors[
        np.random.default_rng(seed).permutation(len(vectors))[:num_clusters]
    ]
    for _ in range(iterations):
        assignments = find_nearest_centroids(vectors, centroids)[:, 0]
        ends = np.cumsum(np.bincount(assignments))
        members = np.split(np.argsort(assignments, kind="stable"), ends[:-1])
        centroids = normalize_rows(
            np.stack([vectors[rows].sum(axis=0) for rows in members if len(rows)])
        )
    return centroids
