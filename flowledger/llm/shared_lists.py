"""Exact, batched maximum inner product search, using sorted candidate lists shared by similar anchors.

Anchors are clustered by direction. If every member of a cluster is within the angle `max_angle` of its centroid, and
a candidate x is at the angle t from that centroid, then the score of any member a with x is at most
|a| |x| cos(max(t - max_angle, 0)). Each cluster sorts the candidates by this upper bound once. Its members scan the
list together, one block per matrix multiplication, and each stops early once the bound shows that no remaining
candidate can enter its top k (Abuzaid, Sethi, Bailis and Zaharia, 2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from flowledger.llm.kmeans import (
    DOT_PRODUCTS_PER_BATCH,
    find_nearest_centroids,
    spherical_kmeans,
    normalize_rows,
)

INITIAL_SCAN_SIZE = 64
# Smaller clusters have tighter bounds, but amortize each sort and matrix multiplication over fewer anchors.
MIN_CLUSTER_SIZE = 32
# Added to every upper bound to absorb floating-point rounding error.
BOUND_TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class QuantizedVectors:
    """Integer vectors, one per row. An anchor is never matched with a candidate that has the same tag."""

    values: np.ndarray
    tags: np.ndarray


@dataclass(frozen=True)
class SearchQueries:
    """A batch of queries, each with an anchor row index and inclusive minimum and maximum scores."""

    anchors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray


class TopKSearch:
    """Find the top `count` candidates for each query, breaking ties by the lower candidate index.

    `scores` and `found` have one row per query, in descending score order. `found` holds candidate indices, padded
    with -1 if too few candidates qualify. `products` is the number of inner products computed.
    """

    def __init__(
        self,
        anchors: QuantizedVectors,
        candidates: QuantizedVectors,
        queries: SearchQueries,
        count: int,
    ):
        self.scores = np.full((len(queries.anchors), count), NO_SCORE)
        self.found = np.full(self.scores.shape, -1)
        self.products = 0
        self._searches = queries
        self._anchor_tags = anchors.tags
        self._candidate_tags = candidates.tags
        self._anchors = anchors.values.astype(np.float64)
        self._candidates = candidates.values.astype(np.float64)
        self._anchor_lengths, candidate_norms = (
            np.linalg.norm(vectors, axis=1)
            for vectors in (self._anchors, self._candidates)
        )
        unit_anchors = normalize_rows(self._anchors)
        unit_candidates = normalize_rows(self._candidates)
        # float64 multiplication is much faster, but fall back to integers if the scores could lose precision.
        if self._anchor_lengths.max() * candidate_norms.max() >= 2**52:
            self._anchors = anchors.values
            self._candidates = candidates.values

        num_clusters = max(
            min(math.isqrt(len(unit_anchors)), len(unit_anchors) // MIN_CLUSTER_SIZE), 1
        )
        centroids = spherical_kmeans(unit_anchors, num_clusters, iterations=4)
        cluster_ids = find_nearest_centroids(unit_anchors, centroids)[:, 0]
        for cluster_id in np.unique(cluster_ids):
            is_member = (cluster_ids == cluster_id) & (self._anchor_lengths > 0)
            max_angle = _angles_to_centroid(
                unit_anchors[is_member], centroids[cluster_id]
            ).max(initial=0)
            bounds = candidate_norms * (
                np.cos(
                    np.maximum(
                        _angles_to_centroid(unit_candidates, centroids[cluster_id])
                        - max_angle,
                        0,
                    )
                )
                + BOUND_TOLERANCE
            )
            self._walk(
                np.flatnonzero(cluster_ids[queries.anchors] == cluster_id),
                np.argsort(-bounds, kind="stable"),
                bounds,
            )

    def _walk(
        self,
        active_queries: np.ndarray,
        sorted_candidates: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        offset, block_size = 0, INITIAL_SCAN_SIZE
        while offset < len(sorted_candidates):
            max_scores = (
                self._anchor_lengths[self._searches.anchors[active_queries]]
                * bounds[sorted_candidates[offset]]
            )
            active_queries = active_queries[max_scores >= self._needed(active_queries)]
            if not len(active_queries):
                return
            block_size = min(
                block_size, max(DOT_PRODUCTS_PER_BATCH // len(active_queries), 1)
            )
            self._visit(active_queries, sorted_candidates[offset : offset + block_size])
            offset = offset + block_size
            block_size = 2 * block_size

    def _needed(self, active_queries: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's top k."""
        return np.maximum(
            self._searches.floors[active_queries], self.scores[active_queries, -1]
        )

    def _visit(self, active_queries: np.ndarray, candidate_block: np.ndarray) -> None:
        anchor_ids, inverse_indices = np.unique(
            self._searches.anchors[active_queries], return_inverse=True
        )
        scores = (
            self._anchors[anchor_ids] @ self._candidates[candidate_block].T
        ).astype(np.int64)
        scores[
            self._anchor_tags[anchor_ids, None] == self._candidate_tags[candidate_block]
        ] = (NO_SCORE - 1)
        self.products += scores.size
        scores = scores[inverse_indices]
        in_range = (scores >= self._needed(active_queries)[:, None]) & (
            scores <= self._searches.ceilings[active_queries, None]
        )
        rows, columns = np.nonzero(in_range)
        query_ids = active_queries[rows]
        scores = scores[rows, columns]
        candidate_ids = candidate_block[columns]
        is_better = (scores > self.scores[query_ids, -1]) | (
            candidate_ids < self.found[query_ids, -1]
        )
        self._admit(query_ids[is_better], scores[is_better], candidate_ids[is_better])

    def _admit(
        self, query_ids: np.ndarray, scores: np.ndarray, candidate_ids: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_ids)
        k = self.scores.shape[1]
        query_ids = np.append(query_ids, np.repeat(updated_queries, k))
        scores = np.append(scores, self.scores[updated_queries])
        candidate_ids = np.append(candidate_ids, self.found[updated_queries])
        order = np.lexsort((candidate_ids, -scores, query_ids))
        top_k_indices = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.found[updated_queries] = (
            scores[top_k_indices],
            candidate_ids[top_k_indices],
        )


def _angles_to_centroid(unit_vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ centroid, -1, 1))
