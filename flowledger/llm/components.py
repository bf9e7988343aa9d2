"""Find connected components of near duplicates without materializing the edge list.

Each task finds edges among a bounded set of nodes and emits them as *stars*: one row per non-isolated
node, with the minimum id in its task-local component (`root`) and its task-local degree (`links`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from flowledger.llm.arrays import unique_counts
from flowledger.llm.frames import CheckpointFn, with_group_aggregates
from flowledger.llm.tasks import Columns, map_partitions
from flowledger.operators.graph import connected_components, to_undirected
from flowledger.operators.joins import footprint, lookup
from flowledger.sources.scratch import compute_metrics

STAR_SCHEMA = "node bigint, root bigint, links bigint"
ONE_TASK_BRIDGES = 1_000_000


class StarAccumulator:
    """Track components and degrees of `ids` in one task without storing edges. Each id represents `copies` rows."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids = ids
        self._copies = copies.astype(np.float64)
        self._labels = np.arange(len(ids))
        self._links = np.zeros(len(ids))

    def add_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each node index in `left` and the corresponding index in `right`."""
        for src, dst in ((left, right), (right, left)):
            self._links += np.bincount(src, self._copies[dst], len(self._ids))
        self._join(left, right)

    def add_matrix(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add edges between the node indices in `rows` and `columns` wherever `adjacency` is true."""
        weights = adjacency.astype(np.float64)
        self._links[rows] += weights @ self._copies[columns]
        self._links[columns] += self._copies[rows] @ weights
        left, right = np.nonzero(
            adjacency & (self._labels[rows, None] != self._labels[columns])
        )
        self._join(rows[left], columns[right])

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        labels = self._labels
        while (labels[left] != labels[right]).any():
            np.minimum.at(
                labels,
                np.maximum(labels[left], labels[right]),
                np.minimum(labels[left], labels[right]),
            )
            while (labels[labels] != labels).any():
                labels = labels[labels]
        self._labels = labels

    def columns(self) -> Columns:
        roots = self._ids.copy()
        has_edges = self._links > 0
        np.minimum.at(roots, self._labels, self._ids)
        return (
            self._ids[has_edges],
            roots[self._labels[has_edges]],
            self._links[has_edges].astype(np.int64),
        )


def edges_to_stars(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Convert edges between the node indices `left` and `right` to stars. Each node represents `copies` rows."""
    accumulator = StarAccumulator(ids, copies)
    accumulator.add_pairs(left, right)
    return accumulator.columns()


def join_stars(stars_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Merge stars, returning each `node` with its total degree (`links`) and minimum reachable id (`root`).

    Most components fit within one star, so only the roots of stars that share a node need further merging.
    """
    stars_df = checkpoint(stars_df)
    nodes_df = checkpoint(
        stars_df.groupBy("node").agg(
            F.min("root").alias("least"), F.sum("links").alias("links")
        )
    )
    root_edges_df = stars_df.join(nodes_df, "node").selectExpr(
        "root as source_node_id", "least as target_node_id"
    )
    roots_df = checkpoint(
        _resolve_roots(checkpoint(to_undirected(root_edges_df)), checkpoint).selectExpr(
            "node as least", "root as merged"
        )
    )
    merged_df = lookup(
        nodes_df,
        roots_df,
        ["least"],
        compute_metrics(roots_df, size=footprint())["size"],
    )
    return merged_df.selectExpr("node", "coalesce(merged, least) as root", "links")


def _resolve_roots(edges_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Find each `node`'s minimum reachable `root`, in one task for small graphs and by contraction otherwise."""
    if edges_df.count() <= ONE_TASK_BRIDGES:
        return map_partitions(
            edges_df.coalesce(1), _resolve_roots_in_memory, STAR_SCHEMA
        )
    components_df = checkpoint(
        connected_components(
            edges_df.selectExpr("source_node_id as node_id").distinct(), edges_df
        )
    )
    components_df = components_df.withColumnRenamed("node_id", "node")
    return with_group_aggregates(
        components_df, ["component"], "node", root=(F.min, F.col("node"))
    )


def _resolve_roots_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_arrays := [
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]:
        endpoints = np.concatenate(edge_arrays, axis=1)
        ids, _ = unique_counts(endpoints.ravel())
        yield edges_to_stars(ids, np.ones(len(ids)), *np.searchsorted(ids, endpoints))


def with_component_ids(
    rows: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each row's `fingerprint` with its `component_id` and `n_links`.

    Rows that share a fingerprint are exact duplicates and are linked to each other. Only the row with the minimum
    id was included in the similarity search, so its result in `components_df` (see `join_stars`) is propagated to
    the others. Rows with a null fingerprint have no links.
    """
    isolated_df = rows.filter("fingerprint is null").withColumns(
        {"component_id": F.col(id_column), "n_links": expr("0L")}
    )
    components_df = components_df.withColumnRenamed("node", id_column)
    joined_df = rows.filter("fingerprint is not null").join(
        components_df, id_column, "left"
    )
    aggregated_df = with_group_aggregates(
        joined_df,
        ["fingerprint"],
        id_column,
        component_id=(F.min, coalesce("root", id_column)),
        copies=(F.sum, lit(1)),
        others=(F.max, coalesce("links", lit(0))),
    )
    grouped_df = aggregated_df.withColumn("n_links", expr("others + copies - 1"))
    return (
        grouped_df.select(isolated_df.columns)
        .unionByName(isolated_df)
        .drop("fingerprint")
    )
