"""Iterative graph algorithms over `nodes` (node_id) and `links` (source_node_id, target_node_id).

Iterations use only joins and partial aggregates, so the neighbours of a high-degree node are never collected.
Each iteration is written to the shared checkpoint directory, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flowledger.operators.joins import footprint, lookup, union_by_name
from flowledger.sources.scratch import checkpoint, measured_checkpoint, spool

LINK_COLUMNS = ("source_node_id", "target_node_id")
LEVELS_PER_CHECKPOINT = 8


def to_undirected(links: DataFrame) -> DataFrame:
    """Return each link once in each direction, dropping self-loops."""
    both_directions = (
        "stack(2, source_node_id, target_node_id, target_node_id, source_node_id)"
    )
    without_self_loops = links.filter("source_node_id != target_node_id")
    return without_self_loops.selectExpr(
        f"{both_directions} as (source_node_id, target_node_id)"
    ).distinct()


def _remap_merged_nodes(
    rows: DataFrame, column: str, merges: DataFrame, size: int
) -> DataFrame:
    """Replace each node id in `column` with the id it was merged into, if any."""
    joined = lookup(rows, merges.withColumnRenamed("node_id", column), [column], size)
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the id of its connected `component`.

    `links` must be symmetric (see `to_undirected`). Each iteration merges every node into the member of
    its neighbourhood with the smallest hash. The hash changes per iteration, so even a long chain
    shrinks by a constant factor (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    components = nodes.selectExpr("node_id", "node_id as component")
    for iteration in count():
        endpoints = (
            struct(
                xxhash64(column, lit(iteration)).alias("hash"), col(column).alias("id")
            )
            for column in LINK_COLUMNS
        )
        min_hash_node = F.min(least(*endpoints))["id"].alias("merged_into")
        merges = links.groupBy(expr("source_node_id as node_id")).agg(min_hash_node)
        merges, metrics = measured_checkpoint(
            merges, size=footprint("node_id", "merged_into")
        )
        if not metrics["rows"]:
            return components
        components = _remap_merged_nodes(
            components, "component", merges, metrics["size"]
        )
        for column in LINK_COLUMNS:
            links = _remap_merged_nodes(links, column, merges, metrics["size"])
        # A checkpoint would inherit the joins' size estimate, whose digit count would then triple every iteration.
        links = spool(links.filter("source_node_id != target_node_id").distinct())


def shortest_hops(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Run a breadth-first search from `start_nodes`, returning each reachable node with its minimum `hops`
    and smallest predecessor as `via_node_id`. Links are not shuffled while the frontier is small.
    """
    size_expr = footprint("node_id")
    frontier, metrics = measured_checkpoint(
        start_nodes.selectExpr("node_id", "string(null) as via_node_id"), size=size_expr
    )
    levels = [frontier.selectExpr("*", "0 as hops")]
    visited_size = metrics["size"]
    for hops in count(1):
        if not metrics["rows"]:
            break
        if len(levels) > LEVELS_PER_CHECKPOINT:
            levels = [checkpoint(union_by_name(levels).hint("rebalance"))]
        sources = frontier.selectExpr("node_id as source_node_id")
        visited = union_by_name(levels).selectExpr("node_id as target_node_id")
        outgoing_links = lookup(
            links, sources, ["source_node_id"], metrics["size"], "left_semi"
        )
        links_to_unvisited = lookup(
            outgoing_links, visited, ["target_node_id"], visited_size, "left_anti"
        )
        next_frontier = links_to_unvisited.groupBy(
            expr("target_node_id as node_id")
        ).agg(expr("min(source_node_id) as via_node_id"))
        frontier, metrics = measured_checkpoint(next_frontier, size=size_expr)
        levels.append(frontier.selectExpr("*", f"{hops} as hops"))
        visited_size += metrics["size"]
    return union_by_name(levels)


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score`, weighting links by their `weight`, which must be positive.

    Scores sum to 1, so the mass that is not propagated along links, due to damping or
    dangling nodes, is a single scalar that is redistributed evenly across all nodes.
    """
    # Numeric surrogate keys join and shuffle much faster than node ids. The checkpoint keeps them stable.
    indexed_nodes = nodes.select(
        "node_id", monotonically_increasing_id().alias("number")
    )
    indexed_nodes, node_metrics = measured_checkpoint(
        indexed_nodes, with_ids=footprint("node_id"), without=footprint()
    )
    node_count = max(node_metrics["rows"], 1)
    transition_weights = checkpoint(
        _compute_transition_weights(indexed_nodes, links, node_metrics["with_ids"])
    )

    # Every broadcast goes through the driver, so the scores of all iterations combined must fit the limit.
    scores_size = iterations * node_metrics["without"]
    contributions = indexed_nodes.selectExpr("number", "0.0D as received")
    propagated_mass = 0.0
    for _ in range(iterations if node_metrics["rows"] else 0):
        scores = contributions.select(
            "number",
            (col("received") + (1 - propagated_mass) / node_count).alias("score"),
        )
        contributions, metrics = measured_checkpoint(
            lookup(transition_weights, scores, ["number"], scores_size, "inner")
            .groupBy(col("target").alias("number"))
            .agg((damping * expr("sum(score * share)")).alias("received")),
            passed="sum(received)",
        )
        propagated_mass = metrics["passed"]
    scored_nodes = lookup(
        indexed_nodes, contributions, ["number"], node_metrics["without"]
    )
    return scored_nodes.select(
        "node_id", (col("received") + (1 - propagated_mass) / node_count).alias("score")
    )


def _compute_transition_weights(
    indexed_nodes: DataFrame, links: DataFrame, size: int
) -> DataFrame:
    """Compute the fraction (`share`) of its score that each source node (`number`) propagates to each `target`."""
    sources = indexed_nodes.selectExpr("node_id as source_node_id", "number")
    targets = indexed_nodes.selectExpr("node_id as target_node_id", "number as target")
    out_weights = links.groupBy("source_node_id").agg(expr("sum(weight) as outgoing"))
    weighted_sources = out_weights.join(sources.hint("merge"), "source_node_id")
    for dimension, key in (
        (weighted_sources, "source_node_id"),
        (targets, "target_node_id"),
    ):
        links = lookup(links, dimension, [key], 2 * size, "inner")
    # Zero-weight self-loops keep nodes without incoming links in every iteration's result.
    self_loops = indexed_nodes.selectExpr("number", "number as target", "0.0D as share")
    return union_by_name(
        [links.selectExpr("number", "target", "weight / outgoing as share"), self_loops]
    )
