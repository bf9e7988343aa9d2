"""Graph analytics on the published network: connected components, reachability and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowledger.operators import graph
from flowledger.operators.graph import LINK_COLUMNS
from flowledger.operators.joins import lookup
from flowledger.operators.network import Network, join_node_attributes
from flowledger.reports.drill import find_top_group_by_volume
from flowledger.sources.scratch import checkpoint


def find_group_clusters(network: Network) -> DataFrame:
    """Return each client group's cluster, identified by its minimum node id. Only payments between groups link them."""
    links = checkpoint(
        graph.to_undirected(network.edges.filter("counterpart_is_group"))
    )
    components = checkpoint(
        graph.connected_components(network.nodes.filter("node_shape = 'circle'"), links)
    )
    clusters = components.groupBy("component").agg(
        expr("min(node_id) as cluster_id"), expr("count(*) as cluster_size")
    )
    degrees = links.groupBy(expr("source_node_id as node_id")).agg(
        expr("count(*) as degree")
    )
    return lookup(
        components.join(degrees, "node_id", "left"), clusters, ["component"]
    ).selectExpr(
        "node_id as group_id",
        "cluster_id",
        "cluster_size",
        "coalesce(degree, 0) as linked_groups",
    )


def find_downstream_nodes(network: Network, node_id: str | None = None) -> DataFrame:
    """Return every node reachable along directed edges from `node_id`, by default the top client group by volume."""
    if node_id is None:
        node_id = find_top_group_by_volume(network.edges)
    links = checkpoint(network.edges.select(*LINK_COLUMNS).distinct())
    reachable_nodes = graph.shortest_hops(
        network.nodes.filter(col("node_id") == node_id), links
    )
    return join_node_attributes(
        reachable_nodes, network.nodes, "node_id", node_shape="node_shape"
    ).select("node_id", "node_shape", "hops", "via_node_id")


def compute_pagerank(network: Network) -> DataFrame:
    """Compute PageRank weighted by GBP volume, ignoring self-loops and links whose total volume is not positive."""
    links = (
        network.edges.filter("source_node_id != target_node_id")
        .groupBy(*LINK_COLUMNS)
        .agg(expr("sum(gbp_volume) as weight"))
        .filter("round(weight, 2) > 0")
    )
    scores = graph.page_rank(network.nodes, links)
    return join_node_attributes(
        scores, network.nodes, "node_id", node_shape="node_shape"
    ).select("node_id", "node_shape", "score")
