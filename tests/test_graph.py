import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from flowledger.operators import graph
from flowledger.queries import network, sql
from tests.comparing import assert_same_rows, run_sql
from tests.watching import capture_spark_events

LINK_SCHEMA = "source_node_id string, target_node_id string, weight double"


def expected_hops_from(start: str, links: list[tuple]) -> dict[str, tuple]:
    visited, frontier = {start: (0, None)}, {start}
    while frontier:
        next_links = sorted(
            (source, target)
            for source, target, *_ in links
            if source in frontier and target not in visited
        )
        for source, target in next_links:
            visited.setdefault(target, (visited[source][0] + 1, source))
        frontier = {target for _, target in next_links}
    return visited


def symmetrize_links(links: list[tuple]) -> list[tuple]:
    non_loop_links = {
        (source, target) for source, target, *_ in links if source != target
    }
    return list(
        non_loop_links | {(target, source) for source, target in non_loop_links}
    )


def expected_scores(
    nodes: list[str], links: list[tuple], iterations: int
) -> dict[str, float]:
    out_weights = defaultdict(float)
    for source, _, weight in links:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if node not in out_weights) / len(nodes),
        )
        for source, target, weight in links:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.fixture(scope="module")
def tangle():
    """Return a graph with a chain leading into a hub and a cycle, sparse random links, a self-loop and isolated nodes."""
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in range(160)]
    pairs = {(i, i + 1) for i in range(10)} | {(10, spoke) for spoke in range(11, 50)}
    pairs |= {(49, 3), (7, 7)} | {
        (rng.randrange(45, 150), rng.randrange(45, 150)) for _ in range(80)
    }
    return nodes, [
        (nodes[source], nodes[target], rng.uniform(1, 9))
        for source, target in sorted(pairs)
    ]


def make_nodes_df(frame, nodes):
    return frame([(node,) for node in nodes], "node_id string")


def compute_components(frame, nodes, links) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for row in graph.connected_components(
        make_nodes_df(frame, nodes), graph.to_undirected(frame(links, LINK_SCHEMA))
    ).collect():
        nodes_by_component[row.component].add(row.node_id)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_match_bfs_from_every_node(frame, tangle):
    nodes, links = tangle
    assert compute_components(frame, nodes, links) == {
        frozenset(expected_hops_from(node, symmetrize_links(links))) for node in nodes
    }


def test_long_chain_converges_in_few_iterations(frame, monkeypatch):
    checkpoint_spy = Mock(wraps=graph.measured_checkpoint)
    monkeypatch.setattr(graph, "measured_checkpoint", checkpoint_spy)
    nodes = [f"n{i:04}" for i in range(1000)]
    assert compute_components(
        frame, nodes, [(*pair, 1.0) for pair in zip(nodes, nodes[1:])]
    ) == {frozenset(nodes)}
    assert checkpoint_spy.call_count < 20


def test_size_estimates_do_not_compound_over_iterations(frame):
    nodes = [f"n{i:03}" for i in range(100)]
    chain_df = graph.to_undirected(
        frame([(*pair, 1.0) for pair in zip(nodes, nodes[1:])], LINK_SCHEMA)
    )
    plan = (
        graph.connected_components(make_nodes_df(frame, nodes), chain_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert len(str(plan.stats().sizeInBytes())) < 100


def test_shortest_hops_match_bfs(frame, tangle, either_size):
    nodes, links = tangle
    hops_df = graph.shortest_hops(
        make_nodes_df(frame, nodes[:1]), frame(links, LINK_SCHEMA)
    )
    expected = [
        (node, *hop_info)
        for node, hop_info in expected_hops_from(nodes[0], links).items()
    ]
    assert_same_rows(hops_df.select("node_id", "hops", "via_node_id"), expected)


def test_page_rank_matches_reference_implementation(frame, tangle, either_size):
    nodes, links = tangle
    scores_df = graph.page_rank(
        make_nodes_df(frame, nodes), frame(links, LINK_SCHEMA), iterations=7
    )
    assert_same_rows(scores_df, expected_scores(nodes, links, 7).items())


def test_page_rank_avoids_per_iteration_broadcasts_even_when_scores_fit_the_limit(
    spark, frame, monkeypatch, tmp_path
):
    nodes = [f"N{i}" for i in range(30)]
    links = [(node, nodes[i // 2], 1.0) for i, node in enumerate(nodes) if i]
    inputs = (make_nodes_df(frame, nodes), frame(links, LINK_SCHEMA))
    results = []
    monkeypatch.setattr("flowledger.operators.joins.BROADCAST_BYTE_LIMIT", 5000)
    events = capture_spark_events(
        spark,
        lambda: results.append(graph.page_rank(*inputs, iterations=4)),
        tmp_path / "log",
    )
    assert_same_rows(results[0], expected_scores(nodes, links, 4).items())
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if "physicalPlanDescription" in event
    ]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_page_rank_is_uniform_without_links(frame):
    scores_df = graph.page_rank(
        make_nodes_df(frame, ["a", "b"]), frame([], LINK_SCHEMA), iterations=2
    )
    assert_same_rows(scores_df, [("a", 0.5), ("b", 0.5)])


@pytest.fixture(scope="module")
def published(medium_tables):
    shapes = {
        row["node_id"]: row["node_shape"]
        for row in run_sql(medium_tables, sql.statement("curated_node"))
    }
    edges = run_sql(medium_tables, sql.statement("curated_edge"))
    return shapes, [
        (edge["source_node_id"], edge["target_node_id"], edge["gbp_volume"])
        for edge in edges
    ]


def test_group_clusters_match_reference_on_published_network(
    spark, medium_tables, published
):
    shapes, edges = published
    links = symmetrize_links(
        [edge for edge in edges if shapes[edge[0]] == shapes[edge[1]] == "circle"]
    )
    degrees = Counter(source for source, _ in links)
    clusters = {
        node: expected_hops_from(node, links)
        for node, shape in shapes.items()
        if shape == "circle"
    }
    expected = [
        (node, min(cluster), len(cluster), degrees[node])
        for node, cluster in clusters.items()
    ]
    assert_same_rows(network.group_clusters(spark, medium_tables), expected)


def test_downstream_reach_of_largest_group_matches_bfs(spark, medium_tables, published):
    shapes, edges = published
    ranking = run_sql(medium_tables, sql.statement("focal_group_ranking"))
    start = next(row["focal_group_id"] for row in ranking if row["volume_rank"] == 1)
    expected = [
        (node, shapes[node], *hop_info)
        for node, hop_info in expected_hops_from(start, edges).items()
    ]
    assert_same_rows(network.downstream_reach(spark, medium_tables), expected)


def test_flow_rank_matches_reference_on_published_network(
    spark, medium_tables, published
):
    shapes, edges = published
    weights = defaultdict(float)
    for source, target, volume in edges:
        weights[source, target] += volume
    links = [
        (*pair, weight)
        for pair, weight in weights.items()
        if pair[0] != pair[1] and round(weight, 2) > 0
    ]
    expected = [
        (node, shapes[node], score)
        for node, score in expected_scores(list(shapes), links, 20).items()
    ]
    assert_same_rows(network.node_flow_rank(spark, medium_tables), expected)
