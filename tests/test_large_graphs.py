"""Tests for reachability and connected components on graphs that span many rows."""

import itertools
import os
import random
from functools import cache

import numpy as np
import pytest

from flowatlas import storage
from flowatlas.operators.large_graphs import (
    connected_components,
    distances_from_origins,
    reach_summary,
    compute_topological_levels,
)
from flowatlas.storage import materialize
from tests.model import collection as model
from tests.model.corpus import hops_from
from tests.rows import assert_rows_equal, get_physical_plan, collect_tuples


def generate_mixed_graph(seed):
    """Return edges forming sparse and dense random subgraphs, a long chain, a cycle and an isolated self-loop."""
    rng = random.Random(seed)
    edges = {("self", "self")} | {(f"c{n}", f"c{n + 1}") for n in range(40)}
    edges |= {(f"r{n}", f"r{(n + 1) % 9}") for n in range(9)}
    for subgraph, num_edges in enumerate([20, 30, 45, 70]):
        edges |= {
            (f"{subgraph}.{rng.randrange(25)}", f"{subgraph}.{rng.randrange(25)}")
            for _ in range(num_edges)
        }
    return sorted(edges)


def materialize_edges(spark, edges):
    return materialize(spark.createDataFrame(edges, "src string, dst string"))


def summarize_reachability_bfs(edges):
    """Compute ``model.summarize_reachability`` with a vectorized BFS that handles tens of millions of reachable pairs."""
    nodes = sorted({node for edge in edges for node in edge})
    node_indices = {name: index for index, name in enumerate(nodes)}
    sources, targets = np.array(
        [[node_indices[node] for node in edge] for edge in edges]
    ).T
    for start, name in enumerate(nodes):
        visited = np.arange(len(nodes)) == start
        level_sizes = []
        while True:
            successors = targets.compress(visited.take(sources))
            visited[successors] = True
            if (
                level_size := int(np.count_nonzero(visited)) - 1 - sum(level_sizes)
            ) == 0:
                break
            level_sizes.append(level_size)
        yield name, sum(level_sizes[:1]), sum(level_sizes), len(
            level_sizes
        ), start in successors


@pytest.mark.parametrize("seed", [1, 6])
def test_reach_summary_matches_model_and_removes_intermediate_checkpoints(spark, seed):
    edges_df = materialize_edges(spark, generate_mixed_graph(seed))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(os.listdir(checkpoint_dir))
    assert_rows_equal(
        reach_summary(edges_df),
        model.summarize_reachability(generate_mixed_graph(seed)),
    )
    assert len(set(os.listdir(checkpoint_dir)) - existing_checkpoints) == 1


def test_reach_summary_on_ten_thousand_nodes_without_hubs(spark):
    rng = random.Random(0)
    edges = list(
        {
            (str(node), str(rng.randrange(10_000)))
            for node in range(10_000)
            for _ in range(2)
        }
    )
    assert_rows_equal(
        reach_summary(materialize_edges(spark, edges)),
        summarize_reachability_bfs(edges),
    )


def test_reach_summary_with_two_hundred_hubs(spark):
    rng = random.Random(0)
    edges = {
        (f"hub{hub}", f"hub{rng.randrange(200)}")
        for hub in range(200)
        for _ in range(2)
    }
    for hub, spoke in itertools.product(range(200), range(20)):
        edges |= {(f"in{hub}.{spoke}", f"hub{hub}"), (f"hub{hub}", f"out{hub}.{spoke}")}
    assert_rows_equal(
        reach_summary(materialize_edges(spark, list(edges))),
        summarize_reachability_bfs(list(edges)),
    )


def test_origin_distances_and_topological_levels_with_strongly_connected_components(
    spark,
):
    edges = [edge for edge in generate_mixed_graph(3) if not edge[0].startswith("c")]
    edges += [
        edge
        for n in range(6)
        for edge in ((f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}"))
    ]
    nodes = {node for edge in edges for node in edge}
    edges_df = materialize_edges(spark, edges)
    distances = {node: hops_from(edges, [node]) for node in nodes}
    ancestors = {
        node: {other for other in nodes if node in distances[other]} for node in nodes
    }
    origins = [node for node in nodes if all(node != dst for _, dst in edges)]
    expected_distances = [
        (node, origin, hops)
        for origin in origins
        for node, hops in distances[origin].items()
        if hops
    ]
    assert_rows_equal(distances_from_origins(edges_df), expected_distances)

    tasks = {node for node in nodes if not node.endswith(("1", "5"))}
    component_tasks = {
        node: ancestors[node] & set(distances[node]) & tasks for node in tasks
    }

    @cache
    def compute_level(node):
        return 1 + max(
            map(compute_level, ancestors[node] & tasks - component_tasks[node]),
            default=0,
        )

    expected_levels = [
        ("unlinked", 1, 1),
        *((node, compute_level(node), len(component_tasks[node])) for node in tasks),
    ]
    assert_rows_equal(
        compute_topological_levels(
            edges_df,
            spark.createDataFrame([row[:1] for row in expected_levels], "node string"),
        ),
        expected_levels,
    )


def waves_of_feeders(edges):
    return compute_topological_levels(edges, edges.selectExpr("src AS node"))


@pytest.mark.parametrize(
    ("search", "count"),
    [(waves_of_feeders, 3), (distances_from_origins, 3), (reach_summary, 4)],
)
def test_traversals_do_not_broadcast_in_any_iteration(
    spark, monkeypatch, search, count
):
    edges_df = materialize_edges(
        spark, [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d")]
    )
    plans = []
    original_stored = storage._stored

    def stored_spy(df, folder):
        plans.append(get_physical_plan(df))
        return original_stored(df, folder)

    monkeypatch.setattr(storage, "_stored", stored_spy)
    assert search(edges_df).count() == count
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_connected_components_match_model(spark):
    edges = generate_mixed_graph(0)
    assert_rows_equal(
        connected_components(materialize_edges(spark, edges)), model.components(edges)
    )


@pytest.fixture(scope="module")
def bow_tie(spark):
    """Build a graph whose hub has 100,000 incoming and 100,000 outgoing edges, giving ten billion reachable pairs."""
    edges_expr = "stack(3, 'in' || id, 'hub', 'in' || id, 'own' || id, 'hub', 'out' || id) AS (src, dst)"
    return materialize(spark.range(100_000).selectExpr(edges_expr))


def test_reach_summary_does_not_enumerate_pairs_through_hub(bow_tie):
    counts_df = (
        reach_summary(bow_tie).groupBy("direct", "downstream", "max_hops").count()
    )
    assert_rows_equal(
        counts_df,
        [(2, 100_002, 2, 100_000), (100_000, 100_000, 1, 1), (0, 0, 0, 200_000)],
    )


def test_connected_components_with_high_degree_hub(bow_tie):
    assert collect_tuples(
        connected_components(bow_tie).groupBy("component", "size").count()
    ) == [("hub", 300_001, 300_001)]
