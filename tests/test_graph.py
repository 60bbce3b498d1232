import random

import pytest

from broadsheet.operators import graph
from tests.helpers import values


def reference_bfs(edges, seeds):
    visited, frontier, hops = {}, {seed: seed for seed in seeds}, 0
    while frontier:
        visited |= {node: (seed, hops) for node, seed in frontier.items()}
        candidates = [
            (node, frontier[parent])
            for parent, node in edges
            if parent in frontier and node not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return sorted((node, *seed_and_hops) for node, seed_and_hops in visited.items())


def find_nearest_seeds(spark, edges, seeds):
    result_df = graph.nearest_seeds(
        spark.createDataFrame(edges, "parent int, node int"),
        spark.createDataFrame([(s,) for s in seeds], "node int"),
    )
    return values(result_df, "node", "seed", "hops")


@pytest.mark.parametrize("edge_count", [120, 400])
def test_matches_bfs_on_random_graphs_with_cycles_and_hub(spark, edge_count):
    rng = random.Random(edge_count)
    edges = [
        (rng.choice([0, *rng.sample(range(150), 4)]), rng.randrange(150))
        for _ in range(edge_count)
    ]
    seeds = rng.choices(range(150), k=12)
    assert find_nearest_seeds(spark, edges, seeds) == reference_bfs(edges, seeds)


def test_excludes_unreachable_cycle_and_downstream_nodes(spark):
    edges = [(1, 2), (2, 2), (10, 11), (11, 12), (12, 10), (12, 13), (13, 2), (13, 14)]
    assert find_nearest_seeds(spark, edges, [1]) == [(1, 1, 0), (2, 1, 1)]


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize_measured
    monkeypatch.setattr(
        graph,
        "materialize_measured",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    assert find_nearest_seeds(
        spark, [(node, node + 1) for node in range(500)], [0]
    ) == [(node, 0, node) for node in range(501)]
    assert len(calls) <= 12
