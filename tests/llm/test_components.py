import random

from broadsheet.llm.components import connected_components


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_chains_cycles_and_hubs_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
    ]
    edges += [(9999, spoke) for spoke in range(1000, 2500)]
    edges += [(rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [*edges, (7000, 7000), (None, 7001)], "a bigint, b bigint"
    )
    actual = connected_components(edges_df).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(edges).items()
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "a string, b string")).count()
        == 0
    )
