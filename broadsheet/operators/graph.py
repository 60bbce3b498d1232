"""Multi-source shortest paths in a directed graph of any depth, with cycles and high-degree nodes.

Lineage is mostly linear chains, and traversing one edge per iteration would take as many iterations as the
longest chain has edges. Chains are therefore collapsed first by pointer doubling, in O(log n) iterations,
and the search then runs only between the junction nodes where paths merge.

A high-degree node is a hot key on one side of each join and one row on the other, so Spark splits it as a skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import prefilter_by_keys
from broadsheet.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Merge and checkpoint the accumulated frontiers at this interval to keep the query plan bounded.
FRONTIERS_PER_CHECKPOINT = 16


def nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `seed` and distance in `hops`. Ties go to the lowest seed.

    `edges` has the columns `parent` and `node`, and `seeds` has `node`. Neither may contain nulls.
    """
    seeds = materialize(seeds.distinct())
    edges = materialize(
        edges.filter("parent != node").distinct().join(seeds, "node", "left_anti")
    )
    in_degrees = edges.groupBy("node").agg(
        F.min("parent").alias("anchor"), F.count("*").alias("parents")
    )
    chains = _collapse_chains(in_degrees.filter("parents = 1").drop("parents"))

    contracted_edges = (
        edges.join(chains, "node", "left_anti")
        .join(chains.withColumnRenamed("node", "parent"), "parent", "left")
        .groupBy("node", F.coalesce("anchor", "parent").alias("anchor"))
        .agg((F.min(F.coalesce("length", F.lit(0))) + 1).alias("length"))
    )
    junction_distances = _find_shortest_paths(materialize(contracted_edges), seeds)
    return junction_distances.unionByName(_extend_paths(junction_distances, chains))


def _collapse_chains(links: DataFrame) -> DataFrame:
    """Map each single-parent node to the head of its chain (`anchor`) and its distance in edges (`length`)."""
    links = materialize(
        links.selectExpr("node", "anchor", "1L as length", "false as settled")
    )
    unsettled_count = None
    while True:
        ancestors = links.toDF("anchor", "next_anchor", "next_length", "next_settled")
        next_links = links.join(ancestors, "anchor", "left").selectExpr(
            "node",
            "coalesce(next_anchor, anchor) as anchor",
            "length + coalesce(next_length, 0) as length",
            "coalesce(next_settled, true) as settled",
        )
        previous_count = unsettled_count
        links, (unsettled_count,) = materialize_measured(
            next_links, F.count_if(~F.col("settled"))
        )
        # Each iteration settles a node of every open chain. If none settle, the rest descend from unreachable cycles.
        if unsettled_count in (0, previous_count):
            return links.filter("settled").drop("settled")


def _extend_paths(distances: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate the seed and distance of each visited anchor along its outgoing paths."""
    extended = paths.join(distances.withColumnRenamed("node", "anchor"), "anchor")
    return extended.selectExpr("node", "seed", "hops + length as hops")


def _find_shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Relax weighted edges from the seeds until convergence.

    Each iteration shuffles and materializes only its frontier. The edges and visited nodes are only scanned.
    """
    frontier, count = materialize_with_count(
        seeds.selectExpr("node", "node as seed", "0L as hops")
    )
    visited, iterations = frontier, 0
    while count:
        out_edges = prefilter_by_keys(
            edges, frontier.selectExpr("node as anchor"), count, ["anchor"]
        )
        candidates, count = materialize_with_count(
            _select_nearest_seed(_extend_paths(frontier, out_edges))
        )
        known = prefilter_by_keys(visited, candidates, count, ["node"]).selectExpr(
            "node as known", "(hops, seed) as distance"
        )
        is_not_improved = F.expr("node = known and (hops, seed) >= distance")
        frontier, count = materialize_with_count(
            candidates.join(known, is_not_improved, "left_anti")
        )
        visited = visited.unionByName(frontier)
        iterations = iterations + 1
        if iterations % FRONTIERS_PER_CHECKPOINT == 0:
            visited = materialize(_select_nearest_seed(visited))
    return _select_nearest_seed(visited)


def _select_nearest_seed(candidates: DataFrame) -> DataFrame:
    nearest = F.min(F.struct("hops", "seed")).alias("nearest")
    return (
        candidates.groupBy("node")
        .agg(nearest)
        .select("node", "nearest.seed", "nearest.hops")
    )
