"""Connected components using only DataFrame operations, for graphs with long chains and high-degree nodes.

Large-star and small-star steps alternate until every component is a star around its minimum node (Kiveris et al.,
2014). This takes roughly O(log n) steps and never increases the edge count. Each step ends in a reliable checkpoint.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.workspace import materialize_with_count, materialize_measured

SALT_BUCKETS = 1024


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `node` and `component` (the minimum node in its component) for every node linked to another.

    `pairs_df` has two columns of the same orderable type. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    valid_pairs_df = pairs_df.toDF("one", "other").filter("one != other")
    edges = valid_pairs_df.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    edges, edge_count = materialize_with_count(edges.distinct())
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        updated_df = (
            next(steps)(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges, (moved_count,) = materialize_measured(updated_df, F.count_if("moved"))
        unchanged_steps = 0 if moved_count else unchanged_steps + 1
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(edges, "low", "high")
    return neighbours_df.selectExpr(
        "other as high", "coalesce(lowest, node) as low", "lowest is not null as moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = _with_min_neighbour(edges, "high", "low")
    return neighbours_df.selectExpr(
        "if(other = lowest, node, other) as high",
        "lowest as low",
        "other != lowest as moved",
    )


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Return each edge as `node` and `other`, with `lowest`: the minimum neighbour smaller than `node`, or null.

    Edges are salted to avoid skew on high-degree nodes. Each minimum is aggregated, then replicated to each salt in use.
    """
    salt = F.pmod(F.xxhash64(neighbour_col), F.lit(SALT_BUCKETS))
    salted_df = edges.select(
        F.col(node_col).alias("node"),
        F.col(neighbour_col).alias("other"),
        salt.alias("salt"),
    )
    min_neighbours_df = (
        salted_df.unionByName(
            edges.selectExpr("high as node", "low as lowest"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.min("lowest").alias("lowest"), F.collect_set("salt").alias("salts"))
        .filter("lowest is not null")
        .select("node", "lowest", F.explode("salts").alias("salt"))
    )
    min_neighbour = F.min("lowest").over(Window.partitionBy("node", "salt"))
    return (
        salted_df.unionByName(min_neighbours_df, allowMissingColumns=True)
        .withColumn("lowest", min_neighbour)
        .filter("other is not null")
    )
