"""Connected components by alternating star contraction.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path of any length converges in a polylogarithmic number of iterations. Each step is a
grouped minimum and a lookup join, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.sources.folders import checkpointed


def find_connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Group nodes that share a ``link_col`` value, directly or transitively.

    Returns ``node_col`` and the smallest node in its component as ``leader``. The leaders themselves are omitted.
    """
    pairs = checkpointed(
        memberships.selectExpr(f"{node_col} AS high", f"{link_col} AS link").distinct()
    )
    min_nodes = pairs.groupBy("link").agg(F.min("high").alias("low"))
    edges = checkpointed(
        join_skewed_lookup(pairs, min_nodes, ["link"])
        .where("high != low")
        .select("high", "low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges.selectExpr(f"high AS {node_col}", "low AS leader")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_skewed_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_skewed_lookup(edges, min_neighbours, ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
