"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which Spark partially aggregates before the shuffle, and a join, whose skewed keys
Spark splits. No task collects a node's adjacency list. Even a long chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its smallest reachable `root`, given edges with `node` > `root`. Root nodes have no row."""
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a root has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) and count(*) > 1 as inner_node"))
        .filter("inner_node")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = edges.withColumnRenamed("root", "via").join(min_neighbours, "via", "left")
    return joined.selectExpr("node", "coalesce(smallest, via) as root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "node"
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    ).distinct()
