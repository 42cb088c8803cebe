"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
flattens long chains in a few iterations and never increases the edge count. Each step is an aggregation
and a join, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.operators.skew import join_salted
from larkhouse.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges = materialize(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS points), (root AS id, false AS points)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("count(*) > 1 AND any(points) AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one. Salted, as a giant component's root is a hot key."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_salted(edges, min_neighbours, "root", "node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return edges.join(_get_min_neighbours(edges), "node").selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
