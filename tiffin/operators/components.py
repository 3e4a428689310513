"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows only polylogarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tiffin.operators.joins import lookup_join
from tiffin.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, ``root``. The roots themselves are excluded.

    ``edges`` has two columns of the same type. Edge direction, duplicates and self-loops are ignored.
    """
    endpoints = edges.toDF("a", "b").filter("a <> b")
    directed_edges = materialize(
        endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()
