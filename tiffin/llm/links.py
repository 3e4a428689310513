"""Clustering of near duplicates into connected components, using the edges emitted by tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup_join


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return each node's smallest reachable node.

    Tasks emit these roots instead of their edges, so a cluster of duplicates yields one row per member.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_component_ids(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from each row via ``edges``, including its own."""
    components = connected_components(edges).select(
        col("node").alias(id_column), "root"
    )
    labelled = lookup_join(df, components, [id_column], "left")
    return labelled.withColumn("component_id", coalesce("root", id_column)).drop("root")
