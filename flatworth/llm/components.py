"""Local and distributed connected components for document graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatworth.llm.scratch import materialize, materialize_for_join


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the updated `roots` (smallest node in each node's component) after adding edges from `left` to `right`."""
    roots = roots.copy() if len(left) else roots
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges from `id` to a smaller `root`, map each non-root `id` to its component's smallest id, as `root`.

    In each iteration, every node takes its smallest neighbour as its parent and is relinked to its grandparent, and its
    other edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). The iteration count is logarithmic
    in the path length. Minima are partially aggregated before the shuffle, and adjacency lists are never collected.
    """
    node, neighbour = F.col("id"), F.col("root")
    edges_df = edges_df.select(node, neighbour).filter(node != neighbour)
    while True:
        parents_df = materialize_for_join(
            edges_df.groupBy(node).agg(F.min(neighbour).alias("root"))
        )
        joined_df = edges_df.join(parents_df.toDF("id", "parent"), "id").join(
            parents_df.toDF("root", "far"), "root", "left"
        )
        parent = F.col("parent")
        neighbour_parent = F.coalesce("far", neighbour)
        observation = Observation()
        rewired_df = joined_df.observe(
            observation,
            F.count_if((parent != neighbour) | (neighbour_parent != neighbour)).alias(
                "moves"
            ),
        ).select(
            F.when(parent == neighbour, node)
            .otherwise(F.greatest(parent, neighbour_parent))
            .alias("id"),
            F.least(parent, neighbour_parent).alias("root"),
        )
        edges_df = materialize(rewired_df.filter(node != neighbour))
        if not observation.get["moves"]:
            return parents_df
