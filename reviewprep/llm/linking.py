"""Merge task-local edges into corpus-wide connected components without materializing all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.components import component_roots
from reviewprep.scratch import stage


class UnionFind:
    """Task-local union-find, which lets a task emit at most one edge per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes ``src[i]`` and ``dst[i]``."""
        while (roots_differ := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[roots_differ]]
            dst = self.roots[dst[roots_differ]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def min_per_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``least`` value in its connected component.

    ``nodes_df`` has the columns ``node`` and ``least``; ``edges_df`` has two node columns. Nodes
    without edges are omitted. Both join sides are materialized first so that adaptive query
    execution can split a large, skewed component across many tasks.
    """
    members_df = component_roots(edges_df)
    roots_df = members_df.select(F.col("root").alias("node"), "root").distinct()
    members_df = stage(
        members_df.unionByName(roots_df).join(nodes_df, "node"), "members"
    )
    min_df = stage(
        members_df.groupBy("root").agg(F.min("least").alias("least")), "components"
    )
    return (
        members_df.select("node", "root").join(min_df, "root").select("node", "least")
    )
