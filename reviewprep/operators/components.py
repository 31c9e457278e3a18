"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the number of edges, and a chain of n nodes takes about log n iterations. Neighbours
are only aggregated to their minimum, so a high-degree node's edges are not collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.joins import JoinSide, join
from reviewprep.scratch import IterationStager


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to the minimum node of its component, the ``root``.

    ``edges`` has two columns of the same orderable type. Roots themselves are not listed.
    """
    src, dst = F.col("one"), F.col("other")
    oriented_edges = (
        edges.toDF("one", "other")
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
    )
    stager = IterationStager("links")
    while True:
        # Staged tables, unlike checkpoints, also reset the optimizer's size estimates, which
        # would otherwise be squared by every join.
        oriented_edges = stager.stage(oriented_edges.distinct())
        neighbour_stats = JoinSide.computed(_summarize_neighbours(oriented_edges))
        if neighbour_stats.frame.filter("unsettled").isEmpty():
            return oriented_edges.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
        oriented_edges = _small_star(_large_star(oriented_edges, neighbour_stats))


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, with its minimum neighbour as ``lowest``.

    A node is ``unsettled`` if it has any other neighbour. When no such node remains, the algorithm
    has converged and every component is a star centred on its root.
    """
    endpoints = edges.select(
        F.col("high").alias("node"), F.col("low").alias("lower")
    ).unionByName(edges.select(F.col("low").alias("node")), allowMissingColumns=True)
    return (
        endpoints.groupBy("node")
        .agg(F.min("lower").alias("lowest"), (F.count("*") > 1).alias("unsettled"))
        .filter(F.col("lowest").isNotNull())
    )


def _large_star(edges: DataFrame, neighbour_stats: JoinSide) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join(
        edges.withColumnRenamed("low", "node"), neighbour_stats, ["node"], "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = JoinSide.computed(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join(edges, min_neighbours, ["high"], "left").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
