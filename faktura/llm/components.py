"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faktura.operators.ordered import ensure_checkpoint_dir


def smallest_connected(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``i - j`` reach."""
    lowest = np.arange(n)
    while True:
        least = np.minimum(lowest[i], lowest[j])
        after = lowest.copy()
        np.minimum.at(after, i, least)
        np.minimum.at(after, j, least)
        after = after[after]
        if (after == lowest).all():
            return lowest
        lowest = after


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs on one parent that itself hangs on none."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``; the component is
    its smallest node.

    Large-star and small-star steps take turns: each node's neighbours are hung
    on the smallest one nearby until all hang on their component's smallest.
    The number of rounds grows with the logarithm of the longest chain. Links
    never leave the cluster, and each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct().checkpoint()
    )
    while not _is_star_forest(edges):
        both = edges.select(F.explode(F.array(
            F.struct(F.col("child").alias("node"), F.col("parent").alias("near")),
            F.struct(F.col("parent").alias("node"), F.col("child").alias("near")))).alias("e")).select("e.*")
        lowest = both.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(lowest, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct(F.col("near").alias("child"), F.col("low").alias("parent")),
            F.struct(F.col("node").alias("child"), F.col("low").alias("parent")))).alias("e")).select("e.*")
        edges = small.where("child <> parent").distinct().checkpoint()
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
