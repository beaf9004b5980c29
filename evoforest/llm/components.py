"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
        edges.select("lo", "hi"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    smaller = (edges.join(least, "hi").where("lo > least")
               .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return smaller.unionAll(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has columns ``hi`` and ``lo`` with ``hi > lo``. Returns one row ``(node, root)``
    for every node that is not itself the smallest of its component. Alternates large-star
    and small-star steps, whose number grows with the logarithm of the graph's size; edges
    never outnumber those of the input, and each round is checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
