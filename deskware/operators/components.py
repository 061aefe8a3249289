"""Connected components by alternating star contraction.

Each round points every node at the smallest node it can see, first from its
larger neighbours, then from its smaller ones, so chains halve instead of
shrinking by one hop.  Rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware.sources.tables import stored


def _point_larger(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node points at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Every node, and all nodes below it, point at the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    below = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge to another.

    ``edges`` has two columns of one type; direction and repeats don't matter,
    rows with a NULL or with equal ends are ignored.  Nodes without a row in
    the result are components of their own.  Each round is written to the
    shared scratch folder, so a lost executor never repeats earlier rounds.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct(), "components")
    seen = None
    while True:
        mark = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen, now = mark, stored(_point_smaller(_point_larger(now)), "components")
