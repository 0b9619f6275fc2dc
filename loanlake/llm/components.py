"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b); a component is its smallest node.

    Alternating star contraction: each round links all larger neighbours of a node to its
    smallest one, then all smaller ones, until nothing changes.  Components turn into
    stars in a number of rounds that grows with the logarithm of their size, and a round
    never has more links than the last.  Minima are taken before the shuffle, so a node
    with very many links doesn't meet them all in one task.
    """
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select("b", "low").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = materialize(small.union(low.select("a", F.col("low").alias("b"))).distinct())
        state = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
