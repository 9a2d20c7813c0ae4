"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``, ``b``: the least
    node that links lead to. Nodes without links, links to oneself and nulls are
    left out. The first pass reads ``links`` more than once, so hand in written ones.

    In each pass every node points its neighbours to the least node among them
    and itself, first the greater neighbours, then the others. Chains shorten by
    a constant factor, so passes grow with the logarithm of the longest chain. A
    node with very many links is one row for each task in the sums, and its links
    are joined with a written table, where Spark can split a hot key.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = links.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    while True:
        both = links.union(links.select("b", "a"))
        ends = both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        ends = ends.select("a", "low", "high", F.least("low", "a").alias("least")).checkpoint()
        # Done when every node has greater neighbours only, or a single lesser one.
        if ends.where("low < a and low <> high").isEmpty():
            return ends.select(F.col("a").alias("node"), F.col("least").alias("root"))
        # Greater neighbours go to the least one.
        outward = both.join(ends.select("a", "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).checkpoint()
        # Each node's lesser neighbours, and the node, go to the least of them.
        down = outward.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        inward = outward.join(down, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = inward.where("a <> b").distinct().checkpoint()
