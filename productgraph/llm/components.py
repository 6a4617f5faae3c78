"""Connected components of a graph of links, by alternating large and small stars.

Each round hangs every node's neighbours on its smallest one; the links become
one star for each component after a number of rounds that grows with the
logarithm of the longest path.  A node's links are never gathered in one place:
the smallest neighbour is an aggregate, joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productgraph.session import dropped_shuffles


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns a and b).

    Rounds are stored in ``folder``.  Nodes whose only link is to themselves aren't returned.
    """
    spark = links.sparkSession

    def stored(stars: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        with dropped_shuffles(spark):
            stars.distinct().write.parquet(f"{folder}/{name}")
        stars = spark.read.parquet(f"{folder}/{name}")
        return stars, tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now, before = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    step = 0
    while True:
        step += 1
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now, state = stored(small.union(low.select("a", "low")), str(step))
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
