"""Total scores after a change, recomputed only where the change reaches.

A product's score after round k depends on its own reviews and on the scores
that its co-purchase targets had after round k - 1.  With the scores of every
round at hand, a changed link or review can only alter the products that lead to
it in at most as many steps as there are rounds; all others keep their scores.
The result equals scoring the whole graph anew, to the cent.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productgraph import schemas
from productgraph.operators.scoring import hot_targets
from productgraph.session import reliable_checkpoint, shuffle_partitions


def changed_sources(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products (``src``) with a pair that only one of two weight tables has, or has with another frequency."""
    columns = ["src", "dst", "frequency"]
    return (before.select(*columns).unionByName(after.select(*columns)).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("_sides")).where("_sides = 1").select("src").distinct())


def rescore(rounds: DataFrame | None, intrinsic: DataFrame, strong_edges: DataFrame, touched: DataFrame | None = None,
            iterations: int = 5) -> DataFrame:
    """``(product_id, rounds)``: each product's cents before the first round and after every one.

    ``rounds`` is what an earlier call returned, or None to score all products.
    ``intrinsic`` (product_id, cents) and ``strong_edges`` (src, dst, frequency)
    state the graph as it is now; ``touched`` (src) names the products whose strong
    pairs changed since.  Products missing from ``intrinsic`` go.

    Edges into a very popular product are served by a broadcast of its score, and
    at most two such products exist for each shuffle partition.
    """
    everything = rounds is None
    if everything:
        rounds = intrinsic.sparkSession.createDataFrame([], schemas.SCORE_ROUNDS)
    hot = F.broadcast(reliable_checkpoint(
        hot_targets(strong_edges, shuffle_partitions(intrinsic.sparkSession)).withColumn("_hot", F.lit(True))))
    edges = (strong_edges.select("src", "dst", F.col("frequency").alias("f")).join(hot, "dst", "left")
             .persist(StorageLevel.MEMORY_AND_DISK))
    state = (intrinsic.select("product_id", F.col("cents").alias("base")).join(rounds, "product_id", "left")
             .persist(StorageLevel.MEMORY_AND_DISK))

    def reaching(links: DataFrame, values: DataFrame) -> DataFrame:
        """``links`` with the value (product_id, t) of their target, where it has one."""
        values = values.select(F.col("product_id").alias("dst"), "t")
        popular = F.broadcast(values.join(hot, "dst", "left_semi").select("dst", "t"))
        return (links.where("_hot IS NULL").join(values, "dst")
                .unionByName(links.where("_hot").join(popular, "dst")))

    moved = reliable_checkpoint(state.where(~F.col("base").eqNullSafe(F.get("rounds", F.lit(0))))
                                .select("product_id", F.col("base").alias("t")))
    changes = [moved.withColumn("k", F.lit(0))]
    if not everything:
        always = reliable_checkpoint(touched.select(F.col("src").alias("product_id"))
                                     .unionByName(moved.select("product_id")).distinct())
    for k in range(1, iterations + 1):
        if everything:
            due, links, before = state, edges, moved
        else:
            ids = always.unionByName(reaching(edges, moved).select(F.col("src").alias("product_id"))).distinct()
            due = state.join(ids, "product_id", "left_semi")
            links = edges.join(ids.withColumnRenamed("product_id", "src"), "src", "left_semi")
            before = (state.join(moved, "product_id", "left")
                      .select("product_id", F.coalesce("t", F.get("rounds", F.lit(k - 1))).alias("t")))
        pulled = (reaching(links, before).groupBy(F.col("src").alias("product_id"))
                  .agg(F.sum(F.col("f") * F.col("t")).alias("_pull"), F.sum("f").alias("_weight")))
        half_mean = F.expr("(_pull + _weight) div (2 * _weight)")       # rounded half up
        moved = reliable_checkpoint(
            due.join(pulled, "product_id", "left")
            .withColumn("t", F.col("base") + F.coalesce(half_mean, F.lit(0)))
            .where(~F.col("t").eqNullSafe(F.get("rounds", F.lit(k)))).select("product_id", "t"))
        changes.append(moved.withColumn("k", F.lit(k)))
    new = (reduce(DataFrame.unionByName, changes).groupBy("product_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("k", "t"))).alias("_new")))    # one entry a round at most
    result = reliable_checkpoint(state.join(new, "product_id", "left").select(
        "product_id", F.transform(F.sequence(F.lit(0), F.lit(iterations)),
                                  lambda k: F.coalesce(F.try_element_at("_new", k), F.get("rounds", k))).alias("rounds")))
    edges.unpersist()
    state.unpersist()
    return result
