"""Product and reviewer scores.

Intrinsic score of a product, from its review edges (not the stored rating)::

    intrinsic(p) = round(2 ** mean(rating) * log2(1 + sum(helpful)), 2)   (0 without a rated review)

Total score, iterated a fixed number of rounds over strong co-purchase edges
p -> q with weight f, in integer cents so that rounding never depends on the
engine::

    t0(p)     = intrinsic_cents(p)
    t_k+1(p)  = intrinsic_cents(p) + (sum_q f * t_k(q) + W) div (2 * W),   W = sum_q f
                (the added term is 0 when p has no strong out-edge)

This is not PageRank: a product pulls half the weighted mean of the products it
points to, and nothing is conserved.

Reviewer score: the sum over reviews with a known helpful count h of
``0 if h <= 0 else min(cap, log2(1 + h))``, rounded to 6 places.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productgraph.session import reliable_checkpoint, shuffle_partitions, stored


def intrinsic_cents(products: DataFrame, review_edges: DataFrame) -> DataFrame:
    """``(product_id, cents)`` for every product: the intrinsic score times 100."""
    stats = review_edges.groupBy("product_id").agg(
        F.avg("rating").alias("_mean"),
        F.coalesce(F.sum("helpful"), F.lit(0)).alias("_helpful"))
    score = F.round(F.pow(F.lit(2.0), F.col("_mean")) * F.log2(F.lit(1.0) + F.col("_helpful")), 2)
    cents = F.when(F.col("_mean").isNull(), F.lit(0)).otherwise(F.round(score * 100).cast("long"))
    return (products.select("product_id").join(stats, "product_id", "left")
            .select("product_id", F.coalesce(cents, F.lit(0)).cast("long").alias("cents")))


def intrinsic_scores(products: DataFrame, review_edges: DataFrame) -> DataFrame:
    """Review-based quality score of every product."""
    return intrinsic_cents(products, review_edges).select(
        "product_id", (F.col("cents") / 100.0).alias("intrinsic_score"))


HOT_DEGREE_FLOOR = 10_000


def hot_targets(edges: DataFrame, n: int, floor: int = HOT_DEGREE_FLOOR) -> DataFrame:
    """Targets whose in-degree alone would overload one partition.

    A target is hot when it has more than ``max(floor, total / (2n))``
    in-edges, so at most 2n targets qualify: the table is bounded by the
    partition count and is safe to broadcast.
    """
    total = edges.count()
    limit = max(int(floor), total // (2 * n))
    return (edges.groupBy("dst").agg(F.count(F.lit(1)).alias("_deg"))
            .where(F.col("_deg") > F.lit(limit)).select("dst"))


def propagate_cents(intrinsic: DataFrame, strong_edges: DataFrame, iterations: int = 5,
                    damping_num: int = 1, damping_den: int = 2, hot_floor: int = HOT_DEGREE_FLOOR) -> DataFrame:
    """``(product_id, cents)`` after ``iterations`` synchronous rounds.

    The edges are stored first, as they are read four times.  They are
    filtered and hash-partitioned by target once and cached
    (loop-invariant); each round only re-partitions the current scores, which
    has one row per product, and joins them to the cached edges without
    moving an edge.  Targets with a huge in-degree are split off and served by
    a broadcast of their (bounded) scores, so no task holds a hot target's
    edges.  Every round's scores are checkpointed to cut the lineage.
    """
    spark = intrinsic.sparkSession
    n = shuffle_partitions(spark)
    edges = stored(strong_edges.select("src", "dst", F.col("frequency").cast("long").alias("f")))
    hot = F.broadcast(reliable_checkpoint(hot_targets(edges, n, hot_floor)))
    normal = (edges.join(hot, "dst", "left_anti").repartition(n, "dst")
              .persist(StorageLevel.MEMORY_AND_DISK))
    hot_edges = edges.join(hot, "dst", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    base = (intrinsic.select("product_id", F.col("cents").alias("base"))
            .repartition(n, "product_id").persist(StorageLevel.MEMORY_AND_DISK))
    scores = reliable_checkpoint(base.select("product_id", F.col("base").alias("t")))
    two_a, b = 2 * damping_num, damping_den
    for _ in range(int(iterations)):
        current = scores.repartition(n, "product_id").select(F.col("product_id").alias("dst"), "t")
        hot_scores = F.broadcast(current.join(hot, "dst", "left_semi"))
        pulled = (normal.join(current, "dst").unionByName(hot_edges.join(hot_scores, "dst"))
                  .groupBy("src")
                  .agg(F.sum(F.col("f") * F.col("t")).alias("_num"), F.sum("f").alias("_w")))
        added = F.expr(f"({two_a} * _num + {b} * _w) div ({2 * b} * _w)")
        nxt = (base.join(pulled, base["product_id"] == pulled["src"], "left")
               .select("product_id", (F.col("base") + F.coalesce(added, F.lit(0))).cast("long").alias("t")))
        scores = reliable_checkpoint(nxt)
    normal.unpersist()
    hot_edges.unpersist()
    base.unpersist()
    return scores.select("product_id", F.col("t").alias("cents"))


def product_scores(products: DataFrame, review_edges: DataFrame, strong_edges: DataFrame,
                   iterations: int = 5) -> DataFrame:
    """``(product_id, intrinsic_score, total_score)`` for every product."""
    intrinsic = reliable_checkpoint(intrinsic_cents(products, review_edges))
    total = propagate_cents(intrinsic, strong_edges, iterations)
    return (intrinsic.join(total.withColumnRenamed("cents", "t"), "product_id")
            .select("product_id", (F.col("cents") / 100.0).alias("intrinsic_score"),
                    (F.col("t") / 100.0).alias("total_score")))


def reviewer_scores(review_edges: DataFrame, cap: float = 5.0) -> DataFrame:
    """Sum of capped log-helpfulness per reviewer, over reviews with a known helpful count.

    NULL helpful rows are filtered first (``least`` would skip the NULL and
    score the full cap).  A plain ``sum`` lets Spark combine map-side, so the
    hot reviewer is aggregated in every partition before the shuffle.
    """
    h = F.col("helpful")
    term = F.when(h <= 0, F.lit(0.0)).otherwise(F.least(F.lit(float(cap)), F.log2(F.lit(1.0) + h)))
    return (review_edges.where(h.isNotNull()).groupBy("customer_id")
            .agg(F.round(F.sum(term), 6).alias("score")))
