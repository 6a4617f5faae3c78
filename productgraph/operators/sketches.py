"""Approximate aggregates: distinct reviewers, helpful-vote quantiles, heavy co-purchase targets.

All are single aggregates with map-side partial state (HyperLogLog++ registers,
quantile summaries, partial counts), so skewed groups are combined in every
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000   # rank error about 1 / accuracy of the row count


def _group_reviews(review_edges: DataFrame, group_links: DataFrame) -> DataFrame:
    return review_edges.join(group_links.select("product_id", "group_name").distinct(), "product_id")


def approx_distinct_reviewers(review_edges: DataFrame, group_links: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per group; groups without reviews report 0."""
    counts = (_group_reviews(review_edges, group_links).groupBy("group_name")
              .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("reviewers")))
    groups = group_links.select("group_name").distinct()
    return (groups.join(counts, "group_name", "left")
            .select("group_name", F.coalesce("reviewers", F.lit(0)).cast("long").alias("reviewers")))


def approx_helpful_quantiles(review_edges: DataFrame, group_links: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of helpful votes per group (known counts only)."""
    rated = _group_reviews(review_edges.where(F.col("helpful").isNotNull()), group_links)
    q = F.percentile_approx("helpful", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rated.groupBy("group_name").agg(q.alias("_q"))
            .select("group_name", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def top_copurchase_targets(copurchase_edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Co-purchase targets that at least ``share`` of all rows name, with their row counts.

    At most ``1 / share`` targets can be so heavy.  Counts are exact (a
    combinable count per target), which meets any error bound.
    """
    least = copurchase_edges.count() * share
    counts = copurchase_edges.groupBy("dst").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= F.lit(least))
