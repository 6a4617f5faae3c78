"""Load audit counts of a built graph, as (metric, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productgraph.operators.reviewers import scorable_reviews


def graph_counts(products: DataFrame, weights: DataFrame, strong_edges: DataFrame, review_edges: DataFrame,
                 reviewer_scores: DataFrame) -> DataFrame:
    """products, co-purchase edges, strong sources, scorable and scored reviewers."""
    def metric(name: str, df: DataFrame, value: F.Column) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")

    return (metric("products", products, F.count(F.lit(1)))
            .unionByName(metric("copurchase_edges", weights, F.count(F.lit(1))))
            .unionByName(metric("strong_sources", strong_edges.select("src").distinct(), F.count(F.lit(1))))
            .unionByName(metric("scorable_reviewers",
                                scorable_reviews(review_edges).select("customer_id").distinct(),
                                F.count(F.lit(1))))
            .unionByName(metric("scored_reviewers", reviewer_scores, F.count(F.lit(1)))))
