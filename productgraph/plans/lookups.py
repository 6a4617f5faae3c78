"""Answers for single products, reviewers and date windows from a stored graph.

`productgraph.plans.ingest.build_catalog_graph` stores the graph; these functions
take its folder.  They scan only what may hold the answer: a year of reviews is a
folder, and bloom filters tell which row groups may hold an ASIN or a customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph import schemas
from productgraph.operators import trends
from productgraph.sources.storage import read_stored


def _scores(spark: SparkSession, graph_dir: str) -> DataFrame:
    return read_stored(spark, f"{graph_dir}/product_scores", schemas.PRODUCT_SCORES)


def products_by_asin(spark: SparkSession, graph_dir: str, asins: Sequence[str]) -> DataFrame:
    """The stored products with any of ``asins``, and their total scores."""
    found = read_stored(spark, f"{graph_dir}/products").where(F.col("asin").isin(list(asins)))
    return found.join(_scores(spark, graph_dir).select("product_id", "total_score"), "product_id", "left")


def reviews_by_customer(spark: SparkSession, graph_dir: str, customer_ids: Sequence[str]) -> DataFrame:
    """All stored reviews by any of ``customer_ids``; repeated reviews stay."""
    return read_stored(spark, f"{graph_dir}/reviews").where(F.col("customer_id").isin(list(customer_ids))).drop("review_year")


def reviews_between(spark: SparkSession, graph_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """The stored reviews dated in [start, end]; folders of other years aren't read."""
    return (read_stored(spark, f"{graph_dir}/reviews")
            .where(F.col("review_year").between(start.year, end.year) & F.col("review_date").between(F.lit(start), F.lit(end)))
            .drop("review_year"))


def trending_between(spark: SparkSession, graph_dir: str, start: dt.date = trends.TRENDING_START,
                     end: dt.date = trends.TRENDING_END, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed products in [start, end], as `trends.trending_products` ranks them."""
    return trends.trending_products(reviews_between(spark, graph_dir, start, end), read_stored(spark, f"{graph_dir}/products"),
                                    _scores(spark, graph_dir), start, end, k)
