"""Catalog request rows: route selection, sort choice and product resolution.

Requests are answered as batches: every lookup key is a table column, and per
key limits and pages apply to each request row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort keys a catalog page accepts; anything else means total_score.
PAGE_SORT_KEYS = ("total_score", "title", "avg_rating", "salesrank")
# Review orders a product page accepts; anything else means helpful_desc.
REVIEW_ORDERS = ("helpful_asc", "helpful_desc", "rating_asc", "rating_desc", "date_asc", "date_desc")


def for_route(api_requests: DataFrame, route: str) -> DataFrame:
    return api_requests.where(F.col("route") == F.lit(route))


def page_sort_key(sort_by: Column) -> Column:
    return F.when(sort_by.isin(*PAGE_SORT_KEYS), sort_by).otherwise(F.lit("total_score"))


def page_ascending(sort_order: Column) -> Column:
    return F.coalesce(sort_order == F.lit("ASC"), F.lit(False))


def review_order(sort_by: Column) -> Column:
    return F.when(sort_by.isin(*REVIEW_ORDERS), sort_by).otherwise(F.lit("helpful_desc"))


def page_count(total: Column, per_page: Column) -> Column:
    """ceil(total / per_page); NULL for a non-positive page size."""
    size = per_page.cast("long")
    return F.when(size > 0, F.floor((total.cast("long") + size - 1) / size).cast("long"))


def resolve_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests whose ``arg`` is a catalog ASIN (exact text), with the product id."""
    asins = products.select(F.col("asin").alias("arg"), "product_id").where(F.col("arg").isNotNull())
    return requests.join(asins, "arg", "inner")
