"""Approximate aggregate jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from productgraph.operators import sketches
from productgraph.plans.graph import CatalogGraph


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = CatalogGraph.from_dir(spark, tables_dir)
    return sketches.approx_distinct_reviewers(graph.review_edges, graph.group_links)


def approx_helpful_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = CatalogGraph.from_dir(spark, tables_dir)
    return sketches.approx_helpful_quantiles(graph.review_edges, graph.group_links)


def approx_top_copurchase_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = CatalogGraph.from_dir(spark, tables_dir)
    return sketches.top_copurchase_targets(graph.tables.copurchase_edges)
