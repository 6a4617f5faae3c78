"""Catalog, graph and scoring jobs over a folder of staged tables.

Every function takes ``(spark, tables_dir)``, reads the whole staged tables
under ``tables_dir`` and returns the answer as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from productgraph import schemas
from productgraph.operators import affinity, audit, scoring
from productgraph.operators import graph as g
from productgraph.operators.requests import for_route, resolve_products
from productgraph.plans.graph import CatalogGraph
from productgraph.session import job_dir
from productgraph.sources.storage import is_complete, read_stored, write_keyed
from productgraph.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> CatalogGraph:
    return CatalogGraph.from_dir(spark, tables_dir)


# Graph edges and vertices -------------------------------------------------

def link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).group_links


def link_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).category_links


def link_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).review_edges


def link_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).similar_edges


def normalize_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.normalize_review_dates(_graph(spark, tables_dir).tables.reviews)


def copurchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).copurchase_weights


def strong_copurchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).strong_edges


def copurchase_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return g.copurchase_changes(graph.tables.copurchase_edges, graph.products)


def entity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _graph(spark, tables_dir).tables
    return g.entity_vertices(t.group_members, t.category_members, t.reviews)


# Scores --------------------------------------------------------------------

def intrinsic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return scoring.intrinsic_scores(graph.products, graph.review_edges)


def propagate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).scores


def _reviewer_scores_path(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    """Where the stored graph of these tables has its reviewer scores."""
    return f"{out_dir or job_dir(spark, 'catalog_graph', tables_dir)}/reviewer_scores"


def reviewer_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all reviewers anew and replace the stored reviewer scores."""
    path = _reviewer_scores_path(spark, tables_dir, out_dir)
    write_keyed(_graph(spark, tables_dir).reviewer_scores, path, ["customer_id"])
    return read_stored(spark, path, schemas.REVIEWER_SCORES)


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return affinity.category_affinity(graph.copurchase_weights, graph.category_links)


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.product_bundles(_graph(spark, tables_dir).strong_edges)


# Catalog pages --------------------------------------------------------------


# Product pages ----------------------------------------------------------------

def _product_requests(graph: CatalogGraph) -> DataFrame:
    return resolve_products(for_route(graph.tables.api_requests, "product"), graph.products)


# Reviewer pages -----------------------------------------------------------------


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = _graph(spark, tables_dir)
    return audit.graph_counts(graph.products, graph.copurchase_weights, graph.strong_edges, graph.review_edges,
                  graph.reviewer_scores)
