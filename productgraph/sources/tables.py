"""Staged catalog tables, read lazily under declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from productgraph import schemas
from productgraph.session import job_dir
from productgraph.sources.storage import input_fingerprint


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def snapshot_dir(spark: SparkSession, job: str, tables_dir: str, tables: tuple[str, ...]) -> str:
    """Output folder of ``job`` for the current files of ``tables``: new files give a new folder."""
    digest = input_fingerprint(spark, [table_path(tables_dir, t) for t in tables])
    return f"{job_dir(spark, job, tables_dir)}/{digest}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class CatalogTables:
    """The staged inputs of the catalog, as the load jobs receive them."""

    products: DataFrame
    group_members: DataFrame
    category_members: DataFrame
    similar_links: DataFrame
    reviews: DataFrame
    copurchase_edges: DataFrame
    raw_lines: DataFrame
    search_queries: DataFrame
    api_requests: DataFrame


def load_catalog_tables(spark: SparkSession, root: str) -> CatalogTables:
    """All staged tables under ``root``; nothing is read until an action runs."""
    return CatalogTables(
        products=read_table(spark, root, "catalog_products"),
        group_members=read_table(spark, root, "group_members"),
        category_members=read_table(spark, root, "category_members"),
        similar_links=read_table(spark, root, "similar_links"),
        reviews=read_table(spark, root, "product_reviews"),
        copurchase_edges=read_table(spark, root, "copurchase_edges"),
        raw_lines=read_table(spark, root, "raw_lines"),
        search_queries=read_table(spark, root, "search_queries"),
        api_requests=read_table(spark, root, "api_requests"),
    )
