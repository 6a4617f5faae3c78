"""Lookups in a stored graph: the answers of the staged tables, from only the files that may hold them."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from productgraph.plans import ingest, lookups, queries
from productgraph.plans.graph import CatalogGraph


@pytest.fixture(scope="module")
def graph(spark, data_root):
    return CatalogGraph.from_dir(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def graph_dir(spark, graph, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("graph") / "stored")
    ingest.store_graph(graph, root)
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def scan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_products_by_asin(spark, graph, graph_dir):
    asins = [r.asin for r in graph.products.where("asin IS NOT NULL").orderBy(F.xxhash64("asin")).limit(3).collect()]
    found = lookups.products_by_asin(spark, graph_dir, [*asins, "no such product"])
    expected = graph.products.where(F.col("asin").isin(asins)).join(graph.scores, "product_id")
    assert rows(found.select("product_id", "asin", "total_score")) == rows(expected.select("product_id", "asin", "total_score"))
    assert lookups.products_by_asin(spark, graph_dir, []).count() == 0


def test_reviews_by_customer(spark, graph, graph_dir):
    busiest = graph.review_edges.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    found = lookups.reviews_by_customer(spark, graph_dir, [busiest])
    expected = graph.review_edges.where(F.col("customer_id") == busiest).select(*found.columns)
    assert rows(found) == rows(expected) != []


def test_windows_within_and_across_years(spark, graph, graph_dir):
    for start, end in ((dt.date(2004, 12, 20), dt.date(2005, 1, 10)), (dt.date(2003, 5, 1), dt.date(2003, 5, 1)),
                       (dt.date(2005, 2, 1), dt.date(2005, 1, 1))):
        found = lookups.reviews_between(spark, graph_dir, start, end)
        expected = graph.review_edges.where(F.col("review_date").between(F.lit(start), F.lit(end))).select(*found.columns)
        assert rows(found) == rows(expected)


def test_undated_reviews_are_stored(spark, graph, graph_dir):
    assert spark.read.parquet(f"{graph_dir}/reviews").count() == graph.review_edges.count()


def test_scans_skip_years_and_row_groups(spark, graph_dir):
    window = lookups.reviews_between(spark, graph_dir, dt.date(2004, 3, 1), dt.date(2004, 4, 1))
    assert "PartitionFilters: [isnotnull(review_year" in scan(window)
    files = [r.file for r in window.select(F.input_file_name().alias("file")).distinct().collect()]
    years = {file.split("review_year=")[1].split("/")[0] for file in files}
    assert years == {"2004"}
    assert "PushedFilters: [In(asin, [a,b])" in scan(lookups.products_by_asin(spark, graph_dir, ["a", "b"]))
    for table, column in (("products/*.parquet", "asin"), ("reviews/*/*.parquet", "customer_id")):
        chunks = duckdb.sql(f"""
            SELECT bloom_filter_offset, dictionary_page_offset FROM parquet_metadata('{graph_dir}/{table}')
            WHERE path_in_schema = '{column}'""").fetchall()
        # A row group of few values lists them in a dictionary, which serves as well.
        assert chunks and all(bloom is not None or dictionary is not None for bloom, dictionary in chunks)
        assert column != "asin" or all(bloom is not None for bloom, _ in chunks)
