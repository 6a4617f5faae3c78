"""Streaming jobs equal their batch answers, and a rerun neither loses nor double-counts rows."""

from pyspark.sql import functions as F

from productgraph.operators.graph import link_reviews
from productgraph.operators.ranking import top_k_within
from productgraph.sources.tables import read_table
from productgraph.streaming import jobs


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_review_counts(spark, small_dir, tmp_path):
    reviews = read_table(spark, small_dir, "product_reviews")
    products = read_table(spark, small_dir, "catalog_products")
    want = (reviews.join(products.select("product_id"), "product_id", "left_semi").groupBy("product_id")
            .agg(F.count(F.lit(1)), F.count("rating"), F.coalesce(F.sum("rating"), F.lit(0)).cast("long"),
                 F.coalesce(F.sum("helpful"), F.lit(0)).cast("long")))
    out = str(tmp_path / "reviews")
    first = as_set(jobs.streaming_review_counts(spark, small_dir, out))
    assert first == as_set(want)
    assert as_set(jobs.streaming_review_counts(spark, small_dir, out)) == first


def test_request_counts(spark, small_dir, tmp_path):
    req = read_table(spark, small_dir, "api_requests")
    want = (req.groupBy("route", F.date_trunc("hour", "requested_at").alias("hour"))
            .agg(F.count(F.lit(1)), F.sum(F.when(F.col("page") < 1, 1).otherwise(0)).cast("long")))
    assert as_set(jobs.streaming_request_counts(spark, small_dir, str(tmp_path / "req"))) == as_set(want)


def test_trending_daily(spark, small_dir, tmp_path):
    edges = link_reviews(read_table(spark, small_dir, "product_reviews"),
                         read_table(spark, small_dir, "catalog_products"))
    counts = (edges.where(F.col("review_date").isNotNull())
              .groupBy("review_date", "product_id").agg(F.count(F.lit(1)).alias("review_count")))
    want = top_k_within(counts, ["review_date"], [F.col("review_count").desc(), F.col("product_id").asc()], 10)
    want = want.select("review_date", F.col("rank").cast("int"), "product_id", "review_count")
    assert as_set(jobs.streaming_trending_daily(spark, small_dir, str(tmp_path / "daily"))) == as_set(want)


def test_review_counts_over_many_batches(spark, small_dir, tmp_path, monkeypatch):
    """Four input files read one per micro-batch: every key ends at its newest running value."""
    tables = tmp_path / "tables"
    reviews = read_table(spark, small_dir, "product_reviews")
    products = read_table(spark, small_dir, "catalog_products")
    products.write.parquet(str(tables / "catalog_products.parquet"))
    reviews.repartition(4).write.parquet(str(tables / "product_reviews.parquet"))
    monkeypatch.setattr(jobs, "MAX_FILES_PER_TRIGGER", 1)
    want = (reviews.join(products.select("product_id"), "product_id", "left_semi").groupBy("product_id")
            .agg(F.count(F.lit(1)), F.count("rating"), F.coalesce(F.sum("rating"), F.lit(0)).cast("long"),
                 F.coalesce(F.sum("helpful"), F.lit(0)).cast("long")))
    out = str(tmp_path / "out")
    got = jobs.streaming_review_counts(spark, str(tables), out)
    assert as_set(got) == as_set(want)
    assert spark.read.parquet(out + "/changes").select("batch").distinct().count() == 4
