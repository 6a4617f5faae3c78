"""Streaming aggregates with checkpointed progress and restart-safe results.

Each job reads a staged table as a file stream and aggregates in ``update``
mode, so a micro-batch emits only the keys it touched, each with its full
running value.  Those rows are logged under the batch id (``batch=<e>``), so
a batch costs what it changed, never a rewrite of the whole result.  Offsets
and aggregate state live in the checkpoint folder, so a restart resumes where
it stopped; a batch replayed after a crash overwrites its own folder with the
same rows, so nothing is lost or counted twice.  The answer is the row of the
newest batch for every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productgraph import schemas
from productgraph.functions.dates import parse_review_date
from productgraph.operators.graph import product_ids
from productgraph.operators.ranking import top_k_within
from productgraph.session import job_dir
from productgraph.sources.storage import path_exists
from productgraph.sources.tables import read_table

MAX_FILES_PER_TRIGGER = 100


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a file stream under its declared schema.

    The path is given as a glob naming just that table, which the file source
    accepts for a single file as well as for a folder of files.
    """
    return (spark.readStream.schema(schemas.INPUT_TABLES[name])
            .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
            .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]"))


def _record_changes(root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        # Only the keys this micro-batch touched, under its own batch id; a replay overwrites the same folder.
        batch.write.mode("overwrite").parquet(f"{root}/batch={epoch}")
    return write


def run_to_completion(aggregated: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Process all available input, then return the newest row of every key."""
    spark = aggregated.sparkSession
    changes = f"{root}/changes"
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(_record_changes(changes))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, changes):
        return spark.createDataFrame([], aggregated.schema)
    values = [c for c in aggregated.columns if c not in keys]
    logged_schema = T.StructType(aggregated.schema.fields + [T.StructField("batch", T.LongType())])
    logged = spark.read.schema(logged_schema).parquet(changes)
    newest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _linked_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = product_ids(read_table(spark, tables_dir, "catalog_products"))
    return stream_table(spark, tables_dir, "product_reviews").join(products, "product_id", "left_semi")


def streaming_review_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running review count, rated count, rating sum and helpful sum per catalog product."""
    root = out_dir or job_dir(spark, "streaming_review_counts", tables_dir)
    counts = (_linked_review_stream(spark, tables_dir).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("review_count"), F.count("rating").alias("rated_count"),
                   F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("rating_sum"),
                   F.coalesce(F.sum("helpful"), F.lit(0)).cast("long").alias("helpful_sum")))
    return run_to_completion(counts, root, ["product_id"]).select(
        "product_id", "review_count", "rated_count", "rating_sum", "helpful_sum")


LATE_REQUESTS = "3 days"


def streaming_request_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests and bad-page requests per route and UTC hour; rows up to three days late still count."""
    root = out_dir or job_dir(spark, "streaming_request_counts", tables_dir)
    hourly = (stream_table(spark, tables_dir, "api_requests")
              .withWatermark("requested_at", LATE_REQUESTS)
              .groupBy("route", F.window("requested_at", "1 hour").alias("_w"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.sum(F.when(F.col("page") < 1, 1).otherwise(0)).cast("long").alias("bad_page"))
              .select("route", F.col("_w.start").alias("hour"), "requests", "bad_page"))
    return run_to_completion(hourly, root, ["route", "hour"]).select("route", "hour", "requests", "bad_page")


def streaming_trending_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             k: int = 10) -> DataFrame:
    """Per review day, the ``k`` products with most linked reviews, ties by product id.

    The stream keeps per (day, product) counts; the daily top k is a bounded
    top-k over the stored counts.
    """
    root = out_dir or job_dir(spark, "streaming_trending_daily", tables_dir)
    daily = (_linked_review_stream(spark, tables_dir)
             .select("product_id", parse_review_date(F.col("review_date")).alias("review_date"))
             .where(F.col("review_date").isNotNull())
             .groupBy("review_date", "product_id").agg(F.count(F.lit(1)).alias("review_count")))
    counts = run_to_completion(daily, root, ["review_date", "product_id"])
    top = top_k_within(counts, ["review_date"], [F.col("review_count").desc(), F.col("product_id").asc()], k)
    return top.select("review_date", F.col("rank").cast("int").alias("rank"), "product_id", "review_count")
