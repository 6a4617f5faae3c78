"""Headered UTF-8 CSV staging tables with fixed headers and declared types.

Writing keeps every value recoverable: fields are quoted and escaped the RFC
4180 way (doubled quotes), surrounding spaces are kept, an empty string is
written as ``""`` and NULL as ``\\N``, so '' and NULL stay apart; a text field
with nothing in it at all, as other writers leave it, is ''.  Reading
applies the declared types under the file's own header names (checked against
the header) and renames to the table's column names; nothing is inferred, so
all-digit ASINs keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = r"\N"

# Staging table name -> (header names, our column names, our column types).
STAGING_TABLES = {
    "product_data": (["Id", "ASIN", "title", "salesrank", "avg_rating"],
                     ["product_id", "asin", "title", "salesrank", "avg_rating"],
                     [T.LongType(), T.StringType(), T.StringType(), T.LongType(), T.DoubleType()]),
    "product_groups": (["Id", "group"], ["product_id", "group_name"], [T.LongType(), T.StringType()]),
    "product_categories": (["Id", "Category"], ["product_id", "category"], [T.LongType(), T.StringType()]),
    "product_similar": (["Id", "Similar"], ["product_id", "similar_asin"], [T.LongType(), T.StringType()]),
    "product_reviews": (["Id", "Customer", "Date", "Rating", "Votes", "Helpful"],
                        ["product_id", "customer_id", "review_date", "rating", "votes", "helpful"],
                        [T.LongType(), T.StringType(), T.StringType(), T.IntegerType(), T.IntegerType(),
                         T.IntegerType()]),
}

_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def write_csv(df: DataFrame, table: str, path: str) -> int:
    """Overwrite ``path`` with ``df`` under the table's fixed header; returns how many rows were written."""
    header, ours, _ = STAGING_TABLES[table]
    renamed = df.select(*[F.col(c).alias(h) for c, h in zip(ours, header)])
    written = Observation()
    counted = renamed.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").options(**_OPTIONS).option("quoteAll", "false").csv(path)
    return written.get["rows"]


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a staging table with declared types, returned under our column names."""
    header, ours, types = STAGING_TABLES[table]
    # Read as text: Spark's own null token would also claim the fields with nothing in them.
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    df = (spark.read.schema(schema).options(**{**_OPTIONS, "nullValue": ""}).option("enforceSchema", "false")
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))

    def typed(name: str, kind: T.DataType) -> Column:
        value = F.when(F.col(name) != NULL_TOKEN, F.col(name)) if kind != T.StringType() else F.coalesce(name, F.lit(""))
        return F.when(F.col(name).eqNullSafe(NULL_TOKEN), None).otherwise(value).cast(kind)

    return df.select(*[typed(h, kind).alias(c) for h, c, kind in zip(header, ours, types)])


def same_rows(written: DataFrame, read: DataFrame) -> bool:
    """Whether both have the same rows, each as often.  Rows of both sides are counted in one shuffle."""
    sides = written.withColumn("_side", F.lit(1)).union(read.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*written.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()
