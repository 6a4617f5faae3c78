"""Telling early which rows a join can match, so that long texts don't travel in vain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26                # 8 MB in all, however many keys there are


def mark_possible(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``rows``, and a condition on them that holds for every row whose ``key`` is in ``keys``, and for few others.

    ``key`` holds hashes as longs.  Their last bits are set in a bitmap, which
    every task gets; no row is moved.  A null key is never possible.
    """
    place = F.pmod(F.col(key), F.lit(_BITS)) + 1                 # bitmaps count from 1
    maps = keys.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_part"), "left")
    return marked, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` may be in ``keys``, as `mark_possible` tells."""
    marked, met = mark_possible(rows, keys, key)
    return marked.where(met).select(*rows.columns)
