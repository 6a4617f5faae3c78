"""A family of sorted suffix arrays that grows batch by batch.

Only some suffixes are kept: in every stretch of ``size`` bytes the suffix
whose first ``head`` bytes have the smallest fingerprint.  Two equal stretches
choose the same suffix, so none of their matches is missed, and about one byte
in ``size / 4`` is kept.  Suffixes are ordered by the fingerprint of their head,
which puts equal ones side by side as the order of the bytes would.

An array is a table bucketed and sorted by that fingerprint.  A new batch gets
an array of its own; a sort-merge join without shuffle or sort scans it against
the array of each level for heads that both have; then two levels of equal size
are merged into one of twice the size, as digits carry in a binary counter.  A
suffix is so rewritten at most log2(batches) times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph.llm.text_blocks import Block, blocks, running_sums, span_values
from productgraph.session import shuffle_partitions

_SLICE = 1 << 19               # positions looked at together, so that a long text needs no more memory
_LOW = np.uint64((1 << 22) - 1)


def sampled(block: Block, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The kept suffixes of a block: fingerprint of the head, its place, and the first and last stretch that chose it.

    All are places in the block.  Stretches lie within one text.
    """
    head = size // 2
    width = size - head + 1                                      # heads in a stretch
    for base in range(0, len(block.data) - size + 1, _SLICE):
        data = block.data[base:base + _SLICE + size - 1]
        n = len(data) - size + 1
        at = np.arange(len(data) - head + 1)
        heads = span_values(running_sums(data), at, at + head)
        ranked = np.full(-(-len(heads) // width) * width, ~np.uint64(0))
        ranked[:len(heads)] = (heads & ~_LOW) | at.astype(np.uint64)             # of equals, the first
        ranked = ranked.reshape(-1, width)
        before = np.minimum.accumulate(ranked, 1).ravel()
        behind = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
        chosen = (np.minimum(behind[:n], before[width - 1:width - 1 + n]) & _LOW).astype(np.int64)
        places = base + np.arange(n)
        ends = block.bounds[np.searchsorted(block.bounds, places, "right")]
        inside = places + size <= ends
        change = chosen[1:] != chosen[:-1]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= change | ~inside[:-1]
        closes[:-1] &= change | ~inside[1:]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        yield heads[chosen[first]], base + chosen[first], base + first, base + last


class SuffixIndex:
    """Levels of suffix arrays for stretches of ``size`` bytes; `drop` removes their tables."""

    def __init__(self, spark: SparkSession, size: int):
        self._spark, self._size = spark, size
        self._name, self._made = f"suffixes_{uuid.uuid4().hex}", []
        self._buckets = shuffle_partitions(spark)
        self._levels: dict[int, str] = {}                        # batches in a level: its table

    def _store(self, array: DataFrame) -> str:
        self._made.append(f"{self._name}_{len(self._made)}")
        array.write.bucketBy(self._buckets, "head").sortBy("head").saveAsTable(self._made[-1])
        return self._made[-1]

    def _array(self, texts: DataFrame) -> DataFrame:
        size = self._size

        def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch["text"]):
                    for found, *_ in sampled(block, size):
                        keys, n = np.unique(found, return_counts=True)
                        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["head", "n"])

        return (texts.select("text").mapInArrow(heads, "head long, n long").groupBy("head").agg(F.sum("n").alias("n"))
                .repartition(self._buckets, "head"))

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch; returns the heads that it repeats, in itself or from earlier batches.

        They are read from the arrays when needed, at the latest before `drop`.
        """
        size, new = 1, self._store(self._array(texts))
        read = self._spark.table
        found = read(new).where("n > 1").select("head")
        for level in self._levels.values():
            found = found.union(read(new).join(read(level), "head").select("head"))
        while size in self._levels:
            old = read(self._levels.pop(size)).withColumnRenamed("n", "m")
            new = self._store(read(new).join(old, "head", "full").select(
                "head", (F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))).alias("n")))
            size *= 2
        self._levels[size] = new
        return found

    def drop(self) -> None:
        for name in self._made:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
