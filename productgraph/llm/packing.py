"""Packing by powers of two: training sequences that never mix documents.

A document of n tokens is cut into pieces whose lengths are the binary digits
of n, the longest first, with as many pieces of the full sequence length as
fit.  Each piece is a sequence of its own.  Its length is a power of two, so it
needs no padding, and a trainer draws every batch from one length bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph.llm import byte_bpe
from productgraph.llm.text_blocks import blocks
from productgraph.llm.worker_memory import release_freed

SEQUENCE_TOKENS = 1024
END_ID = 0
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def binary_pieces(counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and length of every piece; ``most`` is a power of two."""
    sizes = most >> np.arange(most.bit_length())
    times = (counts[:, None] & sizes > 0).astype(np.int64)
    times[:, 0] = counts // most
    return (np.repeat(np.repeat(np.arange(len(counts)), len(sizes)), times.ravel()),
            np.repeat(np.tile(sizes, len(counts)), times.ravel()))


def pack(documents: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence, for ``documents`` with ``doc_id`` and ``text``.

    ``tokenizer`` is the path of a byte-level BPE file; ``end_id`` ends each
    document.  ``ids`` holds the token ids as little-endian 32-bit integers;
    ``start`` is their place in the document and ``length`` the bucket.  A null
    text is an empty one: a single sequence with the end alone.  Repeated rows
    are packed once each, and ``sequence_id`` tells them apart.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("a sequence's length must be a power of two")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed()
        bpe = byte_bpe.load(tokenizer)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, begin = bpe.encode(block)
                ids = np.insert(ids, begin[1:], end_id).astype("<u4")
                begin = begin + np.arange(len(begin))
                docs, length = binary_pieces(np.diff(begin), most)
                at = np.append(0, np.cumsum(length))
                yield pa.record_batch([
                    batch["doc_id"].slice(block.first, block.n).take(pa.array(docs)), pa.array(at[:-1] - begin[docs]),
                    pa.array(length), pa.Array.from_buffers(pa.large_binary(), len(length), [
                        None, pa.py_buffer(at * 4), pa.py_buffer(ids)]).cast(pa.binary()),
                    pa.array(np.diff(begin)[docs])], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return (documents.select("doc_id", "text")
            .mapInArrow(packed, "doc_id long, start long, length long, ids binary, doc_tokens long")
            .select("doc_id", "start", "length", "ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences with one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """What `write_buckets` stored, with the columns of `pack`; a filter on ``length`` reads only those folders."""
    return spark.read.schema(SCHEMA).parquet(path).select(*(part.split()[0] for part in SCHEMA.split(", ")))
