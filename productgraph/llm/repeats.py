"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of ``size`` bytes that covers it also starts
elsewhere, in the same text or another.  All is judged on the texts as they
come in, so it doesn't matter which copy is seen first: every copy goes.  On
request one occurrence of each repeated string stays, so that nothing is lost
to the corpus; it is chosen by document first, so a shared passage stays whole.

`SuffixIndex` finds the heads that repeat.  Around each such suffix lies a
*segment*: the stretches that chose it.  If a whole segment occurs twice, all
its stretches do; that settles copies and the inside of shared passages with
one row for each.  Only where a match begins or ends are stretches compared
one by one.  Equality is that of 64-bit fingerprints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from productgraph.llm.key_filter import mark_possible, possible
from productgraph.llm.suffix_index import SuffixIndex, sampled
from productgraph.llm.text_blocks import Block, blocks, fingerprints, mix
from productgraph.session import dropped_shuffles, shared_dir

REPEAT_BYTES = 400
BATCHES = 4


def _segments(texts: DataFrame, size: int) -> DataFrame:
    """Every segment: its head, fingerprint, text, and first and last stretch.

    In periodic text equal segments follow each other; they are one row with the number of ``copies``.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                for heads, places, first, last in sampled(block, size):
                    docs = np.searchsorted(block.bounds, first, "right") - 1
                    whole = mix(fingerprints(block.data, first, last + size) + (places - first).astype(np.uint64))
                    same = (whole[1:] == whole[:-1]) & (first[1:] == last[:-1] + 1) & (docs[1:] == docs[:-1])
                    begin = np.flatnonzero(np.append(True, ~same)[:len(whole)])
                    end = np.append(begin[1:], len(whole))[:len(begin)] - 1
                    docs = docs[begin]
                    yield pa.record_batch([
                        pa.array(heads[begin].view(np.int64)), pa.array(whole[begin].view(np.int64)),
                        batch["row"].slice(block.first, block.n).take(pa.array(docs)),
                        pa.array(first[begin] - block.bounds[docs]), pa.array(last[end] - block.bounds[docs]),
                        pa.array(end - begin + 1)], ["head", "whole", "row", "first", "last", "copies"])

    return texts.mapInArrow(found, "head long, whole long, row long, first long, last long, copies long")


def _stretches(texts: DataFrame, size: int) -> DataFrame:
    """Each stretch of the segments listed in ``wanted``: its fingerprint, segment, place in it, and copies (1 or 2).

    Also the row, and where the segment begins in it.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            counts = np.asarray(wanted.value_lengths())
            whole, first, last, copies = (np.asarray(x) for x in wanted.flatten().flatten())
            docs = np.repeat(np.arange(len(counts)), counts)
            for block in blocks(batch["text"]):
                mine = np.flatnonzero((docs >= block.first) & (docs < block.first + block.n))
                mine = mine[np.lexsort((first[mine], docs[mine]))]
                n = last[mine] - first[mine] + 1
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                of = np.repeat(mine, n)
                starts = block.bounds[docs[of] - block.first] + first[of] + place
                order = np.argsort(starts, kind="stable")
                starts, of, place = starts[order], of[order], place[order]
                values = fingerprints(block.data, starts, starts + size).view(np.int64)
                yield pa.record_batch([*(pa.array(x) for x in (values, whole[of], place, copies[of], first[of])),
                                       batch["row"].take(pa.array(docs[of]))],
                                      ["value", "whole", "place", "copies", "first", "row"])

    return texts.mapInArrow(found, "value long, whole long, place long, copies long, first long, row long")


_RUNS = from_arrow_type(pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))


@F.arrow_udf(_RUNS)
def _runs(places: pa.Array) -> pa.Array:
    """Lists of places as runs of successive ones."""
    counts = np.asarray(places.value_lengths())
    rows, flat = np.repeat(np.arange(len(counts)), counts), np.asarray(places.flatten())
    order = np.lexsort((flat, rows))
    rows, flat = rows[order], flat[order]
    opens = np.append(True, (flat[1:] != flat[:-1] + 1) | (rows[1:] != rows[:-1]))[:len(flat)]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(flat))[:len(first)] - 1
    runs = pa.StructArray.from_arrays([pa.array(flat[first]), pa.array(flat[last])], ["first", "last"])
    at = np.append(0, np.cumsum(np.bincount(rows[first], minlength=len(counts))))
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), runs)


def _row() -> Column:
    """A number for each document; equal rows share it, and what is found in one holds for the other."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _first_places(kinds: DataFrame, compared: DataFrame, stretches: DataFrame) -> DataFrame:
    """For each row, runs of starts that are the first of their string; ``compared`` has the heads with several kinds."""
    alone = (kinds.where("copies > 1").join(compared, "head", "left_anti")
             .select("at.row", F.array(F.struct("at.first", "at.last")).alias("runs")))
    firsts = (stretches.groupBy("value").agg(
        F.sum("copies").alias("n"), F.min(F.struct("row", (F.col("first") + F.col("place")).alias("start"), "first")).alias("at"))
        .where("n > 1").groupBy("at.row", "at.first").agg(F.collect_list("at.start").alias("starts")))
    return (alone.union(firsts.select("row", _runs("starts")))
            .groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("stay")))


def find_repeats(documents: DataFrame, size: int = REPEAT_BYTES, batches: int = BATCHES,
                 keep_one: bool = False) -> DataFrame:
    """Where repeated strings of ``size`` bytes start, for ``documents`` with ``doc_id`` and ``text``.

    Returns row (see `without_repeats`) and runs: the first and last place of
    successive starts, in bytes.  Documents without any are left out.  A null
    text is an empty one, and a repeated row is another copy of its text.
    ``batches`` is how many batches the index takes the corpus in.  With
    ``keep_one``, ``stay`` has the runs of those starts that are the first of
    their string, by row and place.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex}"
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _row().alias("row"))
    with dropped_shuffles(spark):
        index = SuffixIndex(spark, size)
        try:
            heads = reduce(DataFrame.union, [index.add(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == b))
                                             for b in range(batches)])
            _segments(texts, size).join(heads.distinct(), "head", "left_semi").write.parquet(f"{folder}/segments")
        finally:
            index.drop()
        segments = spark.read.parquet(f"{folder}/segments")
        one = F.expr("first + (last - first + 1) div copies - 1").alias("last")
        (segments.groupBy("whole").agg(F.first("head").alias("head"), F.sum("copies").alias("copies"),
                                       F.min(F.struct("row", "first", one)).alias("at")).write.parquet(f"{folder}/kinds"))
        kinds = spark.read.parquet(f"{folder}/kinds")
        # Which of its places is a stretch's first is open wherever a head has several kinds of segments.
        compared = (kinds.groupBy("head").count().where("count > 1").select("head") if keep_one
                    else kinds.where("copies = 1").select("head").distinct())
        unsettled = kinds.join(compared, "head", "left_semi")
        wanted = unsettled.groupBy("at.row").agg(F.collect_list(F.struct(
            "whole", "at.first", "at.last", F.least("copies", F.lit(2)).alias("copies"))).alias("wanted"))
        (_stretches(possible(texts, unsettled.select("at.row"), "row").join(wanted, "row").select("row", "text", "wanted"), size)
         .select("value", "whole", "place", "copies", *(["row", "first"] if keep_one else []))
         .write.parquet(f"{folder}/stretches"))
        stretches = spark.read.parquet(f"{folder}/stretches")
    repeated = stretches.groupBy("value").agg(F.sum("copies").alias("n")).where("n > 1").select("value")
    partly = (stretches.where("copies = 1").join(repeated, "value", "left_semi")
              .groupBy("whole").agg(F.collect_list("place").alias("places")).withColumn("runs", _runs("places")))
    settled = (kinds.where("copies > 1").select("whole", F.lit(None).cast(_RUNS).alias("runs"))
               .union(partly.select("whole", "runs")))
    own = F.struct("first", "last")
    moved = F.transform("runs", lambda run: F.struct((run["first"] + F.col("first")).alias("first"),
                                                     (run["last"] + F.col("first")).alias("last")))
    found = (segments.join(settled, "whole").select("row", F.coalesce(moved, F.array(own)).alias("runs"))
             .groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    return found.join(_first_places(kinds, compared, stretches), "row", "left") if keep_one else found


_CUT = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def _covered(block: Block, runs: pa.Array, size: int, characters: bool) -> np.ndarray:
    """Mask of the bytes of a block (or all of their ``characters``) that the strings starting in its texts' runs cover."""
    runs = runs.slice(block.first, block.n)
    counts = np.asarray(runs.value_lengths().fill_null(0))
    first, last = (np.asarray(x) for x in runs.flatten().flatten())
    base = np.repeat(block.bounds[:-1], counts)
    edges = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(edges, base + first, 1)
    np.add.at(edges, base + last + size, -1)
    covered = np.cumsum(edges[:-1]) > 0
    if characters and len(covered):
        leads = np.flatnonzero((block.data & 0xC0) != 0x80)
        covered = np.repeat(np.logical_or.reduceat(covered, leads), np.diff(np.append(leads, len(covered))))
    return covered


def _cut(text: Column, runs: Column, stay: Column, size: int, characters: bool) -> Column:
    @F.arrow_udf(from_arrow_type(_CUT))
    def cut(texts: pa.Array, runs: pa.Array, stay: pa.Array) -> pa.Array:
        parts = [pa.array([], _CUT)]
        for block in blocks(texts):
            gone = _covered(block, runs, size, characters) & ~_covered(block, stay, size, characters)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            begins = block.bounds[:-1][np.diff(block.bounds) > 0]
            opens[begins] = gone[begins]
            removed, spans = (np.append(0, np.cumsum(x))[block.bounds] for x in (gone, opens))
            kept = pa.Array.from_buffers(pa.large_binary(), block.n, [
                None, pa.py_buffer(block.bounds - removed), pa.py_buffer(block.data[~gone])])
            parts.append(pa.StructArray.from_arrays(
                [kept.cast(pa.binary()), *(pa.array(np.diff(x)) for x in (block.bounds, removed, spans))], fields=list(_CUT)))
        return pa.concat_arrays(parts)

    return cut.asNondeterministic()(text, runs, stay)            # else a filter on the result cuts all texts a second time


def without_repeats(documents: DataFrame, size: int = REPEAT_BYTES, batches: int = BATCHES,
                    characters: bool = False, keep_one: bool = False) -> DataFrame:
    """Each of ``documents`` as a struct ``document``, and in ``cut`` what is left of its text.

    ``cut`` has kept (the remaining bytes), n_bytes, n_removed and n_spans
    (removed runs).  A cut may fall within a character; with ``characters`` the
    rest of that character goes too.  With ``keep_one`` the first occurrence of
    each repeated string stays whole, and only the others are cut.
    """
    spark = documents.sparkSession
    path = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex}"
    with dropped_shuffles(spark):
        find_repeats(documents, size, batches, keep_one).write.parquet(path)
    found = spark.read.parquet(path)
    rows, met = mark_possible(documents.select(F.struct("*").alias("document"), _row().alias("row")), found, "row")
    some = rows.where(met).select("document", "row")
    none = stay = F.lit(None).cast(_RUNS)
    if keep_one:                                                 # of equal rows, only one holds first occurrences
        some = some.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row")))
        stay = F.when(F.col("copy") == 1, F.col("stay"))
    some = some.join(found, "row", "left").select("document", "runs", stay.alias("stay"))
    whole = rows.where(~met).select("document", none.alias("runs"), none.alias("stay"))
    return some.union(whole).select(
        "document", _cut(F.col("document.text"), F.col("runs"), F.col("stay"), size, characters).alias("cut"))
