"""Removal of long word sequences that occur more than once in a corpus, found with suffix automata.

A word goes if some window of ``width`` words that covers it also starts
elsewhere, in the same text or another.  All is judged on the texts as they
come in, so every copy goes.

A suffix automaton of a reference tells for each word of a text how long a
sequence ending there occurs in the reference, and how often.  One automaton of
a whole corpus fits nowhere, and many would each have to read every text.  So
each window chooses an *anchor*, the half window in it with the smallest
fingerprint, and texts are cut into *stretches* of windows that chose the same
one.  Equal windows have equal anchors, so a stretch need only be read by the
automaton of the shard its anchor is in.  Equal stretches are one, with their
number; stretches whose anchor occurs once are left out.

A passage that very many texts share has as many different stretches at its
ends.  Where an anchor has more than an automaton should hold, its windows are
told apart by half of their places around it, and so by a longer common core,
until the rest are equal or few.  Equality is that of 64-bit fingerprints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from productgraph.llm.text_blocks import Block, blocks, code_fingerprints, fingerprints, per_doc, word_spans
from productgraph.session import shared_dir

WINDOW_WORDS = 35
SHARD_STRETCHES = 500          # about so many in an automaton, and at most so many more of one anchor
_SLICE = 1 << 19               # words looked at together
_LOW = np.uint64((1 << 22) - 1)
_RUNS = "array<struct<first:long,last:long>>"
_OPEN = "stretch long, n long, key long, body long, low int, high int, place int, words array<long>"


class SuffixAutomaton:
    """All sequences that occur in some texts, with their number of occurrences."""

    def __init__(self) -> None:
        self.steps, self.link, self.length, self.count = [{}], [-1], [0], [0]

    def _new(self, steps: dict, link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the sequences of ``target`` that are reached from ``state`` and its suffixes."""
        copy = self._new(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, last: int, word: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        target = steps[last].get(word)
        if target is not None:                                   # known from an earlier text
            return target if length[target] == length[last] + 1 else self._split(last, word, target)
        new = self._new({}, 0, length[last] + 1)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            target = steps[state][word]
            link[new] = target if length[target] == length[state] + 1 else self._split(state, word, target)
        return new

    def add(self, words: list[int], times: int = 1) -> None:
        last = 0
        for word in words:
            last = self._extended(last, word)
            self.count[last] += times

    def finish(self) -> None:
        """Pass every sequence's occurrences on to its suffixes; after the last text."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, words: list[int], width: int) -> Iterator[int]:
        """For each word of a text, how often the ``width`` words that end there occur; 0 where fewer match."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            while state and length[link[state]] >= width:
                state = link[state]
                matched = length[state]
            yield self.count[state] if matched >= width else 0


def _half(width: int) -> int:
    return width - width // 2


def _stretches(block: Block, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, fingerprint, document, first word, number of windows and place of the anchor for each stretch of a block."""
    starts, ends, docs = word_spans(block)
    words = fingerprints(block.data, starts, ends)
    begins = np.searchsorted(docs, np.arange(block.n))
    half = _half(width)
    choices = width - half + 1
    for base in range(0, len(words) - width + 1, _SLICE):
        some, owner = words[base:base + _SLICE + width - 1], docs[base:base + _SLICE + width - 1]
        n = len(some) - width + 1
        at = np.arange(len(some) - half + 1)
        anchors = code_fingerprints(some, at, at + half)
        ranked = np.full(-(-len(anchors) // choices) * choices, ~np.uint64(0))
        ranked[:len(anchors)] = (anchors & ~_LOW) | at.astype(np.uint64)         # of equals, the first
        ranked = ranked.reshape(-1, choices)
        before = np.minimum.accumulate(ranked, 1).ravel()
        behind = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
        chosen = (np.minimum(behind[:n], before[choices - 1:choices - 1 + n]) & _LOW).astype(np.int64)
        inside = owner[:n] == owner[width - 1:]
        change = chosen[1:] != chosen[:-1]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= change | ~inside[:-1]
        closes[:-1] &= change | ~inside[1:]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        yield (anchors[chosen[first]].view(np.int64), code_fingerprints(some, first, last + width).view(np.int64), owner[first],
               base + first - begins[owner[first]], last - first + 1, chosen[first] - first)


def _anchors(texts: DataFrame, width: int) -> DataFrame:
    """Every anchor with its number of stretches, for a part of the texts at a time."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                for anchors, *_ in _stretches(block, width):
                    values, n = np.unique(anchors, return_counts=True)
                    yield pa.record_batch([pa.array(values), pa.array(n)], ["anchor", "n"])

    return texts.select("text").mapInArrow(found, "anchor long, n long")


def _placed(texts: DataFrame, width: int) -> DataFrame:
    """Every stretch with its row and place."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                rows = batch["row"].slice(block.first, block.n)
                for anchors, whole, docs, *numbers in _stretches(block, width):
                    yield pa.record_batch([pa.array(anchors), pa.array(whole), rows.take(pa.array(docs)), *map(pa.array, numbers)],
                                          ["anchor", "stretch", "row", "first", "windows", "place"])

    return texts.select("text", "row").mapInArrow(
        found, "anchor long, stretch long, row long, first long, windows long, place long")


def _spelled(texts: DataFrame, width: int) -> DataFrame:
    """The stretches listed in ``wanted`` with their words."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            owners = np.repeat(np.arange(batch.num_rows), np.asarray(wanted.value_lengths()))
            stretch, n, anchor, first, windows, place = (np.asarray(x) for x in wanted.flatten().flatten())
            for block in blocks(batch["text"]):
                starts, ends, docs = word_spans(block)
                words = fingerprints(block.data, starts, ends).view(np.int64)
                own = np.flatnonzero((owners >= block.first) & (owners < block.first + block.n))
                begin = np.searchsorted(docs, owners[own] - block.first) + first[own]
                sizes = windows[own] + width - 1
                at = np.append(0, np.cumsum(sizes))
                places = np.arange(at[-1]) + np.repeat(begin - at[:-1], sizes)
                same = lambda value: pa.array(np.full(len(own), value, np.int32))
                yield pa.record_batch(
                    [*(pa.array(x[own]) for x in (stretch, n, anchor, stretch)), same(0), same(width - _half(width)),
                     pa.array(place[own].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(words[places]))],
                    [field.split()[0] for field in _OPEN.split(", ")])

    return texts.select("text", "wanted").mapInArrow(found, _OPEN)


def _limits(low: np.ndarray, high: np.ndarray, place: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of stretches that have ``low`` to ``high`` words before the anchor."""
    return np.maximum(place - high, 0), np.minimum(place - low, sizes - width)


def _halved(stretches: DataFrame, width: int) -> DataFrame:
    """Each stretch twice, for the windows with fewer and with more words before the anchor, under their common core."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"]
            sizes = np.asarray(words.value_lengths()).astype(np.int64)
            begins, flat = np.cumsum(sizes) - sizes, np.asarray(words.flatten()).view(np.uint64)
            low, high, place = (np.asarray(batch[c]).astype(np.int64) for c in ("low", "high", "place"))
            middle = (low + high) // 2
            for low, high in ((low, middle), (middle + 1, high)):
                first, last = _limits(low, high, place, sizes, width)
                some = np.flatnonzero((first <= last) & (low <= high))
                core = code_fingerprints(flat, (begins + place - low)[some], (begins + place - high + width)[some])
                body = code_fingerprints(flat, (begins + first)[some], (begins + last + width)[some])
                taken = batch.take(pa.array(some))
                yield pa.record_batch(
                    [taken["stretch"], taken["n"], pa.array(core.view(np.int64) + low[some]), pa.array(body.view(np.int64)),
                     pa.array(low[some].astype(np.int32)), pa.array(high[some].astype(np.int32)), taken["place"], taken["words"]],
                    schema=batch.schema)

    return stretches.mapInArrow(found, _OPEN)


def _match(shard: pa.Table, width: int) -> pa.Table:
    """Runs of windows that occur more than once, for the stretches of a shard that themselves occur once."""
    lists = shard["words"].combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    codes = np.unique(np.asarray(lists.flatten()), return_inverse=True)[1].tolist()
    first, last = _limits(*(shard[c].to_numpy().astype(np.int64) for c in ("low", "high", "place")), sizes, width)
    begins = np.cumsum(sizes) - sizes
    texts = [codes[a:b] for a, b in zip((begins + first).tolist(), (begins + last + width).tolist())]
    automaton = SuffixAutomaton()
    for text, n in zip(texts, shard["n"].to_pylist()):
        automaton.add(text, n)
    automaton.finish()
    found = []
    for stretch, n, start, text in zip(shard["stretch"].to_pylist(), shard["n"].to_pylist(), first.tolist(), texts):
        if n == 1:
            again = np.fromiter(automaton.occurrences(text, width), np.int64, len(text))[width - 1:] > 1
            edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8))).reshape(-1, 2) + start
            if len(edges):
                found.append((stretch, [{"first": int(a), "last": int(b) - 1} for a, b in edges]))
    runs = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.table({"stretch": pa.array([f[0] for f in found], pa.int64()), "runs": pa.array([f[1] for f in found], runs)})


def _partly_repeated(stretches: DataFrame, width: int, shard_stretches: int, folder: str) -> DataFrame:
    """``stretch`` and ``runs`` of its repeated windows, for stretches (`_OPEN`) that occur once but share an anchor."""
    spark, step, few, equal = stretches.sparkSession, 0, [], []
    while True:
        keys = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"),
                                            (F.min("body") == F.max("body")).alias("equal"))
        keys.where(F.col("equal") | (F.col("size") > shard_stretches)).write.parquet(f"{folder}/keys-{step}")
        keys = spark.read.parquet(f"{folder}/keys-{step}")
        few.append(stretches.join(keys, "key", "left_anti"))
        first, last = F.greatest(F.col("place") - F.col("high"), F.lit(0)), F.least(F.col("place") - F.col("low"), F.size("words") - width)
        equal.append(stretches.where("n = 1").join(keys.where("equal AND total > 1"), "key").select(
            "stretch", F.array(F.struct(first.cast("long").alias("first"), last.cast("long").alias("last"))).alias("runs")))
        many = keys.where("NOT equal")
        if many.isEmpty():
            break
        step += 1
        _halved(stretches.join(many, "key", "left_semi").select(stretches.columns), width).write.parquet(f"{folder}/halved-{step}")
        stretches = spark.read.schema(_OPEN).parquet(f"{folder}/halved-{step}")
    few = reduce(DataFrame.unionByName, few)
    shards = max(1, -(-few.count() // shard_stretches))
    matched = (few.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
               .applyInArrow(lambda shard: _match(shard, width), f"stretch long, runs {_RUNS}"))
    return reduce(DataFrame.union, equal, matched).groupBy("stretch").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def find_repeated_windows(documents: DataFrame, width: int = WINDOW_WORDS, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``row`` and ``runs`` of successive windows that also start elsewhere, for ``documents`` (row, text) with any."""
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/automata-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    anchors = stored(_anchors(documents, width).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")
    placed = stored(_placed(documents, width).join(anchors, "anchor", "left_semi"), "placed")
    kinds = stored(placed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("at"),
                                                 *(F.first(c).alias(c) for c in ("anchor", "windows", "place"))), "kinds")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    wanted = (kinds.join(several.select("anchor"), "anchor", "left_semi").groupBy("at.row")
              .agg(F.collect_list(F.struct("stretch", "n", "anchor", "at.first", "windows", "place")).alias("wanted")))
    spelled = stored(_spelled(documents.join(wanted, "row"), width), "spelled")
    partly = _partly_repeated(spelled, width, shard_stretches, folder)
    repeated = (kinds.where("n > 1").select("stretch", F.lit(None).cast(_RUNS).alias("runs")).union(partly))
    moved = F.transform("runs", lambda run: F.struct((run["first"] + F.col("first")).alias("first"),
                                                     (run["last"] + F.col("first")).alias("last")))
    whole = F.array(F.struct("first", (F.col("first") + F.col("windows") - 1).alias("last")))
    return (placed.join(repeated, "stretch").select("row", F.coalesce(moved, whole).alias("runs"))
            .groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs")))


_CUT = pa.struct([("kept", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _cut(text: Column, runs: Column, width: int) -> Column:
    @F.arrow_udf(from_arrow_type(_CUT))
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        parts = [pa.array([], _CUT)]
        for block in blocks(texts):
            starts, ends, docs = word_spans(block)
            own = runs.slice(block.first, block.n)
            first, last = (np.asarray(x) for x in own.flatten().flatten())
            base = np.repeat(np.searchsorted(docs, np.arange(block.n)), np.asarray(own.value_lengths().fill_null(0)))
            edges = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edges, base + first, 1)
            np.add.at(edges, base + last + width, -1)
            kept = np.cumsum(edges[:-1]) == 0
            size = per_doc(docs, block.n)
            starts, ends, docs = starts[kept], ends[kept], docs[kept]
            lengths = ends - starts + 1                          # with a space after each word but a text's last
            lengths[np.append(docs[1:] != docs[:-1], True)[:len(docs)]] -= 1
            at = np.append(0, np.cumsum(lengths))
            places = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)
            data = block.data[np.minimum(places, len(block.data) - 1)]
            data[places == np.repeat(ends, lengths)] = 32
            bounds = np.append(0, at[np.searchsorted(docs, np.arange(block.n), "right")])
            left = pa.Array.from_buffers(pa.large_binary(), block.n, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
            parts.append(pa.StructArray.from_arrays(
                [left.cast(pa.binary()), pa.array(size), pa.array(size - per_doc(docs, block.n))], fields=list(_CUT)))
        return pa.concat_arrays(parts)

    return cut(text, runs)


def without_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS,
                              shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """Each of ``documents`` (doc_id, text) as a struct ``document``, and in ``cut`` what is left of its words.

    ``cut`` has kept (the remaining words, joined by one space, in UTF-8),
    n_words and n_removed.  A null text has no words.  A repeated row is another
    copy of its text, so of its long passages nothing stays.  Texts shorter than
    ``width`` words stay whole.  ``shard_stretches`` bounds an automaton.
    """
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row")
    rows = documents.select(F.struct("*").alias("document"), row)
    found = find_repeated_windows(documents.select(row, "text"), width, shard_stretches)
    return rows.join(found, "row", "left").select("document", _cut(F.col("document.text"), F.col("runs"), width).alias("cut"))
