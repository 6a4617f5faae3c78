"""Language-model scores that sum over every way to cut a word into subwords.

An existing subword vocabulary gives the pieces and, by its scores, their first
weights.  All segmentations of a word form a lattice; a forward recursion in
log space adds them up, so the score is the word's whole probability and not
that of its best segmentation.  Three rounds of expectation maximisation over the
distinct training words fit the weights to the corpus, each word counted once,
because the lattice has to stand for words that were not seen.

A word that was seen is one more arc over its whole length, weighted by how
often it occurs.  With absolute discounting D, for N training tokens of V kinds:

    P(word) = max(c - D, 0) / N  +  D V / N * P_lattice(word)

A text's tokens are its lower-cased words and then one end, which is a token
too.  Its probability is the product over its tokens.

Distinct words are counted and scored as a distributed table.  When texts are
scored, the words with at least 1/2**18 of all tokens (so never more than 2**18
words) travel to every task; the rest are joined by a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productgraph.llm.text_blocks import LOWER, Block, blocks, fingerprints, per_doc, running_sums, span_values, word_spans
from productgraph.session import shared_dir

DISCOUNT = 0.75
ROUNDS = 3
SMOOTHING = 0.1                # added to every count by the plain unigram score
COMMON_SHARE = 2 ** -18
_CELLS = 1 << 20               # lattice arcs held at once


@dataclass(frozen=True)
class Pieces:
    """Subwords as bytes (a word begins with one space), in order of their fingerprints within each length."""

    lengths: np.ndarray        # distinct lengths, ascending
    first: np.ndarray          # where each length begins in the arrays below, and the end
    keys: np.ndarray
    begins: np.ndarray         # the piece begins a word
    prior: np.ndarray          # weight by the vocabulary's own scores
    logs: np.ndarray           # natural logarithm of the probability
    stop: float                # that of a word ending after a piece


def load_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece file that lower-cased words can hold, and every single byte.

    The scores of a merge vocabulary are ranks; by Zipf's law a piece of rank r
    weighs 1 / (r + 10).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights = {bytes([b]): 1e-5 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        if not special and b" " not in piece[1:] and piece == bytes(LOWER[np.frombuffer(piece, np.uint8)]):
            weights[piece] = 1 / (10 - model.get_score(i))
    found = []
    for piece, weight in weights.items():
        data = np.frombuffer(piece, np.uint8)
        key = span_values(running_sums(data), np.array([0]), np.array([len(data)]))[0]
        found.append((len(piece), key, piece[:1] == b" ", weight))
    found.sort()
    length, keys, begins, prior = (np.array(x) for x in zip(*found))
    lengths, first = np.unique(length, return_index=True)
    pieces = Pieces(lengths, np.append(first, len(keys)), keys.astype(np.uint64), begins, prior, prior, 0.0)
    return _weighted(pieces, prior, prior[~begins].sum())


def _weighted(pieces: Pieces, counts: np.ndarray, stops: float) -> Pieces:
    """The pieces with probabilities from ``counts``, smoothed by their prior.

    Those that begin a word share one total; the others share another with the word's end.
    """
    smooth = counts + pieces.prior / pieces.prior.sum()
    rest = smooth[~pieces.begins].sum() + stops + 1e-3
    total = np.where(pieces.begins, smooth[pieces.begins].sum(), rest)
    return replace(pieces, logs=np.log(smooth / total), stop=float(np.log((stops + 1e-3) / rest)))


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1)
    return top + np.log(np.exp(x - top[:, None]).sum(1))


def _lattices(words: Block, pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lattices of words in groups of one size.

    Yields the words' rows; the piece (or -1) and its score for each word, end
    and piece length; and the summed paths to each end.
    """
    sizes = np.diff(words.bounds)
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        size = int(sizes[order[at]])
        n = size + 1                                             # with the space that begins a word
        usable = int(np.searchsorted(pieces.lengths, n, "right"))
        rows = order[at:int(np.searchsorted(sizes[order], size, "right"))][:max(1, _CELLS // (n * usable))]
        at += len(rows)
        text = np.full((len(rows), n), 32, np.uint8)
        text[:, 1:] = words.data[words.bounds[rows][:, None] + np.arange(size)]
        sums = running_sums(text)
        found = np.full((len(rows), n + 1, usable), -1, np.int32)
        for k, length in enumerate(pieces.lengths[:usable]):
            own = pieces.keys[pieces.first[k]:pieces.first[k + 1]]
            starts = np.arange(n + 1 - length)
            keys = span_values(sums, starts, starts + length)
            place = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            found[:, length:, k] = np.where(own[place] == keys, place + pieces.first[k], -1)
        scores = np.where(found >= 0, pieces.logs[found], -np.inf)
        ahead = np.full((len(rows), n + 1), -np.inf)
        ahead[:, 0] = 0
        for end in range(1, n + 1):
            k = int(np.searchsorted(pieces.lengths, end, "right"))
            ahead[:, end] = _log_sum(ahead[:, end - pieces.lengths[:k]] + scores[:, end, :k])
        yield rows, found, scores, ahead


def word_logs(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Natural logarithm of each word's probability, over all its segmentations."""
    out = [np.zeros(0)]
    for block in blocks(words):
        logs = np.empty(block.n)
        for rows, _, _, ahead in _lattices(block, pieces):
            logs[rows] = ahead[:, -1] + pieces.stop
        out.append(logs)
    return np.concatenate(out)


def _expected(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """How often each piece is used, over all segmentations by their probability."""
    counts = np.zeros(len(pieces.keys))
    for block in blocks(words):
        for _, found, scores, ahead in _lattices(block, pieces):
            n = ahead.shape[1] - 1
            back = np.full(ahead.shape, -np.inf)
            back[:, n] = 0
            for start in range(n - 1, -1, -1):
                k = int(np.searchsorted(pieces.lengths, n - start, "right"))
                ends = start + pieces.lengths[:k]
                back[:, start] = _log_sum(back[:, ends] + scores[:, ends, np.arange(k)])
            for k, length in enumerate(pieces.lengths[:found.shape[2]]):
                arcs = found[:, length:, k]
                share = np.exp(ahead[:, :n + 1 - length] + scores[:, length:, k] + back[:, length:] - ahead[:, n:])
                counts += np.bincount(arcs[arcs >= 0], share[arcs >= 0], len(counts))
    return counts


def _count_words(documents: DataFrame) -> DataFrame:
    """Distinct words (and their fingerprints): how often they occur, and how often in rows with ``learn``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = np.asarray(batch["learn"].fill_null(False).to_numpy(zero_copy_only=False), bool)
            for block in blocks(batch["text"]):
                block = Block(LOWER[block.data], block.bounds, block.first)
                starts, ends, docs = word_spans(block)
                keys, first, inverse = np.unique(fingerprints(block.data, starts, ends), return_index=True,
                                                 return_inverse=True)
                size = (ends - starts)[first]
                at = np.append(0, np.cumsum(size))
                data = block.data[np.repeat(starts[first] - at[:-1], size) + np.arange(at[-1])]
                words = pa.Array.from_buffers(pa.large_string(), len(keys), [None, pa.py_buffer(at), pa.py_buffer(data)])
                seen = np.bincount(inverse[learn[block.first + docs]], minlength=len(keys))
                yield pa.record_batch([pa.array(keys.view(np.int64)), words.cast(pa.string()),
                                       pa.array(np.bincount(inverse, minlength=len(keys))), pa.array(seen)],
                                      ["key", "word", "n", "seen"])

    return (documents.mapInArrow(counted, "key long, word string, n long, seen long")
            .groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Pieces weighted by how the rows of ``words`` use them; what is collected is bounded by the vocabulary."""
    for _ in range(rounds):
        def used(batches: Iterator[pa.RecordBatch], now: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            counts, n = np.zeros(len(now.keys)), 0
            for batch in batches:
                counts += _expected(batch["word"], now)
                n += batch.num_rows
            at = np.append(np.flatnonzero(counts), -1)           # the last row is for the words' ends
            yield pa.record_batch([pa.array(at), pa.array(np.append(counts[at[:-1]], n))], ["piece", "used"])

        total = (words.select("word").mapInArrow(used, "piece long, used double")
                 .groupBy("piece").agg(F.sum("used").alias("used")).toPandas())
        inner = total[total["piece"] >= 0]
        counts = np.bincount(inner["piece"], inner["used"], len(pieces.keys))
        pieces = _weighted(pieces, counts, float(total.loc[total["piece"] < 0, "used"].sum()))
    return pieces


def score_texts(documents: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Log10 probabilities of whole texts, for ``documents`` with ``doc_id`` and ``text``.

    The model learns from the rows for which ``learn`` is true (a null is
    false); ``vocabulary`` is the path of a SentencePiece file.  Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (a
    unigram model that adds 0.1 to every count) and score.  A null text is an
    empty one, whose only token is its end.  Each repeated row gets its own
    result.  With nothing to learn from, words are scored by the vocabulary
    alone and an end has probability one half.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", learn.alias("learn"))
    folder = f"{shared_dir(spark)}/words-{uuid.uuid4().hex}"
    _count_words(texts).write.parquet(f"{folder}/counts")
    words = spark.read.parquet(f"{folder}/counts")
    total = words.agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"),
                      F.count(F.when(F.col("seen") > 0, 1)).alias("kinds")).first()
    ends = texts.where("learn").count()
    tokens, kinds = (total["seen"] or 0) + ends, total["kinds"] + (ends > 0)
    pieces = fit_pieces(words.where("seen > 0"), load_pieces(vocabulary))
    unseen = DISCOUNT * kinds / tokens if tokens else 0.5
    plain = np.log10(tokens + SMOOTHING * (kinds + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch["seen"].to_numpy()
            lattice = word_logs(batch["word"], pieces) + np.log(unseen)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(seen - DISCOUNT, 0) / max(tokens, 1))
            yield pa.record_batch([batch["key"], batch["n"], pa.array((seen > 0).astype(np.int64)),
                                   pa.array(np.log10(seen + SMOOTHING) - plain),
                                   pa.array(np.logaddexp(whole, lattice) / np.log(10))],
                                  ["key", "n", "known", "base", "model"])

    words.mapInArrow(scored, "key long, n long, known long, base double, model double").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    common = F.col("n") >= F.lit(max(1.0, (total["n"] or 0) * COMMON_SHARE))
    end = (np.log10(ends + SMOOTHING) - plain,
           np.log10(max(ends - DISCOUNT, 0) / tokens + (ends == 0) * unseen if tokens else 0.5))
    parts = _doc_parts(texts, scores.where(common).toPandas(), end, int(ends > 0))
    rare = scores.where(~common).select("key", "known", "base", "model")
    times = lambda name: F.coalesce(F.col(name) * F.col("times"), F.lit(0))
    return (parts.join(rare, "key", "left").groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                F.sum(F.col("n_known") + times("known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                F.sum(F.col("base_part") + times("base")).alias("base_score"),
                F.sum(F.col("model_part") + times("model")).alias("score")).drop("row"))


def _doc_parts(texts: DataFrame, common, end: tuple[float, float], end_known: int) -> DataFrame:
    """One row per text with the sums over its common words and its end, and one per distinct other word of it.

    The first kind has ``times`` 0 and a key of its own, which only spreads it over the tasks.
    """
    common = common.sort_values("key")
    table = texts.sparkSession.sparkContext.broadcast(
        tuple(common[name].to_numpy() for name in ("key", "known", "base", "model")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, base, model = table.value
        task, done = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for block in blocks(batch["text"]):
                block = Block(LOWER[block.data], block.bounds, block.first)
                starts, ends, docs = word_spans(block)
                mine = fingerprints(block.data, starts, ends).view(np.int64)
                place = np.minimum(np.searchsorted(keys, mine), max(0, len(keys) - 1))
                hit = keys[place] == mine if len(keys) else np.zeros(len(mine), bool)
                at, by = place[hit], docs[hit]
                own = np.arange(task + done, task + done + block.n)
                done += block.n
                rest, rest_docs = mine[~hit], docs[~hit]
                order = np.lexsort((rest, rest_docs))
                rest, rest_docs = rest[order], rest_docs[order]
                new = np.flatnonzero(np.append(True, (rest[1:] != rest[:-1]) | (rest_docs[1:] != rest_docs[:-1]))[:len(rest)])
                none, n = np.zeros(len(new), np.int64), block.n
                columns = [np.append(own, own[rest_docs[new]]), np.append(own * 0x9E3779B97F4A7C1, rest[new]),
                           np.append(np.zeros(n, np.int64), np.diff(np.append(new, len(rest)))),
                           np.append(per_doc(docs, n) + 1, none), np.append(per_doc(by[known[at] > 0], n) + end_known, none),
                           np.append(np.bincount(by, base[at], n) + end[0], none),
                           np.append(np.bincount(by, model[at], n) + end[1], none)]
                ids = pa.concat_arrays([batch["doc_id"].slice(block.first, n), pa.nulls(len(new), pa.int64())])
                yield pa.record_batch([ids, *map(pa.array, columns)],
                                      ["doc_id", "row", "key", "times", "n_tokens", "n_known", "base_part", "model_part"])

    return texts.mapInArrow(summed, "doc_id long, row long, key long, times long, n_tokens long, n_known long, "
                                    "base_part double, model_part double")
