"""Ranked search for the documents that share the most telling terms with an item.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lower-cased.  A term counts the more the rarer it is, and the more often it
occurs in a document for the document's length; scores are whole numbers, so
they don't depend on the order of addition.

Terms belong to owners by rarity, and items pass through the owners one after
the other, the rarest terms first.  An item's bundle carries the scores that
documents have reached so far; each owner adds what its terms contribute.  The
documents are dealt into shards, and a bundle visits an owner shard by shard:
so a term that most documents hold is spread over all tasks, and bundles stay
small until the owner of the common terms, which passes on only the best.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from productgraph.llm.text_blocks import LOWER, Block, blocks, fingerprints, per_doc, word_spans
from productgraph.session import shared_dir, shuffle_partitions

BLOCK_TERMS = 1 << 20          # terms of the items that are searched for together; they go to all tasks
SHARD_TERMS = 1 << 20          # about so many terms of documents in a shard
OWNERS = (256, 64, 0)          # an owner's terms are in fewer than one in so many documents; the last has the rest

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_TERMS = "id long, row long, n long, terms array<long>, counts array<long>"


def _lists(values: np.ndarray, docs: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_doc(docs, n))).astype(np.int32)), pa.array(values))


def _terms(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """For each of ``texts`` (id, row, text): ``n``, all its terms with repeats, and each one of ``wanted`` with its count."""
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                block = Block(LOWER[block.data], block.bounds, block.first)
                starts, ends, docs = word_spans(block, IN_TERM)
                n = per_doc(docs, block.n)
                values = fingerprints(block.data, starts, ends).view(np.int64)
                if shared is not None:
                    known = np.isin(values, shared.value)
                    values, docs = values[known], docs[known]
                order = np.lexsort((values, docs))
                values, docs = values[order], docs[order]
                new = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (docs[1:] != docs[:-1]))[:len(values)])
                counts = np.diff(np.append(new, len(values)))
                yield pa.record_batch([*(batch[c].slice(block.first, block.n) for c in ("id", "row")), pa.array(n),
                                       _lists(values[new], docs[new], block.n), _lists(counts, docs[new], block.n)],
                                      ["id", "row", "n", "terms", "counts"])

    return texts.select("id", "row", "text").mapInArrow(found, _TERMS)


def _impacts(documents: DataFrame, terms: np.ndarray, total: int, length: int) -> DataFrame:
    """What each of ``terms`` (in ascending order) gives a document for each point of the term's weight."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["terms"].value_lengths())
            docs = np.repeat(np.arange(batch.num_rows), sizes)
            values, counts = (np.asarray(batch[c].flatten()) for c in ("terms", "counts"))
            own = np.isin(values, shared.value)
            docs, values, counts = docs[own], values[own], counts[own]
            long = 75 + 25 * np.asarray(batch["n"]) * total // length
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * long[docs])
            yield pa.record_batch([batch["shard"], batch["id"], batch["row"], _lists(values, docs, batch.num_rows),
                                   _lists(impacts, docs, batch.num_rows)], ["shard", "id", "row", "terms", "impacts"])

    return documents.mapInArrow(found, "shard long, id long, row long, terms array<long>, impacts array<long>")


def _adder(owned: tuple[np.ndarray, np.ndarray, np.ndarray], best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's work on a shard: add what its terms give to the scores in the bundles.

    ``owned`` has items, their terms and weights, in order of items.  Places in
    a bundle are those of the shard's documents in order of ``row``.  With
    ``best``, only so many of an item's documents are returned, by doc_id.
    """
    def add(documents: pa.Table, bundles: pa.Table) -> pa.Table:
        items, terms, weights = owned
        documents = documents.sort_by("row")
        lists = documents["terms"].combine_chunks()
        values, impacts = np.asarray(lists.flatten()), np.asarray(documents["impacts"].combine_chunks().flatten())
        docs = np.repeat(np.arange(len(documents)), np.asarray(lists.value_lengths()))
        order = np.argsort(values, kind="stable")
        values, impacts, docs = values[order], impacts[order], docs[order]
        begin, end = np.searchsorted(values, terms, "left"), np.searchsorted(values, terms, "right")
        here = np.flatnonzero(end > begin)
        carried = {item: i for i, item in enumerate(bundles["item"].to_pylist())}
        wanted = np.union1d(items[here], np.array(list(carried), np.int64))
        cuts = np.searchsorted(items[here], wanted), np.searchsorted(items[here], wanted, "right")
        ids = documents["id"].combine_chunks()
        ordered = np.asarray(ids.fill_null(-2 ** 63))
        shard = documents["shard"][0] if len(documents) else None
        found = []
        for item, low, high in zip(wanted.tolist(), *cuts):
            scores = np.zeros(len(documents), np.int64)
            if item in carried:
                places, reached = (bundles[c][carried[item]].values for c in ("places", "scores"))
                scores[np.asarray(places)] = np.asarray(reached)
            for t in here[low:high]:
                scores[docs[begin[t]:end[t]]] += weights[t] * impacts[begin[t]:end[t]]
            places = np.flatnonzero(scores)
            if best is not None and len(places) > best:
                least = np.partition(scores[places], -best)[-best]
                places = places[scores[places] >= least]
                places = places[np.lexsort((places, ordered[places], -scores[places]))[:best]]
            found.append((item, places, scores[places]))
        sizes = [len(places) for _, places, _ in found]
        places, scores = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (1, 2))
        if best is not None:
            return pa.table({"item": np.repeat(wanted, sizes), "id": ids.take(pa.array(places)), "score": scores,
                             "row": documents["row"].combine_chunks().take(pa.array(places))})
        at = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        return pa.table({"shard": pa.array([shard] * len(found), pa.int64()), "item": pa.array(wanted, pa.int64()),
                         "places": pa.ListArray.from_arrays(at, pa.array(places.astype(np.int32))),
                         "scores": pa.ListArray.from_arrays(at, pa.array(scores))})

    return add


def _best(items: DataFrame, documents: DataFrame, k: int, folder: str) -> DataFrame:
    """`top_documents` for a block of ``items``, as `_terms` returns them."""
    spark = documents.sparkSession
    pairs = items.select(F.col("row").alias("item"), F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("item", "t.*")
    pairs = pairs.orderBy("item").toPandas()                     # at most a block's terms
    item, term, times = (pairs[c].to_numpy(np.int64) for c in ("item", "terms", "counts"))
    _terms(documents, np.unique(term)).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    total, length, held = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n"), F.sum(F.size("terms"))).first()
    holders = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toPandas()
    df = dict(zip(holders["term"].tolist(), holders["df"].tolist()))
    held_by = np.array([df.get(t, 0) for t in term.tolist()], np.int64)
    weight = times * np.array([math.floor(1000 * math.log((2 * (total or 0) + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)

    shards = max(shuffle_partitions(spark), -(-(held or 0) // SHARD_TERMS))
    dealt = index.where("n > 0").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    bundles = spark.createDataFrame([], "shard long, item long, places array<int>, scores array<long>")
    left = held_by > 0
    for place, rarity in enumerate(OWNERS):
        own = left & (held_by * rarity < total)
        left &= ~own
        last = place == len(OWNERS) - 1
        add = _adder((item[own], term[own], weight[own]), k if last else None)
        bundles = (_impacts(dealt, np.unique(term[own]), total, length).groupBy("shard").cogroup(bundles.groupBy("shard"))
                   .applyInArrow(add, "item long, id long, score long, row long" if last else bundles.schema))
    first = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_first(), "row")
    ranked = bundles.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.join(items.select("id", F.col("row").alias("item")).withColumnRenamed("id", "item_id"), "item").select(
        "item_id", "rank", F.col("id").alias("doc_id"), "score")


def top_documents(items: DataFrame, documents: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring of ``documents`` (doc_id, text) for each of ``items`` (item_id, text), with rank and score.

    Only scores above 0 count, and equal ones are ranked by doc_id.  A null
    text has no terms, so it finds nothing and isn't found.  Equal rows of
    items are one item; other items with one item_id are ranked apart.  Each
    row of documents is a document, so equal rows take a rank each.  Items are
    searched for in blocks of about ``block_terms`` terms.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/search-{uuid.uuid4().hex}"
    numbered = lambda df, name: df.select(F.col(name).cast("long").alias("id"), "text", F.monotonically_increasing_id().alias("row"))
    _terms(numbered(items.select("item_id", "text").distinct(), "item_id")).write.parquet(f"{folder}/items")
    found = spark.read.parquet(f"{folder}/items").where("n > 0")
    count = max(1, -(-(found.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms))
    results = [_best(found.where(F.pmod(F.xxhash64("row"), F.lit(count)) == block), numbered(documents, "doc_id"), k, f"{folder}/{block}")
               for block in range(count)]
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    return best
