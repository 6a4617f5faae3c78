"""Groups of texts whose sets of word shingles are similar, by adaptive multi-match prefixes.

With one order for all shingles, two sets of Jaccard similarity s or more share
a shingle among the first p = n - ceil(s n) + 1 of each (n: the set's size), and
k shingles if both prefixes are k - 1 longer.  A text looks up its first p
shingles.  How many candidates that gives estimates its cost: the more there
are, the longer a prefix it compares with theirs, and the more matches it asks
for before two sets are verified.  Shingles that very many texts look up come
last in the order, so that they are looked up only by texts of little else.

Groups can be large, so their pairs are not written out.  Texts with equal sets
are one node.  Of all nodes of like size that look up a shingle, one is the
centre; the others are compared with it, and linked nodes are merged.  In a
family of edited copies the first centre is one of them, from which many are too
far.  But the nearest one to it has been edited least.  So where a large group
isn't one yet, that node is the next centre, and is set aside after that.

What is left are pairs from different groups.  Jaccard distance is a metric: two
nodes whose distances from a centre differ by more than 1 - s can't be linked.
In a large group, nodes are also told apart by what they have that the last
centre lacks, or lack that it has: their differences.  Two linked nodes without
a common difference are both linked to the centre, and so in one group already.
All others have common differences, the more of them the further they are from
the centre.  So differences are looked up like shingles, the rarest first, and
copies that were edited in different places never meet.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productgraph.llm.components import components
from productgraph.llm.key_filter import possible
from productgraph.llm.text_blocks import LOWER, Block, blocks, fingerprints, mix, per_doc, windows, word_spans
from productgraph.session import dropped_shuffles, shared_dir

_PAIRS = 200                   # pairs of texts that a task compares at once
CENTRES = 3                    # for a shingle that more than _SMALL unlinked nodes look up
_SMALL = 16
FREQUENT_SHARE = 2 ** -20      # a shingle with more of all lookups is frequent; so at most 2**20 are


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and their texts.

    A-Z are lower-cased.  A text of fewer than ``words`` words has one shingle,
    all of them; a text without words has none.
    """
    block = Block(LOWER[block.data], block.bounds, block.first)
    starts, ends, docs = word_spans(block)
    values = fingerprints(block.data, starts, ends)
    found, first = windows(values, docs, words)
    owners = docs[first]
    count = per_doc(docs, block.n)
    for size in range(1, words):                                 # short texts
        few, at = windows(values, docs, size)
        whole = count[docs[at]] == size
        found, owners = np.append(found, few[whole]), np.append(owners, docs[at[whole]])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.append(True, (found[1:] != found[:-1]) | (owners[1:] != owners[:-1]))[:len(found)]
    return found[new], owners[new]


def _prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes - -(-percent * sizes // 100) + 1


def _sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`shingle_sets`, the size of each text's set, and a fingerprint of it (its node)."""
    values, docs = shingle_sets(block, words)
    sizes = per_doc(docs, block.n)
    at = np.append(0, np.cumsum(sizes))
    sums = np.append(np.uint64(0), np.cumsum(mix(values), dtype=np.uint64))
    return values, docs, sizes, mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _first_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The first 2p shingles of every text by fingerprint: those that may be looked up."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                values, docs, sizes, _ = _sets(block, words)
                place = np.arange(len(values)) - np.searchsorted(docs, docs)
                yield pa.record_batch([pa.array(values[place < 2 * _prefix_sizes(sizes, percent)[docs]].view(np.int64))],
                                      ["shingle"])

    return texts.select("text").mapInArrow(found, "shingle long")


def _nodes(texts: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each row's node (null for an empty set), its size, the p shingles to look up, and the first 2p - 1 in short."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            for block in blocks(batch["text"]):
                values, docs, sizes, node = _sets(block, words)
                last = np.zeros(len(values), bool)
                if len(common):
                    last = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
                values = values[np.lexsort((values, last, docs))]
                place = np.arange(len(values)) - np.searchsorted(docs, docs)
                most = _prefix_sizes(sizes, percent)

                def lists(taken: np.ndarray, kind) -> pa.ListArray:
                    at = np.append(0, np.cumsum(per_doc(docs[taken], block.n))).astype(np.int32)
                    return pa.ListArray.from_arrays(pa.array(at), pa.array(values[taken].view(np.int64).astype(kind)))

                rows = (batch[c].slice(block.first, block.n) for c in ("doc_id", "row"))
                yield pa.record_batch([*rows, pa.array(node, mask=sizes == 0), pa.array(sizes),
                                       lists(place < most[docs], np.int64), lists(place < 2 * most[docs] - 1, np.int32)],
                                      ["doc_id", "row", "node", "size", "lookups", "prefix"])

    return texts.select("doc_id", "row", "text").mapInArrow(
        found, "doc_id long, row long, node long, size long, lookups array<long>, prefix array<int>")


def _promising(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b), those with as many matches in their lengthened prefixes as the pair's lower ``matches``."""
    side = lambda n: prefixes.select(F.col("node").alias(n), F.struct("size", "matches", "prefix").alias(f"{n}_side"))
    least, most = F.least("a_side.size", "b_side.size"), F.greatest("a_side.size", "b_side.size")
    shared = F.size(F.array_intersect("a_side.prefix", "b_side.prefix"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(least * 100 >= most * percent)
            .where(shared >= F.least("a_side.matches", "b_side.matches")).select("a", "b"))


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, as they travel to where they are compared."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def _similar(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, differences: bool = False) -> DataFrame:
    """``pairs`` (a, b) of nodes with the sizes of their sets' intersection and union, counted in full.

    With ``differences`` also the size of each set, and the shingles that only one of them has.
    """
    schema = "a long, b long, shared long, total long" + ", size_a long, size_b long, differences array<long>" * differences
    names = [column.split()[0] for column in schema.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, batch.num_rows, _PAIRS):
                some = batch.slice(start, _PAIRS)
                values, rows, sizes = [], [], []
                for name in ("left", "right"):
                    sizes.append(np.zeros(some.num_rows, np.int64))
                    for block in blocks(pa.array([unpack(x).decode() for x in some[name].to_pylist()], pa.string())):
                        found, docs = shingle_sets(block, words)
                        values.append(found)
                        rows.append(docs + block.first)
                        sizes[-1] += per_doc(rows[-1], some.num_rows)
                values, rows = np.concatenate(values), np.concatenate(rows)
                order = np.lexsort((values, rows))
                values, rows = values[order], rows[order]
                again = (values[1:] == values[:-1]) & (rows[1:] == rows[:-1])
                both = per_doc(rows[1:][again], some.num_rows)
                found = [some["a"], some["b"], pa.array(both), pa.array(per_doc(rows, some.num_rows) - both)]
                if differences:
                    single = ~(np.append(again, False) | np.append(False, again))
                    at = np.append(0, np.cumsum(per_doc(rows[single], some.num_rows))).astype(np.int32)
                    found += [*map(pa.array, sizes), pa.ListArray.from_arrays(pa.array(at), pa.array(values[single].view(np.int64)))]
                yield pa.record_batch(found, names)

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = nodes.join(wanted, "node").groupBy("node").agg(F.min("row").alias("row"))
    needed = possible(texts, chosen, "row").select("row", _packed("text").alias("packed")).join(chosen, "row")
    left = needed.select(F.col("node").alias("a"), F.col("packed").alias("left"))
    right = needed.select(F.col("node").alias("b"), F.col("packed").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        measured, schema).dropDuplicates(["a", "b"])


def _differing_alike(measured: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different ``groups`` that may be linked, by their common differences from a centre.

    ``measured`` holds nodes (a) with their centres (b), as `_similar` returns
    them with differences.  Let nodes x and y have d and e differences from a
    centre.  They are linked only if at least (d + e - most) / 2 are common,
    where ``most`` is how many shingles two linked sets of their sizes may not
    share.  The first common one, in an order for all nodes of the centre, has
    all others behind it, so each list must go on for that long.  One of the two
    isn't linked to the centre, or they would be in one group.
    """
    each = measured.select(F.col("b").alias("centre"), F.col("a").alias("node"), F.col("size_a").alias("size"),
                           (F.col("size_b") - F.col("size_a")).alias("shorter"), F.size("differences").alias("d"),
                           (F.col("shared") * 100 < F.col("total") * percent).alias("far"),
                           F.explode("differences").alias("difference"))
    key = ["centre", "difference"]
    common = each.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("centre", "node").orderBy(F.coalesce("n", F.lit(1)), "difference"))
    listed = (each.join(common, key, "left").withColumn("rest", F.col("d") - place + 1).where("n > 1")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    alike, apart = 100 + percent, 100 - percent
    far = listed.where(F.col("far") & ((F.col("d") - F.col("rest")) * percent <= F.col("size") * apart))
    other = listed.where((2 * F.col("rest") - F.col("d")) * alike > F.col("shorter") * apart).select(
        *key, *(F.col(c).alias(f"{c}_2") for c in ("node", "size", "d", "rest", "far", "component")))
    enough = 2 * F.least("rest", "rest_2") * alike >= (F.col("d") + F.col("d_2")) * alike - (F.col("size") + F.col("size_2")) * apart
    once = ~F.col("far_2") | (F.col("node") < F.col("node_2"))
    return (far.join(other, key).where((F.col("component") != F.col("component_2")) & once & enough)
            .select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each of ``documents`` (``doc_id``, ``text``).

    Two texts are linked if the intersection of their shingle sets is at least
    ``percent`` percent of the union; ``component_id`` is the smallest doc_id
    that links lead to.  A text without words is linked with nothing.  Repeated
    rows are texts with equal sets.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/similar-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        with dropped_shuffles(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    seen = Observation()
    counts = stored(_first_shingles(texts, words, percent).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
                    .observe(seen, F.sum("n").alias("all")).where("n > 1"), "counts")
    frequent = counts.where(F.col("n") > max(1, (seen.get["all"] or 0) * FREQUENT_SHARE)).select("shingle").toPandas()
    frequent = np.sort(frequent["shingle"].to_numpy(np.int64).view(np.uint64))
    nodes = stored(_nodes(texts, words, percent, frequent), "nodes")

    # Nodes that look up a shingle, by bands of size: similar ones are in one band or in two that touch.
    lookups = nodes.where("node IS NOT NULL").select(F.explode("lookups").alias("shingle"), "node", "size")
    shared = lookups.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    band = F.floor(F.log("size") / -math.log(min(percent, 99.9) / 100) + 1e-9)
    banded = stored(lookups.join(shared, "shingle", "left_semi").distinct()
                    .withColumn("band", F.explode(F.array(band, band + 1))), "banded")
    centres = (banded.groupBy("shingle", "band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("centre"))
               .where("n > 1"))
    postings = stored(banded.join(centres, ["shingle", "band"]), "postings")
    cost = postings.groupBy("node").agg(F.sum(F.col("n") - 1).alias("cost"))
    lookup = F.size("lookups")
    prefixes = stored(
        nodes.select("node", "size", "lookups", "prefix").join(cost, "node").dropDuplicates(["node"])
        .withColumn("matches", F.least(lookup, F.col("size") - lookup + 1, 1 + F.col("cost")).cast("int"))
        .select("node", "size", "matches", F.slice("prefix", F.lit(1), lookup + F.col("matches") - 1).alias("prefix")), "prefixes")

    near = F.col("shared") * 100 >= F.col("total") * percent
    stars = postings.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stored(_promising(stars, prefixes, percent), "star_pairs")
    measured = stored(_similar(stars, texts, nodes, words), "stars")
    groups = components(measured.where(near).select("a", "b"), f"{folder}/groups")

    key = ["shingle", "band"]

    def measured_from(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("centre"), (1 - F.col("shared") / F.col("total")).alias("far"))

    def mixed(members: DataFrame) -> DataFrame:
        """Lookups that nodes of several components share, with the node next to the latest centre."""
        nearest = F.min(F.struct(F.coalesce(F.element_at("distances", -1), F.lit(2.0)).alias("far"), "node", "component")).alias("next")
        return (members.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), nearest)
                .where("low <> high"))

    own = F.coalesce("component", "node").alias("component")
    placed = stored(postings.where("node <> centre").join(measured_from(measured), ["node", "centre"], "left").join(groups, "node", "left")
                    .select(*key, "node", "size", F.array("far").alias("distances"), own), "placed")
    links = measured.where(near).select("a", "b")
    left = stored(placed.join(mixed(placed).select(key), key), "left")
    left = left.withColumns({"centre": F.lit(None).cast("long"), "far": F.lit(None).cast("double")})
    rest = []
    for step in range(1, CENTRES):
        large = stored(mixed(left).where(F.col("n") > _SMALL).select(*key, F.col("next.node").alias("centre"),
                                                                     F.col("next.component").alias("centred")), f"centres-{step}")
        if large.isEmpty():
            break
        last = step == CENTRES - 1                 # all nodes' differences are needed, near and far
        members = left.drop("centre", "far").join(large, key).where("node <> centre")
        members = members if last else members.where("component <> centred")
        pairs = members.select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
        pairs = stored(pairs if last else _promising(pairs, prefixes, percent), f"star_pairs-{step}")
        more = stored(_similar(pairs, texts, nodes, words, last), f"stars-{step}")
        links = links.union(more.where(near).select("a", "b"))
        groups = components(links, f"{folder}/groups-{step}")
        left = stored(left.drop("component", "centre", "far").join(large.drop("centred"), key, "left").where("centre IS NULL OR node <> centre")
                      .join(measured_from(more), ["node", "centre"], "left").join(groups, "node", "left")
                      .select(*key, "node", "size", F.array_append("distances", F.col("far")).alias("distances"), own, "centre", "far"),
                      f"left-{step}")
        if last:
            rest.append(_differing_alike(more, groups, percent))
    left = left.join(mixed(left).select(key), key).withColumn("known", F.col("far").isNotNull() & F.lit(bool(rest)))
    right = left.select(*key, *(F.col(c).alias(f"{c}_2") for c in ("node", "size", "distances", "component", "known")))
    apart = F.exists(F.zip_with("distances", "distances_2", lambda x, y: F.coalesce(F.abs(x - y), F.lit(0.0))),
                     lambda far: far > 1 - percent / 100 + 1e-9)
    met = left.where(~F.col("known")).join(right, key).where(
        (F.col("component") != F.col("component_2")) & (F.col("known_2") | (F.col("component") < F.col("component_2"))) & ~apart
        & (F.least("size", "size_2") * 100 >= F.greatest("size", "size_2") * percent))
    rest.append(met.select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")))
    rest = stored(_promising(reduce(DataFrame.union, rest).distinct(), prefixes, percent), "rest_pairs")
    if not rest.isEmpty():
        links = links.union(_similar(rest, texts, nodes, words).where(near).select("a", "b"))
        groups = components(links, f"{folder}/all")

    grouped = nodes.select("doc_id", "node", "size").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = grouped.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of `similar_groups`, with its columns unchanged.  Of equal rows one stays."""
    row = F.xxhash64("doc_id", "text").alias("row")
    groups = similar_groups(documents.select(row.alias("doc_id"), "text"), words, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return (documents.select(F.struct("*").alias("document"), row).join(kept, "row", "left_semi")
            .dropDuplicates(["row"]).select("document.*"))
