"""A Merkle manifest of a table, and a check of every row against it.

A row's leaf is a digest of its fields.  The leaves of each language are in
order of ``doc_id``; every two successive nodes of a level are digested to one
node of the next, until one is left.  The languages' nodes are joined in the
same way to a single root.

Levels are built from runs of 4,096 successive nodes, twelve levels at a time,
so no task holds more, however many leaves a language has.  Each node of a run
is stored with the run's top as its parent, and with the siblings on the way
there.  A recursive query then climbs from all leaves at once: every step joins
the nodes reached to their parents, appends the siblings and folds the digest,
so a changed row is known by another root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph.operators.ranking import positions_within
from productgraph.session import shared_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 12                    # built at once, from 2**12 nodes
_NODE = "struct<tree:long,level:int,place:long>"
_NODES = f"tree long, n long, node {_NODE}, parent {_NODE}, digest binary, siblings array<struct<first:boolean,digest:binary>>"

_APPEND = "transform(filter(n.siblings, s -> s.digest IS NOT NULL), s -> s.digest)"
_FOLD = """aggregate(n.siblings, {below}, (below, s) -> unhex(sha2(lower(concat(
    if(s.first, hex(s.digest), ''), hex(below), if(s.first OR s.digest IS NULL, '', hex(s.digest)))), 256)))"""

# Each leaf's own run is met once; all runs above are few, so the recursion needn't move the leaves again.
CLIMB = f"""
WITH RECURSIVE climb(doc_id, tree, digest, node, siblings, folded) AS (
    SELECT l.doc_id, l.tree, l.digest, coalesce(n.parent, l.node), coalesce({_APPEND}, CAST(array() AS ARRAY<BINARY>)),
           coalesce({_FOLD.format(below="l.received")}, l.received)
    FROM {{leaves}} l LEFT JOIN {{runs}} n ON n.node = l.node
    UNION ALL
    SELECT c.doc_id, c.tree, c.digest, n.parent, concat(c.siblings, {_APPEND}), {_FOLD.format(below="c.folded")}
    FROM climb c JOIN {{nodes}} n ON n.node = c.node
)
SELECT * FROM climb
"""


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each as ``bytes:value`` or ``-`` for null; ``changed`` replaces some of them."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, FIELDS)), 256))


def _parents(digests: list[bytes]) -> list[bytes]:
    text = [x.hex() for x in digests]
    return [sha256("".join(text[i:i + 2]).encode()).digest() for i in range(0, len(text), 2)]


def _nodes(tree: int, level: int, places: np.ndarray) -> pa.StructArray:
    same = lambda value, kind: pa.array(np.full(len(places), value), kind)
    return pa.StructArray.from_arrays([same(tree, pa.int64()), same(level, pa.int32()), pa.array(places, pa.int64())],
                                      ["tree", "level", "place"])


def _grow(run: pa.Table, levels: int) -> pa.Table:
    """The top of a run of successive nodes of a tree, at most ``levels`` levels up, and each node's way there.

    The top comes first and has no parent.  Runs begin at multiples of 2**levels.
    """
    tree, n = run["tree"][0].as_py(), run["n"][0].as_py()
    run = run.append_column("place", pa.chunked_array([run["node"].combine_chunks().field("place")])).sort_by("place")
    level, places = run["node"][0].as_py()["level"], run["place"].to_numpy()
    height = min(levels, (n - 1).bit_length())
    built = [run["digest"].to_pylist()]
    for _ in range(height):
        built.append(_parents(built[-1]))
    sizes = np.array([len(digests) for digests in built[:-1]], np.int64)
    begins = np.cumsum(sizes) - sizes
    above = np.arange(len(run))[:, None] >> np.arange(height)
    known = (above ^ 1) < sizes
    siblings = pa.array([x for digests in built[:-1] for x in digests], pa.binary()).take(
        pa.array((begins + (above ^ 1)).ravel(), mask=~known.ravel()))
    first = pa.array((above & 1).ravel().astype(bool))
    ways = pa.ListArray.from_arrays(pa.array(np.arange(len(run) + 1, dtype=np.int32) * height),
                                    pa.StructArray.from_arrays([first, siblings], ["first", "digest"]))
    n_above = -(-n >> height) if height else n
    top = _nodes(0, 0, np.array([tree - 1])) if n_above == 1 and tree else _nodes(tree, level + height, places[:1] >> height)
    return pa.table({
        "tree": np.full(len(run) + 1, tree), "n": np.append(n_above, np.full(len(run), n)),
        "node": pa.concat_arrays([top, _nodes(tree, level, places)]),
        "parent": pa.concat_arrays([pa.nulls(1, top.type), top.take(pa.array(np.zeros(len(run), np.int64)))]),
        "digest": pa.array([built[-1][0], *built[0]], pa.binary()), "siblings": pa.concat_arrays([pa.nulls(1, ways.type), ways])})


def _build(level: DataFrame, levels: int, folder: str) -> list[str]:
    """Store the nodes of some trees, given their leaves (tree, n, node, digest); returns one path a step, from the leaves up.

    A tree's top has no parent, and neither do the copies of nodes that one step hands on to the next (``n`` > 1).
    """
    spark, steps = level.sparkSession, []
    while not steps or not level.isEmpty():
        steps.append(f"{folder}/{len(steps)}")
        (level.groupBy("tree", F.shiftright("node.place", levels).alias("run"))
         .applyInArrow(lambda run: _grow(run, levels), _NODES).write.parquet(steps[-1]))
        level = (spark.read.schema(_NODES).parquet(steps[-1]).where("parent IS NULL AND n > 1")
                 .select("tree", "n", "node", "digest"))
    return steps


@contextmanager
def _all_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop with an error at a number of rows; here they return as many as there are leaves and levels."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def verify_rows(documents: DataFrame, received: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents`` and check each row, as ``received``, against its root.

    ``received`` has columns that differ from those of the manifest, by name.
    Returns doc_id and, as lower-case hex, leaf, subroot (of the language),
    root, proof_sha256 (a digest of the siblings on the way up) and
    folded_root, and whether that equals the root.  ``levels`` are built at once.

    Null fields count as such and null languages are a language of their own,
    the first.  Rows with one doc_id are in order of their leaves, and equal
    rows are leaves of their own.  Other columns don't matter; no rows give none.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/merkle-{uuid.uuid4().hex}"
    leaves = documents.select("doc_id", "lang", leaf_digest().alias("digest"), leaf_digest(**(received or {})).alias("received"))
    placed = positions_within(leaves, ["lang"], [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("received")], "place")
    placed.withColumn("place", F.col("place") - 1).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    trees = positions_within(placed.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), [], [F.col("lang").asc_nulls_first()], "tree")
    node = lambda tree, place: F.struct(tree.cast("long").alias("tree"), F.lit(0).alias("level"), place.alias("place"))
    joins = node(F.lit(0), F.col("tree") - 1)                    # a language's top is a leaf of the tree that joins them
    leaf = node(F.col("tree"), F.col("place"))
    (placed.alias("l").join(trees.alias("t"), F.expr("l.lang <=> t.lang")).select("l.*", "t.n", "t.tree")
     .select("doc_id", "tree", "n", "digest", "received", leaf.alias("leaf"), F.when(F.col("n") == 1, joins).otherwise(leaf).alias("node"))
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")

    read = lambda steps: spark.read.schema(_NODES).parquet(*steps)
    grown = _build(leaves.select("tree", "n", F.col("leaf").alias("node"), "digest"), levels, f"{folder}/languages")
    tops = read(grown).where("parent IS NULL AND n = 1").select("tree", "digest")
    joined = _build(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("n"),
                                joins.alias("node"), "digest"), levels, f"{folder}/root")
    root = read(joined).where("parent IS NULL AND n = 1").first()
    digest, level = (bytes(root["digest"]), root["node"]["level"]) if root else (b"", 0)
    # A tree of one node is its own top: there is no way up from it.
    ways = lambda steps: read(steps).where("parent IS NOT NULL AND size(siblings) > 0").select("node", "parent", "siblings")
    with _all_rows(spark):
        (spark.sql(CLIMB, leaves=leaves, runs=ways(grown[:1]), nodes=ways(grown[1:] + joined))
         .where((F.col("node.tree") == 0) & (F.col("node.level") == level)).write.parquet(f"{folder}/climb"))
    text = lambda value: F.lower(F.hex(value))
    return spark.read.parquet(f"{folder}/climb").join(tops.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), F.lit(digest.hex()).alias("root"),
        F.sha2(F.array_join(F.transform("siblings", text), ""), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"), (F.col("folded") == F.lit(digest)).alias("verified"))
