"""How product scores developed while dated co-purchase snapshots came in."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph import schemas
from productgraph.operators import graph as g
from productgraph.operators import scoring
from productgraph.operators.rescoring import rescore
from productgraph.plans.graph import CatalogGraph
from productgraph.session import job_dir, reliable_checkpoint
from productgraph.sources.storage import input_fingerprint, is_complete, materialized, read_stored, write_keyed
from productgraph.sources.tables import table_path


def _snapshots(edges: DataFrame) -> list[tuple[str, str]]:
    """Each snapshot in text order, with a digest of the files that hold it and all earlier ones.

    Reads the snapshot column alone.  There is one row for each dated snapshot.
    """
    files = edges.select("snapshot", F.xxhash64("_metadata.file_path", "_metadata.file_size",
                                                "_metadata.file_modification_time").alias("file")).distinct()
    found, so_far = [], ""
    for row in files.groupBy("snapshot").agg(F.sum(F.col("file").cast("decimal(38,0)")).alias("files")).orderBy("snapshot").collect():
        so_far = hashlib.sha1(f"{so_far}|{row.snapshot}|{row.files}".encode("utf-8")).hexdigest()[:16]
        found.append((row.snapshot, so_far))
    return found


def score_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product's total score after each snapshot, all earlier ones merged into it.

    The merged pair counts and the scores reached are stored after each snapshot.
    A new snapshot is added to the stored counts without reading the earlier ones
    again, and only products that its pairs can reach are rescored.  A run that was
    stopped goes on after the last snapshot it finished.
    """
    root = out_dir or job_dir(spark, "score_history", tables_dir)
    graph = CatalogGraph.from_dir(spark, tables_dir)
    edges, ids = graph.tables.copurchase_edges, g.product_ids(graph.products)
    inputs = input_fingerprint(spark, [table_path(tables_dir, t) for t in ("catalog_products", "product_reviews")])
    scores_root = f"{root}/scores/{inputs}"
    intrinsic = materialized(spark, f"{scores_root}/intrinsic",
                             lambda: scoring.intrinsic_cents(graph.products, graph.review_edges), ["product_id"])
    weights = spark.createDataFrame([], schemas.COPURCHASE_WEIGHTS)
    rounds = None
    history = []
    for snapshot, digest in _snapshots(edges):
        added = edges.where(F.col("snapshot") == snapshot).select("src", "dst")
        merged = materialized(spark, f"{root}/weights/{digest}", lambda: g.merge_weights(weights, added),
                              ["src", "dst"], schemas.COPURCHASE_WEIGHTS)
        path = f"{scores_root}/{digest}"
        if not is_complete(spark, path):
            strong = reliable_checkpoint(g.keep_known_endpoints(g.strong_copurchases(merged), ids))
            touched = strong.join(added.distinct(), ["src", "dst"], "left_semi").select("src").distinct()
            write_keyed(rescore(rounds, intrinsic, strong, touched), path, ["product_id"])
        weights, rounds = merged, read_stored(spark, path, schemas.SCORE_ROUNDS)
        history.append(rounds.select(F.lit(snapshot).alias("snapshot"), "product_id",
                                     (F.element_at("rounds", -1) / 100.0).alias("total_score")))
    return reduce(DataFrame.unionByName, history) if history else spark.createDataFrame([], schemas.SCORE_HISTORY)
