"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks of bounded size.  In a block every dimension
has a list of the rows sorted by their component.  A query walks all lists at
once from the end that helps its score, and scores each row that it meets.
No row further down can score more than the components at the depth reached
would together; once that is less than the kth best score, the walk ends.

Components are turned into integers, so scores are exact and ties are real.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CANDIDATE_ROWS = 16_384        # about so many in a block
QUERY_ROWS = 16_384
SCALE = 1024
_DEPTH = 64                    # rows taken from each list at first; twice as many each time after


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components, in rows of ``width``; what a shorter vector lacks is 0."""
    size = np.asarray(vectors.value_lengths())
    flat = np.floor(SCALE * np.asarray(vectors.flatten(), np.float64))
    out = np.zeros((len(size), width))
    out[np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def threshold_top(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Positions (query, row) and scores of each query's best ``k`` rows of another id, ties to smaller ids."""
    order = np.argsort(rows, axis=0)
    exact = len(rows) and len(queries) and np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] < 2 ** 53
    if not exact:                                                # doubles would round
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    each = np.arange(rows.shape[1])
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        used = each[query != 0]
        lists = np.where(query[used] > 0, order[::-1][:, used], order[:, used]) if len(used) else order[:, :1]
        seen = ids == own
        found, scores = np.zeros(0, np.int64), np.zeros(0, rows.dtype)
        depth, step = 0, _DEPTH
        while depth < len(rows):
            met = np.zeros(len(rows), bool)
            met[lists[depth:depth + step]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            found, scores = np.append(found, new), np.append(scores, rows[new] @ query)
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            depth, step = depth + step, 2 * step
            if len(used) and depth < len(rows) and len(found) == k:
                bound = (rows[lists[depth - 1], used] * query[used]).sum()
                if bound < scores[-1]:
                    break
        yield np.full(len(found), q), found, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best rows for each query row of ``vectors`` (``vec_id``, ``embedding``), the row itself left out.

    Scores are inner products of the vectors' components times 1024, rounded
    down.  Vectors that are null or hold a null or non-finite component take no
    part; one that is shorter than others lacks components, which count as 0.
    Of several rows with one id the smallest vector counts.  Returns query_id,
    rank, vec_id and score; fewer than ``k`` rows if there are no more.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(F.col("embedding").isNotNull() & usable)
            .groupBy("vec_id", "is_query").agg(F.min("embedding").alias("embedding")))
    size = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1)), F.max(F.size("embedding"))).first()
    width = max(size[2] or 0, 1)                                 # empty vectors score 0
    candidate_blocks, query_blocks = (max(1, math.ceil(n / most)) for n, most in zip(size, (CANDIDATE_ROWS, QUERY_ROWS)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = rows.select("vec_id", "embedding", dealt(candidate_blocks).alias("c"), every(query_blocks).alias("q"))
    queries = rows.where("is_query").select("vec_id", "embedding", dealt(query_blocks).alias("q"),
                                            every(candidate_blocks).alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        parts = list(threshold_top(_matrix(right["embedding"].combine_chunks(), width), query_ids,
                                   _matrix(left["embedding"].combine_chunks(), width), ids, k))
        q, found, scores = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": query_ids[q], "vec_id": ids[found], "score": scores.astype(np.int64)})

    hits = (candidates.groupBy("q", "c").cogroup(queries.groupBy("q", "c"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
