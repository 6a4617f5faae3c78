import random

import numpy as np
from pyspark.sql import functions as F

from productgraph.llm import threshold_search


def test_matches_a_full_search(spark, monkeypatch):
    pick = random.Random(5)
    rows = [(i, [pick.choice([pick.uniform(-1, 1), 0.5]) for _ in range(6)], "x") for i in range(400)]
    rows += [(400, [0.0] * 6, "x"), (401, [1.0], "x"), (402, None, "x"), (403, [1.0, None] * 3, "x"),
             (404, [float("nan")] * 6, "x"), (405, [float("inf")] * 6, "x"), rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    usable = {i: np.floor(1024 * np.array((v + [0] * 6)[:6], np.float32).astype(float)).astype(int)
              for i, v, _ in rows if i not in (402, 403, 404, 405)}
    expected = []
    for q in usable:
        if q % 20 == 0:
            best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    monkeypatch.setattr(threshold_search, "CANDIDATE_ROWS", 150)
    monkeypatch.setattr(threshold_search, "QUERY_ROWS", 8)
    found = threshold_search.top_k(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert threshold_search.top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert [r.rank for r in threshold_search.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()] == [1, 2]


def test_the_walk_ends_early():
    """With one long component, the first rows of its list settle the answer."""
    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    rows = np.column_stack([np.arange(5000.0), np.zeros(5000)]).view(Counted)
    list(threshold_search.threshold_top(np.array([[1.0, 0.0]]), np.array([-1]), rows, np.arange(5000), 3))
    assert 3 <= Counted.scored < 500


def test_only_empty_vectors(spark):
    vectors = spark.createDataFrame([(i, []) for i in range(4)], "vec_id long, embedding array<float>")
    found = threshold_search.top_k(vectors, F.col("vec_id") == 0, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (0, 2, 2, 0)]
