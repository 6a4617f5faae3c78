"""Distributed positions and forward fill against plain Python, with one group holding most rows."""

import random

from pyspark.sql import functions as F

from productgraph.operators.ranking import fill_forward, positions_within


def test_positions_within_hot_group(spark):
    random.seed(3)
    rows = [("hot" if random.random() < 0.7 else f"g{random.randint(0, 9)}", random.randint(0, 50), i)
            for i in range(3000)]
    rows += [(None, 5, 5000), (None, 1, 5001)]
    df = spark.createDataFrame(rows, "g string, v int, id long").repartition(5)
    got = {(r.g, r.id): r.position for r in
           positions_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "position").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(members)})
    assert got == want


def test_fill_forward_across_partitions(spark):
    rows = []
    for f in ("a", "b"):
        for n in range(1, 2001):
            rows.append((f, n, n if n % 97 == 3 else None))
    df = spark.createDataFrame(rows, "f string, n long, m long").repartition(7)
    got = {(r.f, r.n): r.filled for r in fill_forward(df, ["f"], "n", "m", "filled").collect()}
    for f, n, _ in rows:
        starts = [x for x in range(1, n + 1) if x % 97 == 3]
        assert got[(f, n)] == (starts[-1] if starts else None)
