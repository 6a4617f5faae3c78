"""Score propagation against a pure-Python model, with hot targets split off or not."""

import random

import pytest

from productgraph.operators.scoring import propagate_cents


def model(base, edges, rounds):
    t = dict(base)
    for _ in range(rounds):
        nxt = {}
        for p, b in base.items():
            out = [(q, f) for s, q, f in edges if s == p and q in base]
            if out:
                w = sum(f for _, f in out)
                num = sum(f * t[q] for q, f in out)
                nxt[p] = b + (2 * num + 2 * w) // (4 * w)
            else:
                nxt[p] = b
        t = nxt
    return t


@pytest.mark.parametrize("hot_floor", [1, 10_000])
def test_propagation_matches_model(spark, hot_floor):
    rng = random.Random(9)
    base = {p: rng.choice([0, 0, 150, 399, 1234, 88000]) for p in range(1, 80)}
    pairs = {(rng.randint(1, 79), rng.randint(1, 79)) for _ in range(300)}
    pairs |= {(p, 7) for p in range(1, 80)}                   # product 7 is every product's target
    pairs |= {(5, 1000)}                                       # a target outside the scored products
    edges = [(s, d, rng.randint(2, 6)) for s, d in sorted(pairs)]
    intrinsic = spark.createDataFrame(sorted(base.items()), "product_id long, cents long")
    strong = spark.createDataFrame(edges, "src long, dst long, frequency long").repartition(3)
    got = {r.product_id: r.cents for r in propagate_cents(intrinsic, strong, 5, hot_floor=hot_floor).collect()}
    assert got == model(base, edges, 5)
