"""Bundles, category affinity, reviewers of like taste and score history on small rows with known answers."""

import itertools
import random

from productgraph import schemas
from productgraph.operators.affinity import category_affinity, product_bundles
from productgraph.plans.history import score_history
from productgraph.plans.queries import propagate_scores
from golden import write_tables


def test_a_bundle_counts_every_direction(spark):
    rows = [(1, 2, 2), (2, 3, 3), (3, 1, 2), (1, 3, 4), (1, 1, 9), (3, 4, 2)]
    assert [tuple(r) for r in product_bundles(spark.createDataFrame(rows, schemas.COPURCHASE_WEIGHTS)).collect()] == [(1, 2, 3, 11)]


def test_bundles_of_a_best_seller(spark):
    """Product 0 is linked with all others; all sets of three are compared with a plain search."""
    dice = random.Random(3)
    pairs = {(0, p): 2 for p in range(1, 40)} | {(dice.randrange(40), dice.randrange(40)): 3 for _ in range(120)}
    turned = {(b, a): f for (a, b), f in pairs.items()}
    linked = lambda a, b: (a, b) in pairs or (b, a) in pairs
    expected = {(a, b, c): sum(pairs.get(p, 0) for p in itertools.permutations((a, b, c), 2))
                for a, b, c in itertools.combinations(range(40), 3) if linked(a, b) and linked(b, c) and linked(a, c)}
    for graph in (pairs, turned):
        edges = spark.createDataFrame([(*pair, f) for pair, f in graph.items()], schemas.COPURCHASE_WEIGHTS)
        assert {tuple(r)[:3]: r.frequency for r in product_bundles(edges).collect()} == expected


def test_affinity_counts_products_without_a_category(spark):
    weights = spark.createDataFrame([(1, 2, 4), (3, 4, 6)], schemas.COPURCHASE_WEIGHTS)
    links = spark.createDataFrame([(1, "a"), (2, "b")], schemas.CATEGORY_MEMBERS)
    assert [tuple(r) for r in category_affinity(weights, links).collect()] == [("a", "b", 4, 2.5)]


def _in_common(given):
    both = lambda a, b: sum(x is not None and y is not None for x, y in zip(given[a], given[b]))
    return {(a, b): both(a, b) for a, b in itertools.combinations(sorted(given), 2) if both(a, b) >= 5}


def test_scores_after_each_snapshot(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"))
    first = {(r.snapshot, r.product_id): r.total_score for r in score_history(spark, tables, str(tmp_path / "out")).collect()}
    assert len(first) == 16
    # 1 -> 2 has weight 2 from 0312 on, 2 -> 1 from 0505 on; product 3 never leads anywhere twice.
    assert first["0302", 1] < first["0312", 1] < first["0505", 1] == first["0601", 1]
    assert first["0312", 2] < first["0505", 2]
    later = spark.createDataFrame([("0701", 3, 2), ("0701", 3, 2)], schemas.COPURCHASE_EDGES)
    later.coalesce(1).write.mode("append").parquet(f"{tables}/copurchase_edges.parquet")
    again = {(r.snapshot, r.product_id): r.total_score for r in score_history(spark, tables, str(tmp_path / "out")).collect()}
    assert first.items() <= again.items()
    anew = {("0701", r.product_id): r.total_score for r in propagate_scores(spark, tables).collect()}
    assert anew.items() <= again.items() and again["0701", 3] > again["0601", 3]
    assert len(list((tmp_path / "out" / "weights").iterdir())) == 5        # four were merged before, and one now
