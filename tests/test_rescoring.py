"""Rescoring after a change equals scoring everything anew, and reaches no further than the change."""

import random

from productgraph import schemas
from productgraph.operators.rescoring import changed_sources, rescore
from productgraph.operators.scoring import propagate_cents


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, f) for (a, b), f in pairs.items()], schemas.COPURCHASE_WEIGHTS)


def _cents(spark, cents):
    return spark.createDataFrame(list(cents.items()), "product_id long, cents long")


def _last(rounds):
    return {r.product_id: r.rounds[-1] for r in rounds.collect()}


def test_a_changed_graph_is_scored_like_a_new_one(spark):
    dice = random.Random(5)
    cents = {p: dice.randrange(0, 5000) for p in range(40)}
    pairs = {(dice.randrange(40), dice.randrange(40)): dice.randrange(2, 9) for _ in range(90)}
    before = _edges(spark, pairs)
    rounds = rescore(None, _cents(spark, cents), before)
    full = propagate_cents(_cents(spark, cents), before)
    assert _last(rounds) == {r.product_id: r.cents for r in full.collect()}

    for pair in list(pairs)[:3]:
        del pairs[pair]                                      # links that went,
    pairs[(7, 8)], pairs[(8, 41)] = 5, 3                     # came or got another weight,
    pairs[list(pairs)[10]] += 4
    del cents[12]                                            # a product that went, with its links,
    pairs = {pair: f for pair, f in pairs.items() if 12 not in pair}
    cents[41], cents[3] = 900, cents[3] + 1                  # one that came, and one with new reviews
    after = _edges(spark, pairs)
    again = rescore(rounds, _cents(spark, cents), after, changed_sources(before, after))
    full = propagate_cents(_cents(spark, cents), after)
    assert _last(again) == {r.product_id: r.cents for r in full.collect()}


def test_only_products_within_reach_of_a_change_are_scored(spark):
    """In a chain, a change at the end moves the five products before it; stored scores beyond them stay as they are."""
    chain = {(p, p + 1): 2 for p in range(10)}
    cents = {p: 6400 for p in range(11)}
    rounds = {r.product_id: r.rounds for r in rescore(None, _cents(spark, cents), _edges(spark, chain)).collect()}
    marked = {p: ([6400] + [-1] * 5 if p < 5 else values) for p, values in rounds.items()}      # never computed again
    cents[10] = 12800
    again = _last(rescore(spark.createDataFrame(list(marked.items()), schemas.SCORE_ROUNDS), _cents(spark, cents),
                          _edges(spark, chain), _edges(spark, {(99, 98): 2}).select("src").limit(0)))
    assert [again[p] for p in range(5)] == [-1] * 5
    assert all(again[p] > rounds[p][-1] for p in range(5, 11))


def test_nothing_changed(spark):
    edges, cents = _edges(spark, {(1, 2): 2}), _cents(spark, {1: 100, 2: 300})
    rounds = rescore(None, cents, edges)
    assert _last(rescore(rounds, cents, edges, changed_sources(edges, edges))) == _last(rounds) == {1: 250, 2: 300}
