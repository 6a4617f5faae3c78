"""Pairing of searches with the next selection, and suggestions minus selected names."""

import datetime as dt
import random

from pyspark.sql import functions as F

from productgraph.operators.search import next_selection, suggest_categories

T0 = dt.datetime(2006, 1, 1)


def model(searches, selections):
    out = {}
    for sid, st in searches:
        later = [(t, rid) for rid, t in selections if t >= st]
        out[sid] = min(later)[1] if later else None
    return out


def test_next_selection_matches_model(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1, 10_000), 400)
    rows = [(i, T0 + dt.timedelta(minutes=rng.randrange(0, 300))) for i in ids]
    searches, selections = rows[:250], rows[250:]
    searches.append((20_001, T0 + dt.timedelta(days=30)))           # nothing follows it
    selections += [(20_002, selections[0][1]), (5, selections[0][1])]  # ties at one instant
    schema = "request_id long, requested_at timestamp"
    got = {r.request_id: r.selection_id for r in
           next_selection(spark.createDataFrame(searches, schema).repartition(3),
                          spark.createDataFrame(selections, schema).repartition(4)).collect()}
    assert got == model(searches, selections)


def test_suggestions_drop_selected_names_after_the_cut(spark):
    fuzzy = spark.createDataFrame([(1, 1, "Books"), (1, 2, "Bookends"), (1, 3, "Boots"), (2, 1, "Music")],
                                  "request_id long, rank int, category string")
    pairing = spark.createDataFrame([(1, 10), (2, None)], "request_id long, selection_id long")
    selections = spark.createDataFrame([(10, "Bookends|Music")], "request_id long, arg string")
    got = sorted(tuple(r) for r in suggest_categories(fuzzy, pairing, selections).collect())
    assert got == [(1, 1, "Books"), (1, 3, "Boots"), (2, 1, "Music")]
