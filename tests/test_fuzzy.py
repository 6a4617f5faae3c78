"""Token-sort scores and fuzzy category search against a pure-Python model."""

import re
from productgraph.operators.search import fuzzy_categories


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def key(s):
    return " ".join(sorted(t for t in re.sub(r"[^\w]|_", " ", s.lower()).split(" ") if t))


def model(query, names, limit=15, cut=60):
    q = query.strip().lower() if query is not None else None
    if q is None or len(q) < 2:
        return []
    scored = []
    for n in set(names):
        a, b = key(q), key(n)
        if len(a) + len(b) == 0:
            continue
        s = 200 * lcs_dp(a, b) / (len(a) + len(b))
        if round(s) >= cut:
            scored.append((-s, n))
    return [n for _, n in sorted(scored)[:limit]]


def test_fuzzy_categories_match_model(spark):
    names = ["Books", "Science Fiction", "Sci-Fi & Fantasy", "Music", "Música Latina", "Jazz", "Blues",
             "Kids' Books", "Cookbooks, Food & Wine", "Outdoors", "Toys & Games", "Travel", "Boxed Sets"]
    # Typed queries made up for the test, with typos, blanks and accents.
    typed = ["boks", "sci fi", "  MUSICA ", "b", None, "toys games", "cook books", "fantasy sci", "zz",
             "travle", "ou", "  "]
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "request_id long, arg string")
    cats = spark.createDataFrame([(i, n) for i, n in enumerate(names)] + [(99, "Books")],
                                 "product_id long, category string")
    got = {}
    for r in fuzzy_categories(reqs, cats).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.category))
    for i, t in enumerate(typed):
        assert [c for _, c in sorted(got.get(i, []))] == model(t, names), t
