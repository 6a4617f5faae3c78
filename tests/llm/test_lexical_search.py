import math
import re
from collections import Counter

import pytest

from productgraph.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(items, documents, k):
    """Every document scored for every item, by the formula as it is written."""
    found = [(doc_id, terms(text)) for doc_id, text in documents]
    found = [(i, t, sum(t.values())) for i, t in found if t]
    total, length = len(found), sum(n for *_, n in found)
    df = Counter(t for _, counts, _ in found for t in counts)
    rows = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for doc_id, counts, n in found:
            m = 100 - 25 + (25 * n * total) // length
            scores.append((sum(times * math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                               * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * m)) for t, times in terms(text).items()), doc_id))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is not None, s[1] or 0))[:k]
        rows += [(item_id, rank + 1, doc_id, score) for rank, (score, doc_id) in enumerate(best)]
    return rows


@pytest.mark.parametrize("k, block_terms", [(20, 1 << 20), (3, 10)])
def test_matches_a_plain_search(spark, documents, odd_texts, k, block_terms):
    items = [(1, "the river runs past old mills"), (2, None), (3, ""), (4, "Small small QUICK fish; tail3 more3"), (5, "é日本🙂 one"),
             (6, odd_texts[5][1]), (6, odd_texts[5][1]), (7, "unknownword"), (8, odd_texts[14][1][:900]), (None, "same line x y z")]
    table = spark.createDataFrame([(*i, "", 0) for i in items], "item_id long, text string, row string, n int")
    found = [tuple(r) for r in lexical_search.top_documents(table, documents, k, block_terms).collect()]
    order = lambda row: tuple((x is not None, x or 0) for x in row)
    assert sorted(found, key=order) == sorted(plain_search(items, odd_texts, k), key=order)


def test_terms_most_documents_hold(spark):
    texts = [(i, "common word " + ("rare" if i % 50 == 0 else f"own{i}") + " common" * (i % 4)) for i in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = [(1, "common rare"), (2, "word"), (3, "common own7 own9")]
    found = lexical_search.top_documents(spark.createDataFrame(items, "item_id long, text string"), documents, 20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(items, texts, 20))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.top_documents(items.limit(0), documents).count() == 0
    assert lexical_search.top_documents(items, documents.limit(0)).count() == 0
