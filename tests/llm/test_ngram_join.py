import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from productgraph.llm import ngram_join
from productgraph.llm.components import components
from productgraph.llm.ngram_join import keep_one, similar_groups


def plain_groups(rows, words, percent):
    """(doc_id, set size, smallest doc_id reachable), by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and group[i] != group[j] and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_groups_match_all_pairs(documents, odd_texts):
    for words, percent in ((3, 90), (5, 80)):
        found = similar_groups(documents, words, percent).collect()
        assert sorted(map(tuple, found), key=str) == plain_groups(odd_texts, words, percent)


def test_one_of_each_group_stays(documents, odd_texts):
    kept = keep_one(documents, 5, 80)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    groups = {}
    for i, size, lowest in plain_groups(odd_texts, 5, 80):
        groups.setdefault(lowest if size else (i, "alone"), set()).add(i)
    assert all(len(ids & group) == 1 for group in groups.values())


def test_no_documents(documents):
    assert similar_groups(documents.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_large_star(spark, tmp_path):
    path = [(i, i + 1) for i in range(40)]
    star = [(1000 + i, 500) for i in range(50)]
    links = spark.createDataFrame(path + star + [(7, 7), (900, 900)], "a long, b long")
    found = {r.node: r.component for r in components(links, str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 500 for i in [500, *range(1000, 1050)]}


def test_edited_copies_that_are_near_only_to_the_original(spark):
    pick = random.Random(11)
    rows = []
    for family in range(2):                    # made up: 40 copies of a text, each with a few words replaced
        text = [f"f{family}w{i}" for i in range(120)]
        for copy in range(40):
            words = list(text)
            for _ in range(pick.randint(0, 3) if copy else 0):
                words[pick.randrange(len(words))] = f"new{pick.randint(0, 10 ** 9)}"
            rows.append((100 * family + copy, " ".join(words)))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, found), key=str) == plain_groups(rows, 3, 90)


def test_large_family_of_copies_edited_in_different_places(spark):
    pick = random.Random(5)
    text = [f"w{i}" for i in range(150)]
    rows = []
    for copy in range(260):                    # made up: up to twelve words are replaced, dropped or added
        words = list(text)
        for _ in range(pick.randint(1, 12)):
            at = pick.randrange(len(words))
            words[at:at + pick.randint(0, 1)] = [f"new{pick.randint(0, 10 ** 9)}"] * pick.randint(0, 1)
        rows.append((copy, " ".join(words)))
        if copy % 9 == 0:                      # a copy of a copy, often far from all others
            words[pick.randrange(len(words))] = "again"
            rows.append((1000 + copy, " ".join(words)))
    for words, percent in ((3, 90), (5, 80)):
        found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
        assert sorted(map(tuple, found), key=str) == plain_groups(rows, words, percent)


def test_only_texts_that_are_compared_travel(spark):
    rows = [(i, " ".join(f"t{i}w{k}" for k in range(30))) for i in range(400)]
    texts = spark.createDataFrame(rows, "row long, text string")
    nodes = texts.select("row", F.col("row").alias("node"))
    pairs = spark.createDataFrame([(3, 4)], "a long, b long")
    packed = spark.sparkContext.accumulator(0)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        packed.add(len(texts))
        return ngram_join._packed.func(texts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_join, "_packed", counted)
        found = ngram_join._similar(pairs, texts, nodes, 3).collect()
    assert [tuple(r) for r in found] == [(3, 4, 0, 56)]
    assert 2 <= packed.value <= 8
