import random
import re
from collections import Counter

import pytest

from productgraph.llm.suffix_automata import SuffixAutomaton, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(texts: list[str | None], width: int) -> list[tuple[int, int, str]]:
    """Every window counted, every word of a repeated one taken out."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    found = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


def check(spark, texts, width, shard_stretches):
    documents = spark.createDataFrame([(i, t, "", 1) for i, t in texts], "doc_id long, text string, row string, n int").repartition(3)
    rows = without_repeated_passages(documents, width, shard_stretches).select("document.doc_id", "cut.*").collect()
    got = Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in rows)
    assert got == Counter((i, *found) for (i, _), found in zip(texts, plain_removal([t for _, t in texts], width)))


@pytest.mark.parametrize("width, shard_stretches", [(35, 500), (4, 3)])
def test_odd_texts(spark, odd_texts, width, shard_stretches):
    check(spark, odd_texts, width, shard_stretches)


def test_shared_passages_in_many_texts(spark):
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(300):                       # made up: one passage, whole, cut short or altered, among other words
        own = [f"w{pick.randint(0, 3)}" if i % 3 else f"o{i}x{k}" for k in range(30)]
        part = passage[pick.randint(0, 20):pick.randint(40, 60)]
        if i % 4 == 0:
            part[pick.randrange(len(part))] = "other"
        texts.append((i, " ".join(own[:15] + part + own[15:])))
    check(spark, texts, 35, 10)
    check(spark, texts, 9, 40)


def test_empty_table(spark, documents):
    assert without_repeated_passages(documents.limit(0)).count() == 0


def test_automaton_counts_every_sequence():
    pick = random.Random(7)
    texts = [[pick.randint(0, 2) for _ in range(pick.randint(0, 30))] for _ in range(20)]
    automaton = SuffixAutomaton()
    for k, text in enumerate(texts):
        automaton.add(text, 1 + k % 3)
    automaton.finish()
    for width in (1, 3, 6):
        seen = Counter()
        for k, text in enumerate(texts):
            for i in range(len(text) - width + 1):
                seen[tuple(text[i:i + width])] += 1 + k % 3
        for text in [*texts, [0, 1, 2, 5, 0, 1, 2, 2, 1, 0, 0]]:
            expected = [0] * min(width - 1, len(text)) + [seen[tuple(text[i:i + width])] for i in range(len(text) - width + 1)]
            assert list(automaton.occurrences(text, width)) == expected
