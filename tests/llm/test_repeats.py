from collections import Counter

from productgraph.llm.repeats import without_repeats


def plain_cut(texts: list[bytes], size: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[s:s + size] for t in texts for s in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        end = 0
        for s in range(len(t) - size + 1):
            if seen[t[s:s + size]] > 1:
                for k in range(max(s, end), s + size):
                    gone[k] = True
                end = s + size
        out.append((bytes(b for b, g in zip(t, gone) if not g),
                    sum(g and not before for g, before in zip(gone, [False, *gone]))))
    return out


def test_cuts_match_a_plain_search(documents, odd_texts):
    texts = [(t or "").encode() for _, t in odd_texts]
    for size, batches in ((60, 3), (200, 1)):
        found = without_repeats(documents, size, batches).select("document.*", "cut.*").collect()
        expected = [(i, len(t), len(t) - len(kept), spans, kept)
                    for (i, _), t, (kept, spans) in zip(odd_texts, texts, plain_cut(texts, size))]
        assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=str) == \
            sorted(expected, key=str)


def test_whole_characters(spark):
    rows = [(1, "日" * 30 + "a"), (2, "b" + "日" * 30)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20, 2, characters=True)
    assert sorted(bytes(r.kept).decode() for r in found.select("cut.kept").collect()) == ["a", "b"]


def test_no_documents(documents):
    assert without_repeats(documents.limit(0), 50, 2).count() == 0


def test_one_occurrence_stays(spark, documents, odd_texts):
    texts = [(t or "").encode() for _, t in odd_texts]
    for size, batches in ((60, 3), (200, 1)):
        found = without_repeats(documents, size, batches, keep_one=True).select("document.*", "cut.*").collect()
        kept = [bytes(r.kept) for r in found]
        assert len(found) == len(texts)
        strings = Counter(t[s:s + size] for t in texts for s in range(len(t) - size + 1))
        left = {t[s:s + size] for t in kept for s in range(len(t) - size + 1)}
        assert strings.keys() - left <= {s for s, n in strings.items() if n == 1}
        assert sum(map(len, kept)) < sum(map(len, texts))


def test_edited_versions_keep_the_shared_passage_once(spark):
    # Made-up texts: numbered words, so that nothing but the passage recurs.
    passage = " ".join(f"shared{k}" for k in range(60))
    rows = [(i, " ".join([*(f"{i}a{k}" for k in range(60)), f"{i}{passage}{i}", *(f"{i}b{k}" for k in range(60))]))
            for i in range(4)] + [(9, passage)] + 2 * [(10, "twice" * 60)] + 2 * [(11, passage.upper())]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 200, 2, keep_one=True)
    kept = [bytes(r.kept).decode() for r in found.select("cut.kept").collect()]
    assert sum(passage in text for text in kept) == 1
    assert sum(passage.upper() in text for text in kept) == 1                # equal rows
    assert sum(len(text) for text in kept if "twice" not in text) == \
        sum(len(text) for i, text in rows if i != 10) - 5 * len(passage)
    assert sum("twice" in text for text in kept) == 1


def test_texts_are_cut_once_though_the_result_is_filtered(documents):
    found = without_repeats(documents, 40, keep_one=True).where("cut.n_removed < cut.n_bytes").select("cut.kept")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
