import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from productgraph.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, its siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(rows: list[dict]) -> tuple[str, dict]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[lang] = own, *plain_tree([leaf(r) for r in own])
    root, upper = plain_tree([trees[lang][1] for lang in langs])
    found = {}
    for lang, above in zip(langs, upper):
        own, top, paths = trees[lang]
        for r, path in zip(own, paths):
            found.setdefault((r["doc_id"], leaf(r)), []).append((top, digest(*path, *above)))
    return root, found


def rows_of(texts):
    langs = ["en", None, "de", "", "é", "en", "en"]
    return [{"doc_id": i, "source": None if k % 5 == 0 else f"s{k % 3}", "lang": langs[k % 7] if k != 3 else "lone",
             "n_chars": None if t is None else len(t), "text": t} for k, (i, t) in enumerate(texts)]


def check(spark, rows, **settings):
    documents = spark.createDataFrame([(*r.values(), 1) for r in rows],
                                      "doc_id long, source string, lang string, n_chars long, text string, tree int")
    changed = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)
    found = merkle.verify_rows(documents, {"n_chars": changed}, **settings).collect()
    root, expected = plain_manifest(rows)
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    got = {}
    for r in found:
        got.setdefault((r.doc_id, r.leaf), []).append((r.subroot, r.proof_sha256))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    tampered = {leaf(r) for r in rows if r["n_chars"] is not None and r["doc_id"] is not None
                and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0}
    assert tampered and all(r.verified == (r.leaf not in tampered) == (r.folded_root == root) for r in found)


def test_odd_rows_match_a_plain_manifest(spark, odd_texts):
    check(spark, rows_of(odd_texts))


def test_runs_of_a_few_levels(spark):
    check(spark, rows_of([(i, f"text {i}") for i in range(90)]), levels=2)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 4, "text")], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle.verify_rows(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest("")
    assert merkle.verify_rows(one.limit(0)).count() == 0
