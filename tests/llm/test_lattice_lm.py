import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from productgraph.llm.lattice_lm import load_pieces, score_texts, word_logs
from productgraph.llm.text_blocks import running_sums, span_values


def test_forward_sums_equal_all_segmentations(pieces_path):
    pieces = load_pieces(pieces_path)
    logs = dict(zip(pieces.keys.tolist(), pieces.logs))

    def ways(text: bytes) -> float:
        """Summed probability of every way to cut ``text``."""
        total = 0.0 if text else 1.0
        for size in range(1, len(text) + 1):
            data = np.frombuffer(text[:size], np.uint8)
            key = int(span_values(running_sums(data), np.array([0]), np.array([size]))[0])
            if key in logs:
                total += math.exp(logs[key]) * ways(text[size:])
        return total

    words = ["the", "a", "herons", "日本", "é1", "xqzw"]
    expected = [math.log(ways(b" " + w.encode())) + pieces.stop for w in words]
    assert np.allclose(word_logs(pa.array(words), pieces), expected)
    assert np.isfinite(word_logs(pa.array(["z" * 3000]), pieces)).all()
    for begins in (True, False):                                 # proper distributions
        share = np.exp(pieces.logs[pieces.begins == begins]).sum() + (0 if begins else math.exp(pieces.stop))
        assert abs(share - 1) < 1e-9


def test_odd_documents(documents, odd_texts, pieces_path):
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    rows = score_texts(documents, F.col("doc_id") < 10, pieces_path).collect()
    count = Counter(t for i, text in odd_texts if i and i < 10 for t in tokens(text))
    n, kinds = sum(count.values()), len(count)
    expected = sorted((i or 0, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)),
                       round(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in tokens(t)), 4))
                      for i, t in odd_texts)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.train_tokens == n and math.isfinite(r.score) and r.score < 0 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[6].score > by_id[10].score                      # of like length, but with unseen words


def test_nothing_to_learn_from_and_no_rows(documents, pieces_path):
    few = documents.where("doc_id < 6")
    assert all(math.isfinite(r.score) for r in score_texts(few, F.lit(False), pieces_path).collect())
    assert score_texts(few.limit(0), F.lit(True), pieces_path).count() == 0
