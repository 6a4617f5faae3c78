import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from productgraph.llm import merge_dropout
from productgraph.llm.merge_dropout import MergeDropout
from productgraph.llm.text_blocks import blocks


def encoded(coder, texts):
    out = []
    for block in blocks(pa.array(texts)):
        ids, begin = coder.encode(block)
        out += [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
    return out


def some_texts():
    pick = random.Random(4)
    parts = [" ", "  ", "a", "th", "e", "The", "\n", "\r", "\t", "日", "é", "🙂", "x1", "."]
    return ["", "  ", *("".join(pick.choices(parts, k=pick.randint(0, 100))) for _ in range(800))]


def test_without_dropout_ids_are_the_librarys_own(pieces_path):
    texts = some_texts()
    assert encoded(MergeDropout(pieces_path, 0.0, 0), texts) == \
        sentencepiece.SentencePieceProcessor(model_file=pieces_path).encode(texts)


def test_heap_and_rows_agree(pieces_path, monkeypatch):
    texts = some_texts()
    side_by_side = encoded(MergeDropout(pieces_path, 0.2, 5), texts)
    monkeypatch.setattr(merge_dropout, "_LONG", 1)
    assert encoded(MergeDropout(pieces_path, 0.2, 5), texts) == side_by_side
    assert encoded(MergeDropout(pieces_path, 0.2, 6), texts) != side_by_side


def test_everything_decodes_to_itself(documents, pieces_path):
    for dropout in (0.0, 0.3, 1.0):
        ids = documents.select("text", merge_dropout.encode(F.col("text"), pieces_path, dropout, 3).alias("ids"))
        assert ids.where(merge_dropout.decode(F.col("ids"), pieces_path) != F.coalesce("text", F.lit(""))).count() == 0
    assert documents.limit(0).select(merge_dropout.encode(F.col("text"), pieces_path)).count() == 0


def test_every_occurrence_has_its_own_draw(pieces_path):
    coder, pick, n = MergeDropout(pieces_path, 0.1, 0), random.Random(1), 20_000
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    for word in ("a", "the", "river", "international"):
        [ids] = encoded(coder, [" ".join([word] * n)])
        found = Counter(x.rstrip() for x in " ".join(pieces.id_to_piece(ids)).split("▁")[1:])
        expected = Counter(" ".join(pieces.id_to_piece(coder.segment(f" {word}", [k for k in range(50) if pick.random() < 0.1])))[1:]
                           for _ in range(n))
        assert found.total() == n
        assert all(abs(found[x] - expected[x]) < 0.02 * n for x in found | expected), word


def test_equal_texts_of_different_owners(pieces_path):
    [block] = blocks(pa.array(["some river runs past old mills"] * 200))
    ids, begin = MergeDropout(pieces_path, 0.1, 0).encode(block, np.arange(200, dtype=np.uint64))
    assert len({tuple(ids[a:b]) for a, b in zip(begin, begin[1:])}) > 50


def test_decoding_takes_little_more_than_its_texts(pieces_path):
    coder = MergeDropout(pieces_path, 0.0, 0)
    text = "international rivers run past old mills " * 25
    [ids] = encoded(coder, [text])
    column = pa.array([ids, None, []] * 40_000, pa.list_(pa.int32()))
    tracemalloc.start()
    found = coder.texts(column)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found.to_pylist() == [text, "", ""] * 40_000
    assert peak < 3 * found.nbytes
