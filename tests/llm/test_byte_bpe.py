import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from productgraph.llm import packing, token_counts
from productgraph.llm.byte_bpe import load
from productgraph.llm.text_blocks import blocks


def plain_ids(path, texts):
    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_are_the_tokenizers_own(odd_texts, byte_bpe_path):
    pick = random.Random(3)
    parts = ["'", "s", "t", "re", "ll", " ", "\n", "\t", "a", "1", ".", "é", "日", " ", "<|endoftext|>"]
    texts = [t for _, t in odd_texts] + ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(3000)]
    found = []
    for block in blocks(pa.array(texts)):
        ids, begin = load(byte_bpe_path).encode(block)
        found += [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert found == plain_ids(byte_bpe_path, texts)


def test_packed_pieces_give_back_every_document(documents, odd_texts, byte_bpe_path):
    rows = packing.pack(documents, byte_bpe_path, 64).collect()
    assert all(r.length == len(r.ids) // 4 and r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        found.setdefault(r.doc_id, {}).setdefault(r.start, []).append(np.frombuffer(r.ids, "<u4").tolist())
    for (doc_id, text), ids in zip(odd_texts, plain_ids(byte_bpe_path, [t for _, t in odd_texts])):
        pieces = found[doc_id]
        assert sum((pieces[start][0] for start in sorted(pieces)), []) == ids + [0]
        assert {len(copies) for copies in pieces.values()} == {2 if doc_id == 7 else 1}
    assert packing.pack(documents.limit(0), byte_bpe_path).count() == 0


def test_counts_add_up(documents, odd_texts, byte_bpe_path):
    ids = dict(zip((i for i, _ in odd_texts), map(len, plain_ids(byte_bpe_path, [t for _, t in odd_texts]))))
    for parts in (token_counts.lines, token_counts.passages(7)):
        for rule in ("most", "first", "last"):
            total = (token_counts.count_tokens(documents.where("doc_id IS NULL OR doc_id <> 7"), byte_bpe_path, parts, rule)
                     .groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_bytes").alias("b")).collect())
            assert {r.doc_id: r.n for r in total} == {i: n for i, n in ids.items() if i != 7}


def test_boundary_rules():
    # Parts begin at 0, 4 and 6; the second token has one byte in the first part, two in the second, one in the third.
    first, end, cuts = np.array([0, 3, 7]), np.array([3, 7, 9]), np.array([0, 4, 6])
    assert token_counts.owners(first, end, cuts, "first").tolist() == [0, 0, 2]
    assert token_counts.owners(first, end, cuts, "last").tolist() == [0, 2, 2]
    assert token_counts.owners(first, end, cuts, "most").tolist() == [0, 1, 2]
    assert token_counts.owners(np.array([3]), np.array([5]), cuts, "most").tolist() == [0]
