"""Token counts for the parts of a text, from one encoding of the whole text.

Encoding each part by itself gives other tokens than encoding the document, so
the counts wouldn't add up to what a model sees.  Here a document is encoded
once; each token's byte span is found from the lengths of the tokens before it,
and the spans are joined to the parts' intervals.  Every token is counted in
exactly one part, so a document's counts add up to its length in tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from productgraph.llm import byte_bpe
from productgraph.llm.text_blocks import Block, blocks, word_spans


def lines(block: Block) -> np.ndarray:
    """Parts that end with each line feed: where they begin, besides the texts' own beginnings."""
    return np.flatnonzero(block.data == 10) + 1


def passages(words: int = 100) -> Callable[[Block], np.ndarray]:
    """Parts of ``words`` words each, as for retrieval; white space stays with the word before it."""
    def cut(block: Block) -> np.ndarray:
        starts, _, docs = word_spans(block)
        place = np.arange(len(starts)) - np.searchsorted(docs, docs)
        return starts[(place > 0) & (place % words == 0)]
    return cut


def owners(first: np.ndarray, end: np.ndarray, cuts: np.ndarray, rule: str) -> np.ndarray:
    """The part (index in ``cuts``, their beginnings) that each token's bytes from ``first`` to ``end`` count for."""
    begins = np.searchsorted(cuts, first, "right") - 1
    if rule == "first":
        return begins
    ends = np.searchsorted(cuts, end - 1, "right") - 1
    if rule == "last":
        return ends
    crossing = np.flatnonzero(ends > begins)
    span = ends[crossing] - begins[crossing] + 1                 # parts that a crossing token touches
    token = np.repeat(crossing, span)
    part = np.repeat(begins[crossing] - np.append(0, np.cumsum(span)[:-1]), span) + np.arange(span.sum())
    after = np.append(cuts[1:], np.iinfo(np.int64).max)
    shared = np.minimum(end[token], after[part]) - np.maximum(first[token], cuts[part])
    order = np.lexsort((part, -shared, token))
    lead = np.append(True, token[order][1:] != token[order][:-1])[:len(order)]
    begins[token[order][lead]] = part[order][lead]
    return begins


def count_tokens(documents: DataFrame, tokenizer: str, parts: Callable[[Block], np.ndarray] = lines,
                 rule: str = "most") -> DataFrame:
    """Tokens of every part of every text, for ``documents`` with ``doc_id`` and ``text``.

    A token that crosses a boundary counts for one part only.  ``rule`` says
    which: the one that holds ``most`` of its bytes (of equals, the earlier),
    its ``first`` byte or its ``last``.  Returns doc_id, part (from 0),
    first_byte, n_bytes, n_tokens, and n_crossing: how many of those tokens
    reach into another part.  An empty or null text has one part without
    tokens; repeated rows are each counted.
    """
    if rule not in ("most", "first", "last"):
        raise ValueError(f"unknown rule: {rule}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(tokenizer)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, _ = bpe.encode(block)
                end = np.cumsum(bpe.n_bytes[ids])
                first = end - bpe.n_bytes[ids]
                filled = np.diff(block.bounds) > 0
                cuts = np.union1d(block.bounds[:-1][filled], parts(block))
                cuts = cuts[cuts < len(block.data)].astype(np.int64)
                docs = np.searchsorted(block.bounds, cuts, "right") - 1
                mine = owners(first, end, cuts, rule)
                over = (first < cuts[mine]) | (end > np.append(cuts[1:], len(block.data))[mine])
                n, crossing = np.bincount(mine, minlength=len(cuts)), np.bincount(mine[over], minlength=len(cuts))
                size = np.diff(np.append(cuts, len(block.data)))
                empty = np.flatnonzero(~filled)
                pad = np.zeros(len(empty), np.int64)
                opens = np.searchsorted(docs, docs)              # each part's first sibling
                columns = (docs, np.arange(len(cuts)) - opens, cuts - block.bounds[docs], size, n, crossing)
                docs, *rest = (np.append(x, y) for x, y in zip(columns, (empty, pad, pad, pad, pad, pad)))
                yield pa.record_batch([batch["doc_id"].slice(block.first, block.n).take(pa.array(docs)),
                                       *map(pa.array, rest)],
                                      ["doc_id", "part", "first_byte", "n_bytes", "n_tokens", "n_crossing"])

    return documents.select("doc_id", "text").mapInArrow(
        counted, "doc_id long, part long, first_byte long, n_bytes long, n_tokens long, n_crossing long")
