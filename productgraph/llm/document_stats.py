"""Statistics of whole texts: the counts that quality rules and classifiers judge by."""

from __future__ import annotations

import numpy as np

from productgraph.llm.text_blocks import (
    IS_SPACE, Block, fingerprints, mix, per_doc, repeated, windows, word_spans,
)

REPEAT_WORDS = 8               # a run of this many words that recurs counts as repetition

# Kinds of bytes that are counted for each text; the later rows win.
_KINDS = ("continuation", "space", "newline", "lower", "upper", "digit", "symbol", "stop", "exclaim", "mark", "wide")
_KIND = np.full(256, _KINDS.index("mark"), np.uint8)
_KIND[IS_SPACE] = _KINDS.index("space")
_KIND[10] = _KINDS.index("newline")
_KIND[97:123] = _KINDS.index("lower")
_KIND[65:91] = _KINDS.index("upper")
_KIND[48:58] = _KINDS.index("digit")
_KIND[[ord(c) for c in "#*$%&|<>"]] = _KINDS.index("symbol")
_KIND[[ord(c) for c in ".,;:?"]] = _KINDS.index("stop")
_KIND[ord("!")] = _KINDS.index("exclaim")
_KIND[128:192] = _KINDS.index("continuation")
_KIND[192:] = _KINDS.index("wide")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("log_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share", "upper_share",
         "digit_share", "exclaims_per_word", "stops_per_word", "marks_per_word", "wide_share",
         "distinct_share", "echo_share", "words_per_line", "marked_share", "capital_share")


def _distinct(keys: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys for each document; equal keys belong to one document."""
    order = np.argsort(keys)
    first = np.ones(len(keys), bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    return per_doc(docs[order[first]], n)


def statistics(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Exact counts for each document of a block, and its matrix of ``RATES``.

    A line is what lies between line feeds; it repeats if an earlier line of
    the text has the same bytes and it holds a word.  A word repeats if it is
    in a run of eight words that occurs twice or more in the text.
    """
    n, data = block.n, block.data
    starts, ends, docs = word_spans(block)
    kinds = np.bincount(np.repeat(np.arange(n) * len(_KINDS), np.diff(block.bounds)) + _KIND[data],
                        minlength=n * len(_KINDS)).reshape(n, -1)
    kind = dict(zip(_KINDS, kinds.T))
    n_words = per_doc(docs, n)
    word_chars = kinds.sum(1) - kind["continuation"] - kind["space"] - kind["newline"]

    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))      # tells equal texts of different documents apart
    values = fingerprints(data, starts, ends)
    distinct = _distinct(values ^ own[docs], docs, n)
    runs, first = windows(values, docs, REPEAT_WORDS)
    cover = np.zeros(len(values) + 1, np.int64)
    hits = first[repeated(runs ^ own[docs[first]])]
    np.add.at(cover, hits, 1)
    np.add.at(cover, hits + REPEAT_WORDS, -1)
    n_repeat = per_doc(docs[np.cumsum(cover[:-1]) > 0], n)
    echo = np.flatnonzero((values[1:] == values[:-1]) & (docs[1:] == docs[:-1]))

    feeds = np.flatnonzero(data == 10)
    opens = np.union1d(block.bounds[:-1][np.diff(block.bounds) > 0], feeds + 1)
    opens = opens[opens < len(data)]
    closes = np.append(opens[1:], len(data))[:len(opens)]
    closes = closes - (data[closes - 1] == 10)                   # the line feed is no part of its line
    lines = np.unique(np.searchsorted(opens, starts, "right") - 1)  # those with a word
    line_docs = np.searchsorted(block.bounds, opens[lines], "right") - 1
    n_lines = per_doc(line_docs, n)
    n_dup = n_lines - _distinct(fingerprints(data, opens[lines], closes[lines]) ^ own[line_docs], line_docs, n)

    last = _KIND[data[ends - 1]] if len(ends) else np.zeros(0, np.uint8)
    marked = per_doc(docs[(last == _KINDS.index("symbol")) | (last == _KINDS.index("exclaim"))], n)
    capital = per_doc(docs[_KIND[data[starts]] == _KINDS.index("upper")], n)
    words, chars, line = np.maximum(n_words, 1), np.maximum(word_chars, 1), np.maximum(n_lines, 1)
    rates = np.column_stack([
        np.log1p(n_words), word_chars / words, kind["symbol"] / words, n_dup / line, n_repeat / words,
        kind["upper"] / chars, kind["digit"] / chars, kind["exclaim"] / words, kind["stop"] / words,
        kind["mark"] / words, kind["wide"] / chars, distinct / words, per_doc(docs[echo], n) / words,
        n_words / line, marked / words, capital / words])
    return dict(zip(COUNTS, (n_words, word_chars, kind["symbol"], n_dup, n_repeat))), rates
