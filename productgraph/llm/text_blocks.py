"""Text columns as flat byte arrays, so that per-word and per-byte work runs in NumPy.

An Arrow string column is cut into blocks of consecutive whole documents.  A
block's bytes lie in one array; words, lines and byte windows are described by
start and end offsets into it and compared by 64-bit fingerprints.  A
fingerprint is a polynomial over the bytes modulo 2**64, taken as a difference
of running sums and then mixed, so a million spans cost a few array operations.

Words are maximal runs of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  UTF-8 never
uses those byte values inside a longer character, so this equals the same rule
on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20          # documents are gathered up to this size; a longer one is a block of its own
_STEP = 1 << 18                # bytes whose running sums are held at once

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32             # A-Z only

_BASE = 0x9E3779B97F4A7C15     # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Block:
    """Consecutive documents: their bytes, the offset of each (and the end), and the first one's row."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of a string column in order; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        yield Block(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place on a fresh array)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, _STEP + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Running sums along the last axis, whose differences identify spans of ``data``."""
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, data.shape[-1]), axis=-1, out=sums[..., 1:])
    return sums


def span_values(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mixed fingerprints of spans, given the running sums of the bytes they lie in."""
    return mix((sums[..., ends] - sums[..., starts]) * powers(_INVERSE, sums.shape[-1])[starts]
               + (ends - starts).astype(np.uint64))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every span; spans are in ascending order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _STEP, "right")))
        out[i:j] = span_values(running_sums(data[base:ends[j - 1]]), starts[i:j] - base, ends[i:j] - base)
        i = j
    return out


def code_fingerprints(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of spans of code points."""
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers(_BASE, len(codes)), dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_spans(block: Block, in_word: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document (index in the block) of every word; ``in_word`` tells for each byte value if it is part of one."""
    word = in_word[block.data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(word))]
    opens[edges] |= word[edges]
    closes[edges - 1] |= word[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(block.bounds, starts, "right") - 1


def windows(values: np.ndarray, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``width`` successive words of one document, and the first word of each."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + values[k:k + n]
    inside = np.flatnonzero(docs[:n] == docs[width - 1:])
    return mix(total[inside]), inside


def per_doc(docs: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum of ``weights``) of items for each of ``n`` documents."""
    return np.bincount(docs, weights, n).astype(np.int64) if weights is None or weights.dtype != np.float64 \
        else np.bincount(docs, weights, n)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    mask = np.zeros(len(keys), bool)
    mask[order[1:][same]] = True
    mask[order[:-1][same]] = True
    return mask
