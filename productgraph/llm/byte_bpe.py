"""Byte-level BPE over blocks of whole texts.

Splitting a text into word-like pieces is done for a whole block at once with
array operations on code points; each distinct piece is then encoded once and
its ids are copied to every place where it occurs.  The ids are those of the
tokenizer file, checked against the ``tokenizers`` library in the tests.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken

from productgraph.llm.span_ids import SpanIds, flattened
from productgraph.llm.text_blocks import Block, code_fingerprints

# What the tokenizer splits on: English endings, then runs of letters, of numbers, of
# other characters (each with one space before it), then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_MOST_PIECES = 500_000         # distinct pieces a worker remembers


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    kind = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = _SPACE
    return table


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where ``PATTERN`` begins a new match, for texts that lie one after the other between ``bounds``."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _kinds()[codes]
    space = kind == _SPACE
    opens = np.zeros(len(codes) + 4, bool)                       # with room to mark past the end
    opens[bounds] = True
    opens[len(codes):] = True
    begins = opens.copy()
    begins[1:len(codes)] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(begins[:len(codes)] & ~space & ~opens[:len(codes)])
    after = after[space[after - 1]]                              # a run that follows white space
    begins[after - 1] = True                                     # takes or leaves the last space
    begins[after[codes[after - 1] == 32]] = False
    quotes = np.flatnonzero((codes == ord("'")) & begins[:len(codes)])
    padded = np.append(codes[:len(codes)], np.zeros(3, codes.dtype))
    for ending in _ENDINGS:
        hit = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending, 1):
            hit &= (padded[quotes + k] == ord(letter)) & ~opens[quotes + k]
        begins[quotes[hit] + 1] = False
        begins[quotes[hit] + 1 + len(ending)] = True
    return np.flatnonzero(begins[:len(codes)])


class ByteBPE:
    """The byte-level BPE of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Printable characters stand for their own byte; the other bytes follow from U+0100 in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self.n_bytes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.n_bytes[i] = len(token)
        self._pieces = SpanIds(_MOST_PIECES)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts in a row, and where each text's ids begin (and the last one's end)."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(block.n + 1, np.int64)
        text = block.data.tobytes().decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.bounds]
        cuts, inner = [bounds], []
        for special in self.special:                             # never merged with what stands around it
            at = text.find(special)
            while at >= 0:
                cuts.append([at, at + len(special)])
                inner.append(np.arange(at + 1, at + len(special)))
                at = text.find(special, at + len(special))
        starts = piece_starts(codes, np.concatenate(cuts))
        if inner:
            starts = np.setdiff1d(starts, np.concatenate(inner))
        ends = np.append(starts[1:], len(codes))
        keys = code_fingerprints(codes, starts, ends)

        def encoded(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            encode, special = self._encoding.encode_ordinary, self.special
            pieces = [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            return flattened([encode(piece) if piece not in special else [special[piece]] for piece in pieces])

        ids, total = self._pieces.gather(keys, encoded)
        return ids, total[np.searchsorted(starts, bounds, "left")]


@lru_cache(2)
def load(path: str) -> ByteBPE:
    """The tokenizer at ``path``, loaded once for each Python process."""
    return ByteBPE(path)
