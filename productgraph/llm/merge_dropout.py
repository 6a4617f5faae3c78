"""SentencePiece encoding with merge dropout, and decoding that gives back every byte.

A merge vocabulary joins neighbouring symbols in order of its scores, from an
agenda of candidate merges.  With dropout each candidate is skipped with a set
probability, decided by a keyed hash of the seed, the text and the word's place
in it.  So one text has many segmentations, all of kinds that merging can
reach, and the same seed always gives the same one.

No piece reaches over a line feed or from a word into the space after it, so
words are segmented by themselves.  Every occurrence of a word has draws of its
own: how many candidates pass before each skip.  What a word becomes depends
only on which of its candidates are skipped, so that is worked out once and
copied to all occurrences that skip the same ones.  Words of about one length
go through their agendas side by side, as rows of an array.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from productgraph.llm.span_ids import SpanIds, flattened
from productgraph.llm.text_blocks import Block, blocks, code_fingerprints, mix

DROPOUT = 0.1
_MOST_WORDS = 400_000
_LONG = 64                     # characters from which a word has a heap of its own
_STEP = 4                      # characters by which words that are merged side by side may differ
_CELLS = 1 << 18               # characters of words that are merged side by side, and ids that are decoded at once
_SLOT_BITS = 19                # of the table that finds pairs of symbols
_NONE = np.int64(1) << 40      # rank of a pair that doesn't merge
_SPACE = "▁"                   # how pieces write a space
_LITERAL = "\ud800"            # stands for that character in a text; it can't occur in one itself
_MASK = (1 << 64) - 1
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class MergeDropout:
    """Encoder and decoder of one SentencePiece merge vocabulary."""

    def __init__(self, path: str, dropout: float, seed: int):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._ids, self._order, spelled = {}, {}, []
        self._bytes = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[value] = i
                spelled.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                self._ids[piece], self._order[piece] = i, -model.get_score(i)
                spelled.append(piece.replace(_SPACE, " ").encode())
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._begin = np.append(0, np.cumsum([len(x) for x in spelled]))
        self._dropout, self._seed = dropout, mix(np.array([seed & _MASK], np.uint64))
        self._words, self._skipping = SpanIds(_MOST_WORDS), SpanIds(_MOST_WORDS)
        # A symbol is a piece, or a character that is none; the latter are spelled in bytes.
        self._symbols = np.full(0x110000, -1, np.int64)
        self._spell: list[list[int]] = [[i] for i in range(model.get_piece_size())]
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._symbols[32], self._symbols[ord(_SPACE)] = self._symbols[ord(_SPACE)], -1
        self._add_characters(np.array(sorted({ord(c) for piece in self._ids for c in piece if c != _SPACE}), np.int64))
        symbol = lambda part: self._ids.get(part, self._symbols[ord(part)] if len(part) == 1 else -1)
        pairs = sorted((int(symbol(piece[:k])) << 32 | int(symbol(piece[k:])), self._order[piece], i)
                       for piece, i in self._ids.items() for k in range(1, len(piece))
                       if symbol(piece[:k]) >= 0 and symbol(piece[k:]) >= 0)
        self._pairs, self._ranks, self._merged = (np.array(x, np.int64) for x in zip(*pairs))
        # Pairs lie by slot; a slot has few, so that a pair is found in a step or two.
        slots = self._slot(self._pairs)
        order = np.argsort(slots, kind="stable")
        self._pairs, self._ranks, self._merged = (np.append(x[order], -1) for x in (self._pairs, self._ranks, self._merged))
        held = np.bincount(slots, minlength=1 << _SLOT_BITS)
        self._first, self._deepest = (np.cumsum(held) - held).astype(np.int32), int(held.max())
        self._joins = np.zeros(model.get_piece_size(), np.int64)            # merges that lead to a piece
        for piece, i in self._ids.items():
            self._joins[i] = len(piece) - 1

    def _add_characters(self, codes: np.ndarray) -> None:
        for code in codes[self._symbols[codes] < 0].tolist():
            self._symbols[code] = len(self._spell)
            self._spell.append([self._bytes[b] for b in chr(code).encode("utf-8", "replace")])

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _STRIDE >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What pairs of symbols merge into, and the rank of that (`_NONE` if they don't)."""
        key = left << 32 | right
        at = self._first[self._slot(key)]
        last = len(self._pairs) - 1
        for _ in range(self._deepest - 1):
            at = np.minimum(at + (self._pairs[at] < key), last)
        return self._merged[at], np.where((self._pairs[at] == key) & (left >= 0) & (right >= 0), self._ranks[at], _NONE)

    def _side_by_side(self, symbols: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Symbols of words (rows, filled up with -1) after all merges; -1 where one was merged away.

        A row of ``skips`` has the numbers of the candidates that the word skips.
        """
        count, n = symbols.shape
        parts = np.full((count, n + 2), -1, np.int64)            # with an end on either side
        parts[:, 1:-1] = symbols
        after, before = np.tile(np.arange(1, n + 3), (count, 1)), np.tile(np.arange(-1, n + 1), (count, 1))
        whole, rank = self._merge(parts[:, :-1], parts[:, 1:])
        row, number = np.arange(count), -1
        while len(row):
            number += 1
            at = rank[row].argmin(1)
            merges = rank[row, at] < _NONE
            row, at = row[merges], at[merges]
            skip = (skips[row] == number).any(1)
            rank[row[skip], at[skip]] = _NONE
            r, a = row[~skip], at[~skip]
            gone = after[r, a]
            parts[r, a], parts[r, gone] = whole[r, a], -1
            rank[r, np.minimum(gone, n)] = _NONE
            after[r, a] = follows = after[r, gone]
            before[r, follows] = a
            firsts = np.stack([a, before[r, a]])                 # of the new symbol's pairs with either neighbour
            whole[r, firsts], rank[r, firsts] = self._merge(parts[r, firsts], parts[r, np.stack([follows, a])])
        return parts[:, 1:-1]

    def _segments(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                  skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in a row, and how many each has; ``skips`` as in `_side_by_side`."""
        out, stored = [], 0
        begin, length = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        width = np.where(sizes < _LONG, -(-sizes // _STEP) * _STEP, sizes)
        order = np.argsort(width, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(width[order])) + 1, len(order))
        at = 0
        for end in ends.tolist():
            while at < end:
                n = int(width[order[at]])
                rows = order[at:min(end, at + max(1, _CELLS // n))]
                at += len(rows)
                if sizes[rows[0]] >= _LONG:
                    ids, counts = flattened([self.segment(codes[a:a + n].tobytes().decode("utf-32-le"), skips[row].tolist())
                                             for row, a in zip(rows.tolist(), starts[rows].tolist())])
                else:
                    place = np.arange(n)
                    text = codes[np.minimum(starts[rows][:, None] + place, len(codes) - 1)]
                    symbols = np.where(place < sizes[rows][:, None], self._symbols[text], -1)
                    ids, counts = self._spelled_out(self._side_by_side(symbols, skips[rows]))
                begin[rows], length[rows] = stored + np.cumsum(counts) - counts, counts
                out.append(ids)
                stored += len(ids)
        return _in_order(out, begin, length), length

    def _spelled_out(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of rows of symbols, and how many each row has; characters that are no pieces are spelled in bytes."""
        row, _ = np.nonzero(parts >= 0)
        ids = parts[parts >= 0]
        strange = ids >= len(self._joins)
        if strange.any():
            spelled, size = flattened([self._spell[x] for x in ids[strange].tolist()])
            times = np.ones(len(ids), np.int64)
            times[strange] = size
            row, ids, strange = (np.repeat(x, times) for x in (row, ids, strange))
            ids[strange] = spelled
        return ids.astype(np.uint32), np.bincount(row, minlength=len(parts))

    def segment(self, word: str, skips: list[int]) -> list[int]:
        """Ids of a word (spaces first) after all merges but those of the candidates numbered in ``skips``, in order."""
        parts = list(word.replace(_SPACE, _LITERAL).replace(" ", _SPACE))
        n, order, agenda = len(parts), self._order, []
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        number, coming = -1, iter(skips)
        due = next(coming, None)

        def propose(left: int, right: int) -> None:
            whole = parts[left] + parts[right]
            if (rank := order.get(whole)) is not None:
                heapq.heappush(agenda, (rank, left, whole))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, left, whole = heapq.heappop(agenda)
            right = after[left]
            if right >= n or not parts[left] or parts[left] + parts[right] != whole:
                continue                                         # one of the two has been merged since
            number += 1
            if number == due:
                due = next(coming, None)
                continue
            parts[left], parts[right] = whole, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        out = []
        for part in parts:
            if part in self._ids:
                out.append(self._ids[part])
            elif part:
                out.extend(self._bytes[b] for b in part.replace(_LITERAL, _SPACE).encode())
        return out

    def _passed(self, salts: np.ndarray, skipped: np.ndarray | int) -> np.ndarray:
        """How many candidates pass between two skips, if each is skipped with the set probability."""
        if self._dropout >= 1:
            return np.zeros(len(salts), np.int64)
        even = ((mix(salts + np.uint64(1) + np.asarray(skipped, np.uint64) * _STRIDE) >> np.uint64(11)) + 0.5) / (1 << 53)
        return np.minimum(np.log(even) / np.log1p(-self._dropout), 1 << 40).astype(np.int64)

    def _varied(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray,
                salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin; each skips what its salt says."""
        parts, stored = [], 0
        begin, length = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for word in np.flatnonzero(sizes >= _LONG).tolist():     # these hardly ever skip the same candidates
            a, n = int(starts[word]), int(sizes[word])
            skips = np.cumsum(self._passed(np.repeat(salts[word], 3 * n), np.arange(3 * n)) + 1) - 1
            ids = self.segment(codes[a:a + n].tobytes().decode("utf-32-le"), skips[skips < 3 * n].tolist())
            begin[word], length[word] = stored, len(ids)
            parts.append(np.array(ids, np.uint32))
            stored += len(ids)
        words = np.flatnonzero(sizes < _LONG)
        keys, skips, due = keys[words], np.zeros((len(words), 0), np.int64), self._passed(salts[words], 0)
        while len(words):
            memory = self._skipping if skips.shape[1] else self._words
            ids, total = memory.gather(keys, lambda new: self._segments(
                codes, starts[words[new]], sizes[words[new]], skips[new]))
            begin[words], length[words] = stored + total[:-1], np.diff(total)
            parts.append(ids)
            stored += len(ids)
            more = due < np.add.reduceat(self._joins[ids], total[:-1]) + skips.shape[1]      # is that candidate reached?
            words, due = words[more], due[more]
            keys = mix(keys[more] + (due + 1).astype(np.uint64) * _STRIDE)
            skips = np.column_stack([skips[more], due])
            due = due + 1 + self._passed(salts[words], skips.shape[1])
        return _in_order(parts, begin, length), np.append(0, np.cumsum(length))

    def encode(self, block: Block, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts in a row, and where each text's begin (and the last one's end).

        Equal texts have equal ids, unless ``owners`` has different numbers for them.
        """
        filled = np.diff(block.bounds) > 0
        data = np.insert(block.data, block.bounds[:-1][filled], 32)          # a text begins like any other word
        bounds = block.bounds + np.append(0, np.cumsum(filled))
        if not len(data):
            return np.zeros(0, np.uint32), bounds
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        self._add_characters(np.unique(codes))
        bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
        space, feed = codes == 32, codes == 10
        opens = feed | space
        opens[1:] &= ~space[:-1] | feed[1:]
        opens[1:] |= feed[:-1]
        opens[bounds[:-1][filled]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(codes))
        keys = code_fingerprints(codes, starts, ends)
        if self._dropout:
            text = np.searchsorted(bounds, starts, "right") - 1
            place = np.arange(len(starts)) - np.searchsorted(starts, bounds)[text]
            own = code_fingerprints(codes, bounds[:-1], bounds[1:]) + self._seed
            if owners is not None:
                own = mix(own) + owners
            ids, total = self._varied(codes, starts, ends - starts, keys,
                                      mix(mix(own)[text] + place.astype(np.uint64) * _STRIDE))
        else:
            ids, total = self._words.gather(keys, lambda new: self._segments(
                codes, starts[new], (ends - starts)[new], np.zeros((len(new), 0), np.int64)))
        return ids, total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts in a row, and where each begins; ``begin`` does so for their ids."""
        length = self._begin[ids + 1] - self._begin[ids]
        total = np.append(0, np.cumsum(length))
        data = self._spelled[np.repeat(self._begin[ids] - total[:-1], length) + np.arange(total[-1])]
        filled = np.diff(begin) > 0
        return np.delete(data, total[begin[:-1][filled]]), total[begin] - np.append(0, np.cumsum(filled))

    def texts(self, column: pa.Array) -> pa.Array:
        """The text of each list of ids, a few texts at a time: decoding takes many times the memory of what comes out."""
        ids = column.flatten().to_numpy()
        begin = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=np.int64))
        parts, i = [pa.array([], pa.string())], 0
        while i < len(column):
            j = max(i + 1, int(np.searchsorted(begin, begin[i] + _CELLS, "right")) - 1)
            data, place = self.decode(ids[begin[i]:begin[j]], begin[i:j + 1] - begin[i])
            parts.append(pa.Array.from_buffers(pa.string(), j - i, [None, pa.py_buffer(place.astype(np.int32)), pa.py_buffer(data)]))
            i = j
        return pa.concat_arrays(parts)


def _in_order(parts: list[np.ndarray], begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ids of all words in a row, given where each word's lie in ``parts``."""
    at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
    return np.concatenate([np.zeros(0, np.uint32), *parts])[at]


@lru_cache(4)
def _load(path: str, dropout: float, seed: int) -> MergeDropout:
    return MergeDropout(path, dropout, seed)


def encode(text: Column, vocabulary: str, dropout: float = DROPOUT, seed: int = 0, owner: Column | None = None) -> Column:
    """Token ids of each text.

    ``vocabulary`` is the path of a SentencePiece merge model.  Without dropout
    the ids are that library's own, but for texts that hold the character which
    pieces write for a space: it is spelled in bytes here, so that it isn't
    lost.  Empty and null texts have no ids.  With dropout, equal texts have
    equal ids unless ``owner``, such as a document's id, tells them apart.
    """
    @F.arrow_udf("array<int>")
    def ids(column: pa.Array, owners: pa.Array) -> pa.Array:
        coder, parts = _load(vocabulary, dropout, seed), [pa.array([], pa.list_(pa.int32()))]
        numbers = owners.to_numpy(zero_copy_only=False).view(np.uint64)
        for block in blocks(column):
            found, begin = coder.encode(block, numbers[block.first:block.first + block.n])
            parts.append(pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(found.astype(np.int32))))
        return pa.concat_arrays(parts)

    return ids(text, F.lit(0).cast("long") if owner is None else F.xxhash64(owner))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of each list of token ids; a null list gives an empty text."""
    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return _load(vocabulary, 0.0, 0).texts(column)

    return text(ids)
