"""Token ids of text spans, worked out once per distinct span and copied to wherever it occurs."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and their lengths."""
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))


class SpanIds:
    """A worker's memory of spans: a span's key leads to its ids.  It is emptied when it has grown past ``most``."""

    def __init__(self, most: int):
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._first = array("I"), array("q", [0])

    def gather(self, keys: np.ndarray,
               encoded: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in a row, and where each span's begin (and the last one's end).

        ``encoded`` gets the places of spans that aren't known yet, and gives their ids as `flattened` does.
        """
        if len(self._known) > self._most:
            self._forget()
        known, ids, begin = self._known, self._ids, self._first
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        listed = distinct.tolist()
        new = np.array([key not in known for key in listed], bool)
        number = len(begin) - 1
        found, length = encoded(first[new])
        begin.frombytes((len(ids) + np.cumsum(length)).astype(np.int64).tobytes())
        ids.frombytes(found.astype(np.uint32).tobytes())
        known.update(zip(distinct[new].tolist(), range(number, len(begin) - 1)))
        place = np.array([known[key] for key in listed], np.int64)[inverse]
        table, start = np.frombuffer(ids, np.uint32), np.frombuffer(begin, np.int64)      # views: nothing is copied
        length = start[place + 1] - start[place]
        total = np.append(0, np.cumsum(length))
        return table[np.repeat(start[place] - total[:-1], length) + np.arange(total[-1])], total
