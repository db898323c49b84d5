"""Token ids of text spans that repeat: each different span is encoded once in a worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

KEPT_SPANS = 1_500_000
AT_ONCE = 1 << 14


class PieceIds:
    """Ids of the spans met so far. It is emptied when it holds ``KEPT_SPANS``, which only costs time.

    ``encode`` gives the ids of texts one after the other, and how many each text has. Spans are found by
    their hashes in a sorted array: a few tens of bytes for each span.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 18, np.int64)
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots, self.used = np.zeros(0, np.uint64), np.zeros(0, np.int32), 0

    def _add(self, texts: list[str]) -> None:
        n = len(self.keys)
        while n + len(texts) + 1 > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
        for first in range(0, len(texts), AT_ONCE):
            flat, count = self.encode(texts[first:first + AT_ONCE])
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + len(flat)] = flat
            self.start[n + first + 1:n + first + 1 + len(count)] = self.used + np.cumsum(count)
            self.used += len(flat)

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every span begin in ``ids``, and how many there are."""
        found, first, back = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_SPANS:
            self._clear()
        at = np.searchsorted(self.keys, found)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != found[~new]
        if new.any():
            body = data.tobytes()
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
            self._add([body[a:b].decode("utf-8", "replace") for a, b in spans])
            slots = np.arange(len(self.keys), len(self.keys) + new.sum(), dtype=np.int32)
            self.keys, self.slots = np.insert(self.keys, at[new], found[new]), np.insert(self.slots, at[new], slots)
            at += np.cumsum(new) - new
        slot = self.slots[at][back]
        return self.start[slot], self.start[slot + 1] - self.start[slot]

    def gather(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Ids of consecutive spans as one array."""
        shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.ids[np.repeat(start, count) + shift]
