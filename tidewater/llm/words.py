"""Words of many texts at once, as numpy arrays over UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D. Letters A-Z are
lower-cased first. Texts are walked in slices of about 256 kB so that the
temporary arrays stay small whatever the batch holds; a single longer text
makes one longer slice. Words are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown to at least ``n`` entries."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        with np.errstate(over="ignore"):
            _POWERS[:] = [np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)]), dtype=U64)
                          for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits, low ones too, depend on all of the input."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h = h ^ (h >> U64(32))
    return h * U64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of consecutive texts: ``row`` counts texts from ``first``; ``offset`` bounds the texts and spans the words, as byte positions in ``data``."""

    first: int
    texts: int
    data: np.ndarray
    offset: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.texts + 1))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offset of each; null texts are empty."""
    arr = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(arr.buffers()[1], np.int64)[arr.offset:arr.offset + len(arr) + 1]
    body = arr.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, at least one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span; equal bytes have equal hashes wherever they stand."""
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words(texts: pa.Array, lower: bool = True, gap: np.ndarray = SPACE) -> Iterator[Words]:
    """Hashed words of every text, slice by slice; ``gap`` marks the bytes that part words."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        off = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if lower:
            part = LOWER[part]
        n = len(part)
        inside = ~gap[part]
        before = np.zeros(n + 1, bool)
        before[1:] = inside
        before[off] = False
        start = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(n + 1, bool)
        after[:-1] = inside
        after[off] = False
        end = np.flatnonzero(inside & ~after[1:]) + 1
        row = np.searchsorted(off, start, "right") - 1
        yield Words(first, last - first, part, off, row, start, end, span_hashes(part, start, end))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text gives its whole word sequence as one."""
    n = len(w.hash)
    if not n:
        return w.row, w.hash
    if n >= size:
        h = w.hash[:n - size + 1].copy()
        for k in range(1, size):
            h = h * U64(0x100000001B3) + w.hash[k:n - size + 1 + k]
        full = w.row[:n - size + 1] == w.row[size - 1:]
        row, h = w.row[:n - size + 1][full], mix(h[full])
    else:
        row, h = w.row[:0], w.hash[:0]
    at = w.bounds()
    count = np.diff(at)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        extra = np.empty(len(short), U64)
        for i, t in enumerate(short):
            value = U64(int(count[t]))
            for x in w.hash[at[t]:at[t + 1]]:
                value = U64((int(value) * 0x100000001B3 + int(x)) % 2**64)
            extra[i] = value
        row, h = np.concatenate([row, short]), np.concatenate([h, mix(extra)])
        order = np.argsort(row, kind="stable")
        row, h = row[order], h[order]
    return row, h


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs; ``bounds`` has one more entry than there are runs. Empty runs give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def doubles(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.float64))


def longs(values: np.ndarray) -> pa.Array:
    values = np.asarray(values)
    return pa.array(values.view(np.int64) if values.dtype == U64 else values.astype(np.int64))
