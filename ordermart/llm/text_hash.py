"""Rolling and span hashes over the bytes of many texts at once.

A text column reaches Python as one byte buffer with offsets.  These helpers
hash it with array operations only, so a task handles tens of megabytes a
second without a loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
#: A random 64-bit number for each byte value.
BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_powers = {"forward": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int, which: str = "forward") -> np.ndarray:
    """The first ``n`` powers of the multiplier (or of its inverse) modulo 2**64."""
    known = _powers[which]
    if len(known) < n:
        base = MULTIPLIER if which == "forward" else pow(MULTIPLIER, -1, 1 << 64)
        known = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[which] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """Hash any span of ``data`` in constant time from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])
        self.inverse = powers(len(data) + 1, "inverse")

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``most`` bytes; a longer text is a run by itself.

    Yields (first row, end row, bytes, offsets of the texts within them); nulls are empty.
    """
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None and texts.buffers()[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more entry than texts)."""
    inside = ~_SPACE[data]
    edges = offsets[offsets < len(data)]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)
