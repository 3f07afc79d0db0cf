"""Words, lines and rolling hashes of many texts at once, in numpy.

A chunk holds the UTF-8 bytes of several texts end to end.  Each byte is mapped
to a random value and weighted with a power of a base, modulo the prime 2**61 - 1;
differences of the running sums then give the hash of any byte range, and the same
trick over word hashes gives the hash of any run of words.  Equal ranges always have
equal hashes.  Different ones of ``n`` elements collide with a chance of at most
``n`` in 2**61 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

#: A task holds some hundred bytes of hashes and sums for each byte of a chunk.
CHUNK_BYTES = 1 << 18
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

PRIME = (1 << 61) - 1
_BASE = 0x9E3779B97F4A7C15 % PRIME
_BYTE_CODES = np.random.default_rng(20240229).integers(1, PRIME, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}
#: Products are worked out in blocks that stay in the processor's cache.
_BLOCK = 1 << 14


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for any 64-bit values."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(61))
    # A difference below zero wraps around to a larger value.
    return np.minimum(x, x - np.uint64(PRIME))


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of values below it."""
    out = np.empty(len(a), np.uint64)
    low31, low30 = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
    for i in range(0, len(a), _BLOCK):
        x, y = a[i: i + _BLOCK], b[i: i + _BLOCK]
        x1, x0, y1, y0 = x >> np.uint64(31), x & low31, y >> np.uint64(31), y & low31
        middle = x1 * y0 + x0 * y1
        # 2**62 counts as 2 and 2**61 as 1, so no part exceeds 64 bits.
        out[i: i + _BLOCK] = _reduced(np.uint64(2) * x1 * y1 + (middle >> np.uint64(30)) + ((middle & low30) << np.uint64(31)) + x0 * y0)
    return out


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.ones(1, np.uint64)
        while len(have) < max(n, CHUNK_BYTES + 1):
            have = np.concatenate([have, times(have, np.full(len(have), pow(base, len(have), PRIME), np.uint64))])
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        weighted = times(_reduced(codes), _powers_of(_BASE, len(codes)))
        # The halves are summed apart, which leaves room for a billion elements.
        high, low = np.cumsum(weighted >> np.uint64(32)), np.cumsum(weighted & np.uint64(0xFFFFFFFF))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        self.sums[1:] = _reduced((high >> np.uint64(29)) + ((high & np.uint64((1 << 29) - 1)) << np.uint64(32)) + low)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers_of(pow(_BASE, -1, PRIME), len(self.sums))
        length = (end - start).astype(np.uint64)
        return mix(times(_reduced(self.sums[end] + np.uint64(PRIME) - self.sums[start]), back[start]) + length * np.uint64(0xD6E8FEB86659FD93))


def running(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, the total last."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


class Chunk:
    """Several whole texts: ``data`` their bytes, ``bounds`` where each starts, the end last."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int, white: np.ndarray = WHITE):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        word = ~white[data]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        full = bounds[:-1] < bounds[1:]
        edge = bounds[:-1][full]
        starts[edge] = word[edge]
        edge = bounds[1:][full] - 1
        ends[edge] = word[edge]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        #: The number of words before each text, the total last.
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def bytes_hash(self) -> RangeHash:
        return RangeHash(_BYTE_CODES[self.data])

    @cached_property
    def words_hash(self) -> RangeHash:
        return RangeHash(self.bytes_hash.of(self.starts, self.ends))

    @cached_property
    def chars(self) -> np.ndarray:
        """Code points before each byte."""
        return running((self.data & 0xC0) != 0x80)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def windows(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words that lie within one text."""
        at = np.arange(max(0, len(self.starts) - n + 1))
        return at[at + n <= self.first[1:][self.text_of_word[at]]]

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum of a value of each word, by text."""
        return np.diff(running(word_values)[self.first])


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, white: np.ndarray = WHITE,
           fold: np.ndarray | None = None) -> Iterator[Chunk]:
    """Cut a column of texts into chunks of whole texts; null counts as empty.

    ``white`` marks the bytes between words; ``fold`` replaces bytes first, such as capitals.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        to = min(to, len(texts))
        part = data[bounds[at]: bounds[to]]
        yield Chunk(part if fold is None else fold[part], bounds[at: to + 1] - bounds[at], at, white)
        at = to


def found_twice(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(n_words: int, windows: np.ndarray, n: int) -> np.ndarray:
    """Whether each word lies in one of the windows of ``n`` words that start at ``windows``."""
    change = np.bincount(windows, minlength=n_words + 1) - np.bincount(windows + n, minlength=n_words + 1)
    return np.cumsum(change)[:n_words] > 0
