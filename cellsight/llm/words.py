"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype="u8")
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE[~_IS_WORD] = 0
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = _RNG.integers(1, 1 << 63, 16, dtype="u8") | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null rows are empty."""
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype="i8")[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype="u1") if data is not None and data.size else np.empty(0, "u1")
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK + 4096), base, dtype="u8")
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 2 * BLOCK:
            _POWERS[base] = known
    return known


def word_starts(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Where each word starts: words are runs of bytes that have a value, and end with their row."""
    inside = (values != 0)[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[begins] = inside[begins]
    return np.flatnonzero(fresh)


def hashes_at(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of every word, from the values of its bytes."""
    hashes = np.empty(len(starts), dtype="u8")
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low, high = starts[at], starts[upto] if upto < len(starts) else len(data)
        terms = values[data[low:high]] * _powers(_BASE, high - low)[:high - low]
        own = starts[at:upto] - low
        hashes[at:upto] = np.add.reduceat(terms, own) * _powers(_INVERSE, high - low)[own]
        at = upto
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of bytes other than ASCII white space, A-Z as a-z), and each row's first word.

    The second array has one entry more than there are rows: the number of all words.
    """
    starts = word_starts(data, offsets)
    return hashes_at(data, starts), np.searchsorted(starts, offsets)


def byte_values(separators: bytes) -> np.ndarray:
    """Values for words that also end at these bytes."""
    values = _BYTE.copy()
    values[list(separators)] = 0
    return values


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a row's runs of ``width`` words; a shorter row is one run, no words none."""
    n = len(words)
    if not n:
        return np.empty(0, "u8")
    count, used = max(1, n - width + 1), min(n, width)
    total = np.full(count, used, dtype="u8")
    for j in range(used):
        total += words[j:j + count] * _POSITION[j]
    found = np.sort(mix(total))
    return found[np.r_[True, found[1:] != found[:-1]]]
