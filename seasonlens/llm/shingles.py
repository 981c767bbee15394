"""Hashed word shingles of many texts at once.

A word is a run of bytes between ASCII white space.  Texts with fewer words
than a shingle holds have one shingle of all their words; texts without a word
have none.  A shingle that occurs again in the same text is labelled with the
number of its occurrence, so the shingles of one text are all different.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_BASE = 0x9E3779B97F4A7C15
SHINGLE_BASE = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse modulo 2**64."""
    both = []
    for base in (WORD_BASE, pow(WORD_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text where its words begin among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    letter = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | cut[1:-1]
    last[:-1] &= ~letter[1:] | cut[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(1 << max(16, (len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, offsets)


def word_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingles of ``size`` words in text order, and where each text's shingles begin."""
    counts = np.diff(bounds)
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    short_total = np.zeros(len(short), np.uint64)
    for j in range(size):
        factor = np.uint64(pow(SHINGLE_BASE, j + 1, 1 << 64))
        total += padded[j : j + len(words)] * factor
        short_total += np.where(j < counts[short], padded[bounds[short] + j], np.uint64(0)) * factor
    total[bounds[short]] = short_total
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    shingles = mix(total[place < np.repeat(kept, counts)])
    return _labelled(shingles, kept), np.concatenate(([0], np.cumsum(kept)))


def _labelled(shingles: np.ndarray, kept: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(kept), dtype=np.uint64), kept)
    keyed = shingles ^ mix(text + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    ordered = keyed[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return shingles
    place = np.arange(len(ordered))
    occurrence = np.empty(len(ordered), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(occurrence > 0, mix(shingles + occurrence * np.uint64(WORD_BASE)), shingles)
