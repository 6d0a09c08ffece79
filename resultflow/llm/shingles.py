"""Hashed word shingles of whole texts, worked out for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from resultflow.llm.arrow_text import SPACES, text_bytes

IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
_random = np.random.default_rng(20240601)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
SHINGLE_CODES = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, without merging any two."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of all texts, and the number of words before each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = np.flatnonzero(inside)
    heads = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(heads, len(letters)))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    codes = BYTE_CODES[data[letters]] * PLACE_CODES[place & 63]
    if lengths.max() > 64:  # places beyond the table get codes of their own
        far = place >= 64
        codes[far] = scramble(codes[far] + (place[far] >> 6).astype(np.uint64))
    hashes = scramble(np.add.reduceat(codes, heads) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one after the other, and their offsets.

    A shingle is the hash of ``size`` words in a row, words being lower-cased
    (A-Z) runs of anything but white space.  A text with fewer words has one
    shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    words, firsts = word_hashes(data, offsets)
    parts, lengths = [], []
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined += words[i:len(words) - size + 1 + i] * SHINGLE_CODES[i]
    joined = scramble(joined)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            own = np.sort(joined[a:b - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            own = scramble(np.array([np.sum(words[a:b] * SHINGLE_CODES[:b - a])], np.uint64) + np.uint64(b - a))
        else:
            own = joined[:0]
        parts.append(own)
        lengths.append(len(own))
    return (np.concatenate(parts) if parts else joined[:0]), np.append(0, np.cumsum(lengths)).astype(np.int64)


def min_hashes(shingles: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each text and seed, the smallest shingle after a shuffle by the seed; 0 for empty sets."""
    found = np.zeros((len(offsets) - 1, len(seeds)), np.uint64)
    filled = offsets[:-1] < offsets[1:]
    if filled.any():
        for i, seed in enumerate(seeds):
            mixed = (shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
            found[filled, i] = np.minimum.reduceat(mixed, offsets[:-1][filled])
    return found
