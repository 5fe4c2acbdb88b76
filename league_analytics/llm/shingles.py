"""Hashed words and word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``: what stands between ASCII
    white space, with A-Z lower-cased."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, as sorted 64-bit hashes.

    A text of fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for at in range(size):
        mixed = (mixed ^ words[at : at + count]) * _ODD[0]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _ODD[1])
