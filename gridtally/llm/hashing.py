"""Hashes of words and word sequences for batches of text in numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every ``size`` neighbours; the order within a sequence counts."""
    count = len(hashes) - size + 1
    if count < 1:
        return hashes[:0]
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> SHIFT)) * MULTIPLIER + hashes[i : i + count]
    mixed ^= mixed >> SHIFT
    return (mixed * MULTIPLIER) ^ (mixed >> np.uint64(32))
