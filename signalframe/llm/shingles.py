"""Hashes of words and word windows, vectorized per text."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word. ``bytes.split()`` gives words between ASCII white space."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words; with fewer words, of the whole sequence, if any."""
    n = max(min(len(hashes), 1), len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(size, len(hashes))):
        out = (out ^ hashes[i : i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out
