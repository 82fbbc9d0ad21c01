"""Hashes of words and word windows as numpy arrays, and groups in matrices of links."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers, one per place in a window or per min-hash.
MULTIPLIERS = np.random.default_rng(64).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words, in order; none for shorter texts."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += hashes[place : place + count] * MULTIPLIERS[place]
    return mixed(total)


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the least index that each row reaches by links."""
    least = np.arange(len(links))
    rows = np.flatnonzero(links.any(axis=1))
    inner = links[np.ix_(rows, rows)]
    while len(rows):
        found = np.minimum(least[rows], np.where(inner, least[rows][None, :], len(links)).min(axis=1))
        found = np.minimum(found, least[found])
        if (found == least[rows]).all():
            break
        least[rows] = found
    return least
