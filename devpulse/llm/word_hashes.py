"""64-bit hashes of all words of many texts at once, with array arithmetic instead of loops.

A word's hash is a polynomial in its codes, taken from running sums over the
whole batch, so its cost does not depend on how the text is cut into words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known[:1 << 24]
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def slice_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each slice of ``codes`` (numbers from 0)."""
    values = codes.astype(np.uint64)
    values += np.uint64(0x51)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    values *= _powers_of(_BASE, len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mix((sums[stops] - sums[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts])


def word_hashes(codes: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every maximal run of ``codes`` (numbers from 0) that are not ``blank``."""
    solid = np.concatenate([[False], ~blank, [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, stops = edges[::2], edges[1::2]
    return slice_hashes(codes, starts, stops), starts
