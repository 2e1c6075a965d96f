"""SetSketch: exponentially spaced, truncated minima of hashed sets.

Register i holds ``floor(1 - log_b(m_i))`` clipped to 0..q+1, where m_i is
the least exponential hash of the set's elements under hash function i.
Registers of a union are the element-wise maximum of both sketches, and
equal registers become likelier with the similarity of two sets.  With the
two set sizes known, the three counts of registers that are greater, equal
and less give the similarity by maximum likelihood.
"""

from __future__ import annotations

import numpy as np

SPACING = 1.08
TOP = 254
RATE = 20.0
_CHUNK = 2048


def hash_parameters(registers: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(77)
    return (rng.integers(1, 2**31, registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, registers, dtype=np.uint32))


def sketch(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Registers (uint8) of a set of 64-bit hashes; an empty set gives all zeros."""
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    if not len(values):
        return np.zeros(len(factors), np.uint8)
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), _CHUNK):
        drawn = low[i:i + _CHUNK, None] * factors
        drawn ^= drawn >> np.uint32(15)
        drawn += high[i:i + _CHUNK, None]
        drawn *= factors
        drawn ^= shifts
        np.minimum(least, drawn.min(axis=0), out=least)
    minima = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(SPACING)), 0, TOP + 1).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Registers of the union of two sketched sets."""
    return np.maximum(left, right)


_GRID = np.linspace(0.0, 1.0, 41)


def likely_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray,
                      floor: float, doubt: float = 16.0) -> np.ndarray:
    """Whether each pair of sketches leaves a similarity of ``floor`` or more plausible.

    ``left`` and ``right`` hold one sketch per row.  A pair is ruled out only
    when the best similarity at or above ``floor`` is less likely than the
    best overall by a factor of ``exp(doubt)``.
    """
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    total = (n_left + n_right).astype(float)[:, None]
    u, v = n_left[:, None] / total, n_right[:, None] / total
    # The similarity of sets of these sizes can't exceed min / max.
    grid = np.minimum(_GRID[None, :], np.minimum(u, v) / np.maximum(u, v))

    def exceeds(x):
        return -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)

    p_above, p_below = exceeds(u - v * grid), exceeds(v - u * grid)
    tiny = 1e-9
    score = (above * np.log(p_above + tiny) + below * np.log(p_below + tiny)
             + equal * np.log(np.clip(1 - p_above - p_below, tiny, 1)))
    high = np.where(grid >= floor - 1e-9, score, -np.inf).max(axis=1)
    return high >= score.max(axis=1) - doubt
