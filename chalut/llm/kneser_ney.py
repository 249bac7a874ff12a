"""Interpolated modified Kneser-Ney estimates over symbol runs, and their discounts for any counts."""

from __future__ import annotations

import numpy as np

from chalut.llm.symbols import Alphabet


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more; ``n`` says how many runs occur once, twice, three and four times."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cut = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0, *(min(max(c, 0.05 * k), 0.95 * k) for k, c in enumerate(cut, 1))])


def surprise(counts: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Natural-log cost of the last symbol of every run.

    The longest runs use their counts; shorter ones count the distinct symbols
    that precede them.
    """
    size, order = alphabet.size, alphabet.order
    levels = [counts]
    for length in range(order - 1, 0, -1):
        levels.append((levels[-1].reshape(size, -1) > 0).sum(0).astype(float))
    shorter = np.full(size, 1 / size)
    for length, seen in enumerate(reversed(levels), 1):
        if length > 1:
            shorter = np.tile(shorter, size)
        cut = discounts(np.array([(seen == k).sum() for k in range(1, 5)], float))[np.minimum(seen, 3).astype(np.int8)]
        total = seen.reshape(-1, size).sum(1, keepdims=True)
        freed = cut.reshape(-1, size).sum(1, keepdims=True)
        some = np.maximum(total, 1)
        shorter = np.where(total > 0, (seen - cut).reshape(-1, size) / some + freed / some * shorter.reshape(-1, size),
                           shorter.reshape(-1, size)).ravel()
    return -np.log(shorter)
