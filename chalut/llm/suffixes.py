"""Suffix arrays by induced sorting, with whole-array steps."""

from __future__ import annotations

import numpy as np

from chalut.llm.textblocks import mix

#: Above this many distinct symbols a string is sorted by doubling; induced sorting takes a step per symbol.
MOST_SYMBOLS = 1024


def by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix array by ranks of prefixes that double in length."""
    _, rank = np.unique(text, return_inverse=True)
    step, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        pair = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.append(0, np.cumsum(np.diff(pair[order]) != 0))
        rank = new
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Sort all suffixes from ``seeds``, the sorted leftmost-smaller positions."""
    sizes = np.bincount(text, minlength=symbols)
    starts = np.append(0, np.cumsum(sizes))
    out = np.full(len(text), -1, np.int64)

    def place(found: np.ndarray, want: bool, at: np.ndarray, way: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == want]
        if len(before):
            symbol = text[before]
            order = np.argsort(symbol, kind="stable")
            symbol = symbol[order]
            firsts = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1]))
            counts = np.diff(np.append(firsts, len(symbol)))
            rank = np.arange(len(symbol)) - np.repeat(firsts, counts)
            out[at[symbol] + way * rank] = before[order]
            at[symbol[firsts]] += way * counts

    seed_symbols = text[seeds]
    seed_bounds = np.searchsorted(seed_symbols, np.arange(symbols + 1))
    heads = starts[:-1].copy()
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < heads[symbol]:
            batch = out[done:heads[symbol]]
            done = heads[symbol]
            place(batch, False, heads, 1)
        place(seeds[seed_bounds[symbol]:seed_bounds[symbol + 1]], False, heads, 1)
    tails = starts[1:] - 1
    out[tails[text[-1]]] = -1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = starts[symbol + 1] - 1
        if symbol == text[-1]:  # the end mark is the smallest suffix and has no symbol smaller than it
            out[done] = len(text) - 1
            tails[symbol] -= 1
        while done > tails[symbol]:
            batch = out[tails[symbol] + 1:done + 1][::-1]
            done = tails[symbol]
            place(batch, True, tails, -1)
        place(out[starts[symbol]:heads[symbol]][::-1], True, tails, -1)
    return out


def _sort(text: np.ndarray) -> np.ndarray:
    """Suffix array of symbols 0 to k; the last is the only 0."""
    symbols = int(text.max()) + 1
    if symbols > MOST_SYMBOLS or len(text) < 3:
        return by_doubling(text)
    step = np.sign(np.diff(text))
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(len(step)), len(step) - 1)[::-1])[::-1]
    smaller = np.append(step[turn] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], symbols)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = rough[is_leftmost[rough]]

    powers = np.full(len(text), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    running = np.append(np.uint64(0), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * powers))
    down = np.full(len(text), pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64)
    down[0] = 1
    down = np.multiply.accumulate(down)
    ends = np.empty(len(text), np.int64)
    ends[leftmost] = np.append(leftmost[1:], len(text) - 1) + 1
    content = (running[ends[order]] - running[order]) * down[order]
    lengths = ends[order] - order
    names = np.append(0, np.cumsum((np.diff(lengths) != 0) | (content[1:] != content[:-1])))
    if names[-1] + 1 < len(order):
        name_of = np.empty(len(text), np.int64)
        name_of[order] = names
        order = leftmost[_sort(name_of[leftmost])]
    return _induce(text, smaller, order, symbols)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in their order."""
    if not len(text):
        return np.zeros(0, np.int64)
    return _sort(np.append(text.astype(np.int64) + 1, 0))[1:]


def same_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position, in text order, whether its suffix and the one sorted before it share ``length`` bytes (8 or more)."""
    padded = np.append(text, np.zeros(length + 8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        words |= padded[k:k + len(words)] << np.uint64(8 * k)
    left, right = order[:-1], order[1:]
    alive = np.flatnonzero((left + length <= len(text)) & (right + length <= len(text)))
    for at in [*range(0, length - 8, 8), length - 8]:
        alive = alive[words[left[alive] + at] == words[right[alive] + at]]
    out = np.zeros(len(text), bool)
    out[right[alive]] = True
    return out
