"""Suffix arrays in numpy: Larsson and Sadakane's refinement, and binary search."""

from __future__ import annotations

import numpy as np

#: Symbols that one array may hold: a group, a rank and a place share 64 bits.
LIMIT = (1 << 21) - 2
BITS = np.uint64(21)
LOW = np.uint64((1 << 21) - 1)


def suffix_array(symbols: np.ndarray, depth: int, known: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by their first ``depth`` symbols, and each suffix's
    group: the place of the first one that is equal that far.

    ``symbols`` are numbers below 2**43; each may already stand for the
    ``known`` symbols from its place on. Every round doubles the length by
    which groups are ordered, using the groups of the suffixes that follow,
    and only touches groups that still hold more than one suffix.
    """
    n = len(symbols)
    assert n <= LIMIT, n
    packed = np.sort((symbols.astype(np.uint64) << BITS) | np.arange(n, dtype=np.uint64))
    order = (packed & LOW).astype(np.int64)
    group = np.zeros(n + 1, np.int64)  # one more: the empty suffix comes first, as 0
    places, keys, length = np.arange(n), packed >> BITS, known
    while len(places):
        new = np.append(True, keys[1:] != keys[:-1])
        heads = np.maximum.accumulate(np.where(new, places, 0))
        group[order[places]] = heads + 1
        alone = new & np.append(new[1:], True)
        places, heads = places[~alone], heads[~alone]
        if length >= depth or not len(places):
            break
        suffixes = order[places]
        step = min(length, depth - length)
        following = group[np.minimum(suffixes + step, n)]
        packed = np.sort((heads.astype(np.uint64) << (BITS * np.uint64(2))) | (following.astype(np.uint64) << BITS) | suffixes.astype(np.uint64))
        order[places] = (packed & LOW).astype(np.int64)
        keys, length = packed >> BITS, length + step
    return order, group[:n] - 1


def search(symbols: np.ndarray, order: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place (exclusive) of the suffixes that begin with each
    row of ``queries``. The symbols' last ``queries.shape[1]`` must be padding."""
    found = []
    for side in (0, 1):
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            sign = np.zeros(len(open_), np.int64)
            for k in range(queries.shape[1]):
                sign = np.where(sign == 0, symbols[order[middle] + k] - queries[open_, k], sign)
            before = sign < side
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        found.append(low)
    return found[0], found[1]
