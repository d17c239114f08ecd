"""Words of whole texts as 64-bit hashes, by array operations on UTF-8 bytes."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Which (lower-cased) bytes words are made of: anything but white space, or
#: only digits, letters and whatever is not ASCII.
UNSPACED = np.ones(256, bool)
UNSPACED[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def factors(n: int, salt: int = 0) -> np.ndarray:
    """n fixed odd multipliers that look random."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(raw: np.ndarray, ends: np.ndarray, made_of: np.ndarray, tail: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z in lower case, and for each text the index of
    its first word, with the number of all words at the end. With ``tail`` the
    lowest byte of a hash is the word's last one."""
    low = LOWER[raw]
    inside = made_of[low]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(raw)]
    starts[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    letters = low[inside]
    firsts = np.cumsum(inside, dtype=np.int64)[starts] - 1
    sizes = np.diff(np.append(firsts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    sums = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * factors(int(sizes.max()))[place], firsts)
    hashes = mixed(sums + sizes.astype(np.uint64))
    if tail:
        hashes = (hashes & ~np.uint64(255)) | letters[firsts + sizes - 1]
    return hashes, np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k, factor in enumerate(factors(size, 1)):
        total += words[k : k + len(total)] * factor
    return mixed(total)
