"""Suffix arrays by the difference-cover method, on numpy arrays."""

from __future__ import annotations

import numpy as np

LONGEST = (1 << 21) - 4


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``letters`` in sorted order.

    ``letters`` holds positive integers and at most ``LONGEST`` of them, so
    that three letters or ranks fit one sorting key. Suffixes that start at
    two of every three positions are sorted first: by the names of their
    leading triples and, where names repeat, by the suffix array of the names.
    Their ranks sort the remaining suffixes and merge both.
    """
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    s = np.concatenate((letters.astype(np.int64), [0, 0, 0]))
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    distinct, names = np.unique(s[sample] << 42 | s[sample + 1] << 21 | s[sample + 2], return_inverse=True)
    order = np.argsort(names) if len(distinct) == len(sample) else suffix_array(names + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    def by_one(at: np.ndarray) -> np.ndarray:
        return s[at] << 21 | rank[at + 1]

    def by_two(at: np.ndarray) -> np.ndarray:
        return s[at] << 42 | s[at + 1] << 21 | rank[at + 2]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest))]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(by_one(ones), by_one(rest)) + np.searchsorted(by_two(twos), by_two(rest))
    out = np.empty(n, np.int64)
    of_sample = np.ones(n, bool)
    of_sample[place] = False
    out[place], out[of_sample] = rest, sampled
    return out
