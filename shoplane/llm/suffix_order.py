"""Suffix sorting with a difference cover, as whole-array steps.

Positions not divisible by three form the cover.  Their triples are sorted and
named; while names repeat, the sequence of names is sorted the same way.  The
remaining suffixes follow from their first symbol and the cover suffix behind
it, and both orders are merged.
"""

from __future__ import annotations

import numpy as np

#: Longest text that can be sorted: two symbols and a rank must fit into 63 bits.
MAX_LENGTH = (1 << 21) - 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (integers from 0, below 2**21), smallest suffix first."""
    n = len(text)
    if n > MAX_LENGTH:
        raise ValueError(f"text of {n} symbols is too long to sort at once")
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.zeros(n + 4, np.int64)
    s[:n] = text
    s[:n] += 1

    # One position past the end closes the first half of the names when the text would not.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    cover = np.concatenate([ones, twos])
    triples = s[cover] << 42 | s[cover + 1] << 21 | s[cover + 2]
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    names = np.empty(len(cover), np.int64)
    names[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    if names[order[-1]] + 1 < len(cover):
        order = suffix_order(names)
    cover = cover[order]
    rank = np.zeros(n + 4, np.int64)
    rank[cover] = np.arange(1, len(cover) + 1)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] << 22 | rank[rest + 1], kind="stable")]
    cover = cover[cover < n]
    one, two = cover[cover % 3 == 1], cover[cover % 3 == 2]
    ahead = np.searchsorted(s[one] << 22 | rank[one + 1], s[rest] << 22 | rank[rest + 1])
    ahead += np.searchsorted(s[two] << 42 | s[two + 1] << 21 | rank[two + 2], s[rest] << 42 | s[rest + 1] << 21 | rank[rest + 2])
    out = np.empty(n, np.int64)
    place = ahead + np.arange(len(rest))
    out[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    out[free] = cover
    return out
