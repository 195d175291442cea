"""Ranks of all suffixes of a text, by the difference cover of 1 and 2 modulo 3."""

from __future__ import annotations

import numpy as np


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix in alphabetical order; symbols are whole numbers from 1, below 2**31.

    Suffixes at places 1 and 2 modulo 3 are named by their first three symbols,
    and ranked by recursion on the names while some are equal. The others follow
    from one symbol and the rank after it, and both orders are merged by counting.
    """
    n = len(text)
    if n < 3:
        return np.array([[], [0], [1, 0] if n == 2 and text[0] >= text[1] else [0, 1]][n], np.int64)
    symbols = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    base = int(symbols.max()) + 1
    # A text of 3k + 1 symbols gets an empty suffix, so that the names of place 1 modulo 3 end with a smallest one.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pairs = symbols[:-1] * base + symbols[1:]
    if base * base * max(base, n + 4) >= 1 << 63:
        # Three symbols would not fit one number, so pairs get names in the same order first.
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * base + symbols[sample + 2]
    names, own = np.unique(triples, return_inverse=True)
    ranks = own if len(names) == len(sample) else suffix_ranks(own + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = ranks + 1

    # All in alphabetical order from here on, so that each search goes on where the one before ended.
    ordered, step = np.empty(len(sample), np.int64), len(sample) + 2
    ordered[ranks] = sample
    is_one = ordered % 3 == 1
    ones, twos = ordered[is_one], ordered[~is_one]
    zeros = ones - 1
    zeros = zeros[np.argsort(symbols[zeros] * step + rank[ones])]
    ones = ones[ones < n]
    before_ones = np.searchsorted(symbols[zeros] * step + rank[zeros + 1], symbols[ones] * step + rank[ones + 1])
    before_twos = np.searchsorted(pairs[zeros] * step + rank[zeros + 2], pairs[twos] * step + rank[twos + 2])
    out = np.empty(n, np.int64)
    empty = int(n % 3 == 1)
    out[ones] = rank[ones] - 1 - empty + before_ones
    out[twos] = rank[twos] - 1 - empty + before_twos
    free = np.ones(n, bool)
    free[out[ones]] = free[out[twos]] = False
    out[zeros] = np.flatnonzero(free)
    return out

