"""Suffix arrays by the difference-cover method of Kärkkäinen and Sanders, in numpy.

Suffixes at two of every three places are named by their first three symbols;
if names repeat, the string of names is sorted in the same way.  The remaining
suffixes are sorted by one symbol and the name behind it, and merged in.
"""

from __future__ import annotations

import numpy as np

#: Longest text, so that three names fit in one 64-bit number.
MAX_SYMBOLS = (1 << 21) - 2


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """Like argsort; small keys are sorted together with their places, which is several times faster."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 64:
        return np.argsort(keys)
    both = np.sort(keys << np.uint64(shift) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64((1 << shift) - 1)).astype(np.int64)


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The order of ``keys``, the place of each value among the distinct ones from 1, and their number."""
    order = sorting_order(keys)
    ordered = keys[order]
    new = np.ones(len(keys), np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return order, names, int(new.sum())


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order.

    ``symbols`` are at most ``MAX_SYMBOLS`` numbers from 1 to 2**21 - 1.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate((symbols.astype(np.uint64), np.zeros(3, np.uint64)))
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # an empty suffix parts the two when recursing
    sampled = np.concatenate((ones, twos))
    width = np.uint64(int(text.max()).bit_length())
    triples = (text[sampled] << width | text[sampled + 1]) << width | text[sampled + 2]
    order, names, distinct = _names(triples)
    if distinct < len(sampled):
        order = suffix_order(names)
        names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 3, np.uint64)
    rank[sampled] = names
    shift = np.uint64(21)
    rest = np.arange(0, n, 3)
    rest = rest[sorting_order(text[rest] << shift | rank[rest + 1])]
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    in_ones = sampled % 3 == 1
    ones, twos = sampled[in_ones], sampled[~in_ones]
    # a suffix goes behind those of either kind that are smaller by a key that both have
    before = np.searchsorted(text[ones] << shift | rank[ones + 1], text[rest] << shift | rank[rest + 1])
    pair = lambda at: text[at] << np.uint64(42) | text[at + 1] << np.uint64(21) | rank[at + 2]
    before += np.searchsorted(pair(twos), pair(rest))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[places] = True
    merged[places] = rest
    merged[~taken] = sampled
    return merged
