"""Suffix arrays by the difference-cover method, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _joined(a: np.ndarray, b: np.ndarray, symbols: int, times: int) -> np.ndarray:
    """Pairs of symbols as numbers in the same order, which can be multiplied by
    ``times`` without overflow."""
    pairs = a * symbols + b
    if symbols * symbols * times < 1 << 63:
        return pairs
    return np.unique(pairs, return_inverse=True)[1]


def _named(keys: np.ndarray) -> tuple[int, np.ndarray]:
    """How many different ``keys`` there are, and the rank of each one's value."""
    most = int(keys.max()) + 1
    if most > 16 * len(keys):
        kinds, names = np.unique(keys, return_inverse=True)
        return len(kinds), names
    # few possible values: counting them off takes no sorting
    present = np.zeros(most, bool)
    present[keys] = True
    ranks = np.cumsum(present, dtype=np.int32)
    return int(ranks[-1]), ranks[keys].astype(np.int64) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (integers from 1 on) in sorted order.

    The triples that start at two of every three places are sorted and named.
    If names repeat, the suffix array of the string of names gives the order of
    these suffixes.  The other third is sorted by first symbol and the rank of
    the suffix after it, and then merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # one more place keeps the last triple of the first kind apart from the second kind
    ones = np.arange(1, n + (n % 3 == 1), 3)
    twos = np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    symbols = int(s.max()) + 1
    names = _joined(s[sample], s[sample + 1], symbols, symbols)
    kinds, names = _named(names * symbols + s[sample + 2])
    if kinds < len(sample):
        order = sample[suffix_array(names + 1)]
    else:
        order = np.empty_like(sample)
        order[names] = sample
    rank = np.zeros(n + 4, np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    order = order[order < n]
    base = len(sample) + 2
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(s[zeros] * base + rank[zeros + 1])]
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    # the sorted suffixes of each kind are also sorted by the keys compared here
    before = np.searchsorted(s[one] * base + rank[one + 1], s[zeros] * base + rank[zeros + 1])
    both = np.concatenate([two, zeros])
    heads = _joined(s[both], s[both + 1], symbols, base)
    before += np.searchsorted(heads[:len(two)] * base + rank[two + 2],
                              heads[len(two):] * base + rank[zeros + 2])
    out = np.empty(n, np.int64)
    place = before + np.arange(len(zeros))
    rest = np.ones(n, bool)
    rest[place] = False
    out[place], out[rest] = zeros, order
    return out


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, the places where a string of ``length`` bytes starts that
    also starts at another place of any part."""
    sizes = np.array([len(p) for p in parts])
    raw = np.frombuffer(b"\0".join(parts) + bytes(8), np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text = raw[:-8].astype(np.int64) + 1
    text[starts[1:] - 1] = 257
    room = np.zeros(len(text), bool)
    for a, size in zip(starts, sizes, strict=True):
        room[a:a + max(0, size - length + 1)] = True
    order = suffix_array(text)
    order = order[room[order]]  # equal prefixes stay next to each other
    left, right = order[:-1], order[1:]
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    for k in [*range(0, length - 7, 8), length - 8]:
        same = eight[left + k] == eight[right + k]
        left, right = left[same], right[same]
    found = np.unique(np.concatenate([left, right]))
    cut = np.searchsorted(found, np.append(starts, len(text) + 1))
    return [found[a:b] - s for a, b, s in zip(cut, cut[1:], starts, strict=False)]
