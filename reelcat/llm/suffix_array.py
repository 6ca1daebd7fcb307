"""Suffix array of a text by the difference-cover algorithm, as whole-array steps.

Suffixes that begin at places 1 and 2 of every three are sampled and sorted by
their first three names; the ranks are the names of a shorter text, sorted in the
same way, until all ranks differ.  A remaining suffix is one name before a sampled
one, which gives its order and its place among the sampled suffixes.
"""

from __future__ import annotations

import numpy as np


def triple_ranks(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks from 1 of the three names at each place, equal for equal triples, and the highest rank."""
    base = int(text.max()) + 1
    if base < 1 << 21:
        keys = (text[places] * base + text[places + 1]) * base + text[places + 2]
        order = np.argsort(keys)
        new = np.diff(keys[order]) != 0
    else:
        parts = [text[places + step] for step in range(3)]
        order = np.lexsort(parts[::-1])
        new = np.logical_or.reduce([np.diff(part[order]) != 0 for part in parts])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    return ranks, int(np.count_nonzero(new)) + 1


def suffix_array(names: np.ndarray) -> np.ndarray:
    """The places of a text of positive integers in the order of the suffixes that begin there."""
    n = len(names)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: names[i:].tolist()), np.int64)
    text = np.concatenate([names, np.zeros(4, np.int64)])
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    ranks, highest = triple_ranks(text, sampled)
    if highest < len(sampled):
        ranks[suffix_array(ranks)] = np.arange(1, len(sampled) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = ranks
    ordered = np.empty_like(sampled)
    ordered[ranks - 1] = sampled
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]

    # Suffixes at places 0 and 1 of three are each one name before a sampled suffix.
    base, zero = n + 4, one - 1
    letter = text[zero]
    zero = zero[np.argsort(letter.astype(np.uint16) if letter.max() < 1 << 16 else letter, kind="stable")]
    zeros, ones = text[zero] * base + rank[zero + 1], text[one] * base + rank[one + 1]
    after_one = np.searchsorted(ones, zeros)
    # With those two in one order, suffixes at places 0 and 2 are each one name before one of them.
    both = np.zeros(n + 4, np.int64)
    both[zero] = np.arange(1, len(zero) + 1) + after_one
    both[one] = np.arange(1, len(one) + 1) + np.searchsorted(zeros, ones)
    after_two = np.searchsorted(text[two] * base + both[two + 1], text[zero] * base + both[zero + 1])

    result = np.empty(len(zero) + len(sampled), np.int64)
    free = np.ones(len(result), bool)
    at = np.arange(len(zero)) + after_one + after_two
    free[at] = False
    result[at] = zero
    result[free] = ordered
    return result[result < n]
