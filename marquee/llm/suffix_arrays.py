"""Suffix arrays over many short byte strings of one width, with common prefixes.

``strings`` is a matrix with a string in each row; a row's end is padded. Suffixes
are ordered by their first ``depth`` bytes, by Larsson and Sadakane's refinement:
groups of suffixes that are still equal are sorted by the rank of what follows,
which doubles the compared length each time. Common prefixes of neighbours are
found by Kasai's rule, for all rows side by side: the next suffix of a row shares
at most one byte less. Suffixes that are equal up to ``depth`` stand in any order, so
after one of these the rule holds only if the same two texts are neighbours again.
"""

from __future__ import annotations

import numpy as np

_FIRST = 6


def suffix_order(strings: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Flat positions of all suffixes in the order of their first ``depth`` bytes."""
    rows, width = strings.shape
    symbols = strings.astype(np.int64) + 1
    symbols[np.arange(width) >= lengths[:, None]] = 0
    key = np.zeros((rows, width), dtype=np.int64)
    for k in range(_FIRST):
        key[:, : width - k] |= symbols[:, k:] << (9 * (_FIRST - 1 - k))
    key = key.reshape(-1)
    order = np.argsort(key, kind="stable")
    rank = np.zeros(rows * width, dtype=np.int64)
    slots, sorted_key, known = np.arange(len(order)), key[order], _FIRST
    column = np.tile(np.arange(width), rows)
    while True:
        new = np.ones(len(slots), dtype=bool)
        new[1:] = sorted_key[1:] != sorted_key[:-1]
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = first + 1
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if known >= depth or not len(slots):
            return order
        step = min(known, depth - known)
        places = order[slots]
        after = np.where(column[places] + step < width, rank[np.minimum(places + step, len(rank) - 1)], 0)
        sorted_key = rank[places] * (len(rank) + 1) + after
        turn = np.argsort(sorted_key, kind="stable")
        order[slots], sorted_key = places[turn], sorted_key[turn]
        known += step


def common_prefixes(strings: np.ndarray, lengths: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order``, the bytes it shares with the one before it, up to ``most``.

    ``order`` must go by at least the first ``most`` bytes.
    """
    rows, width = strings.shape
    flat = strings.reshape(-1)
    left = (lengths[:, None] - np.arange(width)).reshape(-1)
    before = np.full(rows * width, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(rows * width, dtype=np.int64)
    length = np.zeros(rows, dtype=np.int64)
    last = np.full(rows, -1, dtype=np.int64)
    for start in range(width):
        here = np.arange(rows) * width + start
        other = before[here]
        known = (other >= 0) & ((length < most) | (other == last + 1))
        length, last = np.where(known, np.maximum(length - 1, 0), 0), other
        limit = np.where(other < 0, 0, np.clip(np.minimum(left[here], left[other]), 0, most))
        length = np.minimum(length, np.maximum(limit, 0))
        growing = np.flatnonzero(length < limit)
        while len(growing):
            same = flat[here[growing] + length[growing]] == flat[other[growing] + length[growing]]
            growing = growing[same]
            length[growing] += 1
            growing = growing[length[growing] < limit[growing]]
        shared[here] = length
    return shared[order]
