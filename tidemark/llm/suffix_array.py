"""Suffix arrays of byte texts by induced sorting, in numpy.

The scans of induced sorting are done a bucket at a time: all suffixes that start with one
byte are final before the next byte's turn, so each step moves whole arrays. The order of
the leftmost-smaller suffixes comes from their substrings' names, refined by doubling until
all differ. Common prefixes are computed in text order, where most follow from the one before.
"""

from __future__ import annotations

import numpy as np


def smaller_types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. ``s`` ends with a unique smallest symbol."""
    step = np.sign(np.diff(s.astype(np.int32)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where neighbours differ
    return np.append(np.append(step, -1)[following] > 0, True)


def spread(found: np.ndarray, s: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first symbols, in the order in which they come."""
    if len(found):
        first = s[found]
        order = np.argsort(first, kind="stable")
        found, first = found[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part, k in zip(np.split(found, cuts), first[np.append(0, cuts)], strict=True):
            buckets[k].append(part)


def induce(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Order of all suffixes (or of their leading substrings) from sorted leftmost-smaller ones."""
    none = np.zeros(0, np.int64)
    seed: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    spread(seeds, s, seed)

    def scan(c: int, buckets: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        """Take a bucket's suffixes in turn and pass on those before them that are of the same kind."""
        done: list[np.ndarray] = []
        while buckets[c]:
            now, buckets[c] = np.concatenate(buckets[c]), []
            done.append(now)
            before = now[now > 0] - 1
            spread(before[smaller[before] == kind], s, buckets)
        return np.concatenate(done) if done else none

    large = []
    for c in range(symbols):
        large.append(scan(c, larger, False))
        for part in seed[c]:
            before = part[part > 0] - 1
            spread(before[~smaller[before]], s, larger)
    small: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    order = []
    last = len(s) - 1
    for c in range(symbols - 1, -1, -1):
        own = scan(c, small, True) if c else np.array([last])
        if not c:
            order.append(own)
            continue
        back = large[c][::-1]
        before = back[back > 0] - 1
        spread(before[smaller[before]], s, small)
        order += [own, back]
    return np.concatenate(order)[::-1]


def substring_names(s: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each leftmost-smaller substring, equal for equal ones; ``order`` sorts them."""
    size = np.diff(np.append(starts, len(s) - 1)) + 1
    place = np.searchsorted(starts, order)
    a, b, n = order[:-1], order[1:], size[place]
    differ = n[:-1] != n[1:]
    open_ = np.flatnonzero(~differ)
    k = 0
    while len(open_):
        open_ = open_[k < n[open_]]
        unequal = s[a[open_] + k] != s[b[open_] + k]
        differ[open_[unequal]] = True
        open_ = open_[~unequal]
        k += 1
    names = np.empty(len(starts), np.int64)
    names[place] = np.append(0, np.cumsum(differ))
    return names


def order_names(names: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a sequence of names by doubling the compared length until all ranks differ."""
    rank, step = names, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[: len(rank) - step] = rank[step:] + 1
        both = rank * (len(rank) + 2) + after
        order = np.argsort(both, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.append(0, np.cumsum(np.diff(both[order]) != 0))
        if new[order[-1]] == len(rank) - 1 or step >= len(rank):
            return order
        rank, step = new, 2 * step


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in sorted order."""
    if not len(data):
        return np.zeros(0, np.int64)
    s = np.append(data.astype(np.int16) + 1, 0).astype(np.int16)
    smaller = smaller_types(s)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = np.zeros(len(s), bool)
    leftmost[starts] = True
    rough = induce(s, smaller, starts, 257)
    names = substring_names(s, starts, rough[leftmost[rough]])
    return induce(s, smaller, starts[order_names(names)], 257)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order: the suffix sorted before it (-1 for the first) and their common prefix.

    A common prefix is one shorter than that of the suffix one place to the left, unless the
    symbols before the two suffixes differ; only those are compared symbol by symbol.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    own = (at == 0) | (before <= 0) | (data[at - 1] != data[np.maximum(before, 1) - 1])
    length = np.zeros(n, np.int64)
    open_ = np.flatnonzero(own & (before >= 0))
    k = 0
    while len(open_):
        open_ = open_[np.maximum(open_, before[open_]) + k < n]
        open_ = open_[data[open_ + k] == data[before[open_] + k]]
        k += 1
        length[open_] = k
    start = np.maximum.accumulate(np.where(own, at, 0))
    return before, np.maximum(length[start] - (at - start), 0)
