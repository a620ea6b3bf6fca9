"""Suffix arrays of byte strings by induced sorting, one array operation per bucket.

Suffixes are smaller or larger than the next one. Sorting the leftmost smaller ones orders
all others in two linear sweeps over the buckets of first symbols. Those suffixes are
ordered in turn through names of the substrings between them.
"""

from __future__ import annotations

import numpy as np


def _smaller(t: np.ndarray) -> np.ndarray:
    """For each suffix whether it is smaller than the next; the last one counts as smaller."""
    change = np.sign(np.diff(t.astype(np.int32)))
    at = np.where(change != 0, np.arange(len(change)), len(change))
    following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where symbols differ
    return np.append(np.append(change, 1)[following] > 0, True)


def _deal(sa: np.ndarray, place: np.ndarray, step: int, t: np.ndarray, suffixes: np.ndarray) -> None:
    """Put suffixes at the next free places of their buckets, in the order given."""
    order = np.argsort(t[suffixes], kind="stable")
    symbols, firsts, counts = np.unique(t[suffixes][order], return_index=True, return_counts=True)
    rank = np.arange(len(order)) - np.repeat(firsts, counts)
    sa[np.repeat(place[symbols], counts) + step * rank] = suffixes[order]
    place[symbols] += step * counts


def _induce(t: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order of the leftmost smaller ones."""
    sizes = np.bincount(t)
    ends = np.cumsum(sizes)
    sa = np.empty(len(t), np.int64)
    by_symbol = leftmost[np.argsort(t[leftmost], kind="stable")]
    cuts = np.searchsorted(t[by_symbol], np.arange(len(sizes) + 1))
    heads, tails = ends - sizes, ends - 1

    def sweep(place: np.ndarray, step: int, c: int, begin: int, others: np.ndarray) -> None:
        done = begin
        while done != place[c]:  # suffixes that start with a run of one symbol follow each other
            before = sa[done : place[c] : step] - 1 if place[c] >= 0 else sa[done::step] - 1
            done = int(place[c])
            before = before[before >= 0]
            before = before[t[before] == c]
            if len(before):
                stop = done + step * len(before)
                sa[done : stop if stop >= 0 else None : step] = before
                place[c] = stop
        own = sa[begin : place[c] : step] if place[c] >= 0 else sa[begin::step]
        before = np.concatenate([own, others]) - 1
        before = before[before >= 0]
        beyond = t[before] > c if step > 0 else t[before] < c
        _deal(sa, place, step, t, before[beyond])

    place = heads.copy()
    for c in np.flatnonzero(sizes):
        sweep(place, 1, c, int(heads[c]), by_symbol[cuts[c] : cuts[c + 1]])
    larger_end = place
    place = tails.copy()
    sa[0], place[t[-1]] = len(t) - 1, place[t[-1]] - 1  # the end is the smallest suffix
    for c in np.flatnonzero(sizes)[::-1]:
        sweep(place, -1, c, int(tails[c]), sa[heads[c] : larger_end[c]][::-1].copy())
    return sa


def _names(t: np.ndarray, found: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Ranks, from 1, of the substrings from each leftmost smaller suffix to the next; ``found`` has them sorted."""
    length = np.zeros(len(t), np.int64)
    length[leftmost] = np.diff(leftmost, append=len(t) - 1) + 1
    a, b = found[:-1], found[1:]
    same = length[a] == length[b]
    open_ = np.flatnonzero(same)
    k = 0
    while len(open_):
        equal = t[a[open_] + k] == t[b[open_] + k]
        same[open_[~equal]] = False
        k += 1
        open_ = open_[equal & (length[a[open_]] > k)]
    names = np.empty(len(t), np.int64)
    names[found] = np.concatenate([[1], 1 + np.cumsum(~same)])
    return names[leftmost]


def _ranks(names: np.ndarray) -> np.ndarray:
    """Rank, from 1, of the rest of ``names`` from each place on; all ranks differ.

    Places with equal names so far are told apart by the names that follow, twice as many each time.
    """
    counts = np.bincount(names)
    open_ = np.flatnonzero(counts[names] > 1)
    ranks, span = (np.cumsum(counts) - counts)[names] + 1, 1
    while len(open_):
        further = open_ + span
        following = np.where(further < len(ranks), ranks[np.minimum(further, len(ranks) - 1)], 0)
        order = np.argsort(ranks[open_] * (len(ranks) + 1) + following)
        open_, following = open_[order], following[order]
        own, at = ranks[open_], np.arange(len(open_))
        group = np.diff(own, prepend=-1) != 0
        part = group | (np.diff(following, prepend=-1) != 0)
        ranks[open_] = own + np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        open_, span = open_[~(part & np.append(part[1:], True))], 2 * span
    return ranks


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Suffixes of ``t`` in order. ``t`` holds small integers and ends with a 0 that occurs nowhere else."""
    smaller = _smaller(t)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        first = _induce(t, leftmost)
        is_leftmost = np.zeros(len(t), bool)
        is_leftmost[leftmost] = True
        names = _names(t, first[is_leftmost[first]], leftmost)
        leftmost = leftmost[np.argsort(_ranks(names))]
    return _induce(t, leftmost)


def common_prefixes(t: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``t`` the suffix before it in the array, and the length of their common prefix.

    Where both suffixes follow the same symbol, the length is one less than at the place
    before (permuted order), so symbols are compared at the other places alone.
    """
    n = len(t)
    before = np.empty(n, np.int64)
    before[sa[1:]], before[sa[0]] = sa[:-1], -1
    at = np.arange(n)
    carried = (at > 0) & (before > 0)
    carried[carried] = t[at[carried] - 1] == t[before[carried] - 1]
    own = np.flatnonzero(~carried & (before >= 0))
    length = np.zeros(n, np.int64)
    padded = np.concatenate([t.astype(np.uint16), np.zeros(8, np.uint16)])
    four = np.ndarray(n + 1, "<u8", padded.tobytes(), strides=(2,))  # four symbols from each place on
    open_, done = own, 0
    while len(open_):
        differ = four[np.minimum(open_ + done, n)] ^ four[np.minimum(before[open_] + done, n)]
        full = differ == 0
        stopped = differ[~full]
        length[open_[~full]] = done + sum(((stopped & np.uint64((1 << 16 * k) - 1)) == 0).astype(np.int64) for k in (1, 2, 3))
        open_, done = open_[full], done + 4
    last = np.maximum.accumulate(np.where(carried, 0, at))
    return before, np.maximum(length[last] - (at - last), 0)
