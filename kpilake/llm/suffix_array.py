"""Suffix arrays by induced sorting, with numpy working on a whole bucket at a time.

Suffixes are classified by whether they are smaller or larger than the one that follows. The smaller ones at the
left end of a run cut the text into substrings; these are sorted and named, the text of names is sorted by
recursion, and two linear passes over the buckets induce the order of all suffixes from it.
"""

from __future__ import annotations

import numpy as np

SPARSE = 16  # below this many suffixes a bucket, passes over buckets cost more than doubling


def _insert(sa: np.ndarray, at: np.ndarray, found: np.ndarray, chars: np.ndarray, step: int) -> None:
    """Put suffixes into their buckets at the pointers ``at``, in the order given, moving the pointers."""
    if not len(found):
        return
    order = np.argsort(chars, kind="stable")
    found, chars = found[order], chars[order]
    first = np.flatnonzero(np.r_[True, chars[1:] != chars[:-1]])
    sizes = np.diff(np.r_[first, len(chars)])
    rank = np.arange(len(chars)) - np.repeat(first, sizes)
    sa[at[chars] + step * rank - (step < 0)] = found
    at[chars[first]] += step * sizes


def _induce(s: np.ndarray, smaller: np.ndarray, lms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order (or in text order, to sort substrings)."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    sa = np.full(len(s), -1, np.int64)
    tail = ends.copy()
    _insert(sa, tail, lms[::-1], s[lms[::-1]], -1)
    seeds, head = tail.copy(), starts.copy()
    used = np.flatnonzero(sizes)

    def pass_on(part: np.ndarray, want_smaller: bool, at: np.ndarray, step: int) -> None:
        before = part[part > 0] - 1
        before = before[smaller[before] == want_smaller]
        _insert(sa, at, before, s[before], step)

    for c in used.tolist():
        done = starts[c]
        while done < (reached := head[c]):  # suffixes of a run of one character follow each other here
            pass_on(sa[done:reached], False, head, 1)
            done = reached
        pass_on(sa[seeds[c] : ends[c]], False, head, 1)
    tail = ends.copy()
    for c in used[:0:-1].tolist():  # the end marker's bucket is complete
        done = ends[c]
        while done > (reached := tail[c]):
            pass_on(sa[reached:done][::-1], True, tail, -1)
            done = reached
        pass_on(sa[starts[c] : head[c]][::-1], True, tail, -1)
    return sa


def _by_doubling(s: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first 1, 2, 4, ... characters until all differ."""
    rank, width, n = s.astype(np.int64), 1, len(s)
    while True:
        key = rank * (n + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; ``s`` ends with 0, which occurs nowhere else."""
    n, sizes = len(s), np.bincount(s)
    if n < 3:
        return np.arange(n)[::-1]
    # A suffix compares to the next one as the first two unequal characters from there do.
    step = np.sign(np.diff(s.astype(np.int64)))
    decided = np.where(step != 0, np.arange(n - 1), n - 1)
    smaller = np.r_[step[np.minimum.accumulate(decided[::-1])[::-1]] > 0, True]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        sa = _induce(s, smaller, lms, sizes)
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        ordered = sa[is_lms[sa]]
        length = np.zeros(n, np.int64)
        length[lms] = np.diff(np.r_[lms, n - 1]) + 1
        a, b = ordered[:-1], ordered[1:]
        same = length[a] == length[b]
        left, offset = np.flatnonzero(same), 0
        while len(left):
            equal = s[a[left] + offset] == s[b[left] + offset]
            same[left[~equal]] = False
            offset += 1
            left = left[equal & (length[a[left]] > offset)]
        names = np.zeros(n, np.int64)
        names[ordered] = np.r_[0, np.cumsum(~same)]
        reduced, n_names = names[lms], names[ordered[-1]] + 1
        if n_names == len(lms):
            lms = ordered
        else:
            dense = n_names * SPARSE <= len(lms)
            lms = lms[suffix_array(reduced) if dense else _by_doubling(reduced)]
    return _induce(s, smaller, lms, sizes)


def common_prefixes(s: np.ndarray, sa: np.ndarray, most: int) -> np.ndarray:
    """Per text position, the length of the prefix shared with the suffix before it in order, counted up to ``most``.

    Kept in text order (permuted), so that neighbouring positions lie together.
    """
    before = np.full(len(s), -1, np.int64)
    before[sa[1:]] = sa[:-1]
    common = np.zeros(len(s), np.int32)
    padded = np.r_[s, np.zeros(most, s.dtype)]
    left = np.flatnonzero(before >= 0)
    for offset in range(most):
        left = left[padded[left + offset] == padded[before[left] + offset]]
        if not len(left):
            break
        common[left] += 1
    return common
