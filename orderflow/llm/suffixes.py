"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

Every suffix is larger (L) or smaller (S) than the next one. Sorting the leftmost
S suffixes is enough: all others follow by two sweeps over the buckets of first
bytes. The substrings between leftmost S positions are sorted by the same sweeps,
get names, and the string of names is sorted in turn, names being paired up until
they span as many bytes as the caller needs to tell apart.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last one is larger than the empty suffix."""
    n = len(text)
    at = np.arange(n)
    at[:-1][text[:-1] == text[1:]] = n
    change = np.minimum.accumulate(at[::-1])[::-1]
    change = np.minimum(change, n - 1)
    return text[change] < text[np.minimum(change + 1, n - 1)]


def _sweep(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of ``seeds``, the leftmost S suffixes."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    begins = ends - counts
    out = np.full(n, -1, dtype=np.int64)

    def spread(chunk: np.ndarray, wanted: bool, free: np.ndarray, step: int) -> None:
        before = chunk - 1
        before = before[before >= 0]
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        first = first[order]
        many = np.bincount(first, minlength=256)
        rank = np.arange(len(order)) - (np.cumsum(many) - many)[first]
        out[free[first] + step * rank] = before[order]
        free += step * many

    seed_first = text[seeds]
    seed_order = np.argsort(seed_first, kind="stable")
    by_bucket = seeds[seed_order]
    seed_ends = np.cumsum(np.bincount(seed_first, minlength=256))
    present = np.flatnonzero(counts)

    heads = begins.copy()
    out[heads[text[n - 1]]] = n - 1
    heads[text[n - 1]] += 1
    for c in present:
        done = begins[c]
        while done < heads[c]:
            done, chunk = heads[c], out[done : heads[c]]
            spread(chunk, False, heads, 1)
        spread(by_bucket[seed_ends[c - 1] if c else 0 : seed_ends[c]], False, heads, 1)

    tails = ends - 1
    for c in present[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            done, chunk = tails[c], out[tails[c] + 1 : done + 1][::-1]
            spread(chunk, True, tails, -1)
        spread(out[begins[c] : heads[c]][::-1], True, tails, -1)
    return out


def suffix_array(text: np.ndarray, prefix_hashes, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in order, as far as their first ``depth`` bytes tell.

    ``prefix_hashes(first, last)`` gives 64-bit hashes of substrings, by which equal
    substrings are recognised.
    """
    n = len(text)
    smaller = _types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = _sweep(text, smaller, leftmost)
    if len(leftmost) < 2:
        return ordered
    is_leftmost = np.zeros(n, dtype=bool)
    is_leftmost[leftmost] = True
    ordered = ordered[is_leftmost[ordered]]
    ends = np.full(n, n, dtype=np.int64)
    ends[leftmost[:-1]] = leftmost[1:] + 1
    hashes = prefix_hashes(ordered, np.minimum(ends[ordered], n))
    at = np.arange(len(ordered))
    name = np.empty(n, dtype=np.int64)
    name[ordered] = 1 + np.maximum.accumulate(np.where(np.concatenate([[True], hashes[1:] != hashes[:-1]]), at, 0))
    # A name is one more than the number of smaller ones, so ties are settled without renaming the rest.
    names = np.append(name[leftmost], 0)
    tied = np.flatnonzero(np.bincount(names)[names[:-1]] > 1)
    span = 1
    # A name spans two bytes at least.
    while span * 2 < depth and len(tied):
        pair = names[tied] * (len(names) + 1) + names[np.minimum(tied + span, len(names) - 1)]
        order = np.argsort(pair, kind="stable")
        tied, pair = tied[order], pair[order]
        at, own = np.arange(len(tied)), names[tied]
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        run = np.maximum.accumulate(np.where(new, at, 0))
        group = np.maximum.accumulate(np.where(np.concatenate([[True], own[1:] != own[:-1]]), at, 0))
        names[tied] = own + run - group
        tied = tied[~(new & np.append(new[1:], True))]
        span *= 2
    names = names[:-1]
    return _sweep(text, smaller, leftmost[np.argsort(names, kind="stable")])
