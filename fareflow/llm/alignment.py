"""Align two sequences by the elements that they have in common."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for at, value in enumerate(values):
        k = bisect_left(tails, value)
        before[at] = ends[k - 1] if k else -1
        tails[k : k + 1] = [value]
        ends[k : k + 1] = [at]
    path, at = [], ends[-1] if ends else -1
    while at >= 0:
        path.append(at)
        at = before[at]
    return path[::-1]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of aligned elements in the union of two sequences without repeats; below ``least`` it may read 0.

    Sequences as alike as ``least`` have so few elements without a partner that
    partners stand close to the same position.  Only pairs within that band are
    aligned, in order, so nothing that counts is missed.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    needed = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= max(len(a), len(b)) - needed + 1
    if near.sum() < needed - 1e-9:
        return 0.0
    partners = in_b[near][np.argsort(in_a[near])]
    aligned = len(partners) if (np.diff(partners) > 0).all() else len(longest_increasing(partners.tolist()))
    return aligned / (len(a) + len(b) - aligned)


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Positions of equal elements that patience diff aligns, in order.

    Equal beginnings and ends are matched first, then elements that occur once
    on either side, and then what lies between these in the same way.
    """
    matches, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        low_a, high_a, low_b, high_b = spans.pop()
        while low_a < high_a and low_b < high_b and a[low_a] == b[low_b]:
            matches.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while low_a < high_a and low_b < high_b and a[high_a - 1] == b[high_b - 1]:
            high_a, high_b = high_a - 1, high_b - 1
            matches.append((high_a, high_b))
        often_a, often_b = Counter(a[low_a:high_a]), Counter(b[low_b:high_b])
        place = {b[j]: j for j in range(low_b, high_b) if often_b[b[j]] == 1}
        unique = [(i, place[a[i]]) for i in range(low_a, high_a) if often_a[a[i]] == 1 and a[i] in place]
        anchors = [unique[k] for k in longest_increasing([j for _, j in unique])]
        if anchors:
            for (i, j), (to_i, to_j) in zip([(low_a, low_b), *anchors], [*anchors, (high_a, high_b)]):
                spans.append((i, to_i, j, to_j))
    return sorted(matches)
