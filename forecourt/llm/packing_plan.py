"""Build a sequence packing plan from a histogram of piece lengths.

Patterns of up to three lengths that fill a sequence are enumerated, and non-negative least squares
fits their repeat counts to the histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The counts are rounded, and the remaining pieces are packed with
best-fit decreasing. Runtime and plan size depend on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """Consecutive sequences that each hold `per_sequence` pieces of `length` from `offset`."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_packing(
    histogram: np.ndarray, max_patterns: int = 60_000
) -> list[PlacementRun]:
    """Plan placements for `histogram[n]` pieces of length n; the last n is the sequence length."""
    patterns = enumerate_patterns(histogram, max_patterns)
    # Round the cumulative sum so that the many small fractional counts do not all round to zero.
    repeats = np.diff(
        np.rint(np.cumsum(fit_repeats(patterns, histogram))), prepend=0
    ).astype(int)
    remaining = histogram.tolist()
    runs = []
    next_sequence = 0
    for pattern, target in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        lengths = [length for length in pattern if length]
        count = min(
            target, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        if count:
            for slot, length in enumerate(lengths):
                runs.append(
                    PlacementRun(length, next_sequence, count, 1, sum(lengths[:slot]))
                )
                remaining[length] -= count
            next_sequence += count
    return runs + best_fit_decreasing(remaining, next_sequence)


def enumerate_patterns(histogram: np.ndarray, max_patterns: int) -> np.ndarray:
    """Return descending triples of observed lengths that fill a sequence; 0 is an unused slot.

    The number of exact-fit triples is quadratic in the sequence length, so they are downsampled
    evenly to about `max_patterns`. Patterns of one or two lengths are always included.
    """
    capacity = len(histogram) - 1
    observed = np.append(True, histogram[1:] > 0)
    stride = capacity**2 // 12 // max_patterns + 1
    patterns = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(histogram)[::-1]:
        remaining = capacity - first
        second = np.arange(min(first, remaining), (remaining - 1) // 2, -1)
        second = second[observed[second] & observed[remaining - second]]
        second = second[
            (second == remaining) | (np.arange(len(second)) % stride == first % stride)
        ]
        patterns.append(
            np.column_stack([np.full_like(second, first), second, remaining - second])
        )
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, iterations: int = 400
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each squared residual is weighted by length, since short pieces are easy to place later, and
    normalized by count. The Lee-Seung multiplicative update reduces the error at every iteration.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    demand = (weights * histogram)[slots].sum(axis=0)
    repeats = np.ones(len(patterns))
    for _ in range(iterations):
        fitted_counts = sum(
            np.bincount(slot, repeats, len(histogram)) for slot in slots
        )
        repeats *= demand / (weights * fitted_counts)[slots].sum(axis=0)
    return repeats


def best_fit_decreasing(
    histogram: list[int], first_sequence: int = 0
) -> list[PlacementRun]:
    """Pack pieces longest first into the tightest fit, processing identical sequences in groups."""
    capacity, runs = len(histogram) - 1, []
    groups: list[tuple[int, int, int]] = (
        []
    )  # Sorted (free space, first sequence, sequence count)
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, start, size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                start = first_sequence
                size = max(remaining // (capacity // length), 1)
                first_sequence += size
            per_sequence = min(free_space // length, remaining)
            n_filled = min(size, remaining // per_sequence)
            runs.append(
                PlacementRun(
                    length, start, n_filled, per_sequence, capacity - free_space
                )
            )
            remaining -= n_filled * per_sequence
            insort(groups, (free_space - per_sequence * length, start, n_filled))
            if n_filled < size:
                insort(groups, (free_space, start + n_filled, size - n_filled))
    return runs
