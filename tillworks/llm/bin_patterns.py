"""Bin packing on a histogram of lengths: dominance reduction first, then best fit decreasing.

Items of the same length are interchangeable, so both steps process identical bins in bulk. Runtime
and output size scale with the bin capacity rather than the number of items.
"""

from __future__ import annotations

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A bin's ``contents`` as (length, item count) pairs, and how many ``bins`` share them."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack ``counts[n]`` items of each length n > 0 into bins of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining)


def find_dominant_set(counts: np.ndarray) -> list[int] | None:
    """Find the dominant set of items for a bin with residual capacity ``len(counts) - 1``.

    ``counts`` is the length histogram of the items that fit. Set A dominates set B if B can be
    partitioned into groups that are each no larger than a corresponding item of A, so swapping
    them never requires an extra bin. As in Martello and Toth, "Lower bounds and reduction
    procedures for the bin packing problem" (1990), sets of up to two items are considered. Returns
    None if none of them dominates every alternative.
    """
    residual = len(counts) - 1
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    largest = int(items[-1])
    if largest == residual or len(items) == 1 or items[:2].sum() > residual:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= residual:
        return None

    pair_idx = np.searchsorted(items, residual - items, "right") - 1
    max_pair_sum = (items + items[pair_idx])[pair_idx > np.arange(len(items))].max()
    if max_pair_sum <= largest:
        return [largest]
    feasible = items[:-1][items[:-1] <= residual - largest]
    if not len(feasible):
        return None
    larger = items[items > feasible[-1]]
    return (
        [largest, int(feasible[-1])]
        if len(larger) < 2 or larger[:2].sum() > residual
        else None
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bin patterns that belong to some optimal packing, and the remaining item counts.

    Removing items only eliminates alternatives, so a set stays dominant until its items run out.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    fixed_patterns = []
    prev_pattern_count = -1
    while len(fixed_patterns) > prev_pattern_count:
        prev_pattern_count = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                remaining[length] -= 1
                dominant_set = find_dominant_set(remaining[: capacity - length + 1])
                remaining[length] += 1
                if dominant_set is None:
                    break
                contents = tuple(Counter([length, *dominant_set]).items())
                num_bins = min(
                    int(remaining[size]) // per_bin for size, per_bin in contents
                )
                for size, per_bin in contents:
                    remaining[size] -= num_bins * per_bin
                fixed_patterns.append(BinPattern(contents, num_bins))
    return fixed_patterns, remaining


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    capacity = len(counts) - 1
    by_residual: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect.bisect_left(by_residual, (length,))
            has_fit = best_idx < len(by_residual)
            residual, (contents, num_bins) = (
                by_residual.pop(best_idx) if has_fit else (capacity, ((), remaining))
            )
            # Adding an item keeps this bin the best fit, so add as many as it can hold.
            per_bin = min(residual // length, remaining)
            bins_used = min(num_bins, remaining // per_bin)
            remaining -= bins_used * per_bin
            new_pattern = BinPattern((*contents, (length, per_bin)), bins_used)
            bisect.insort(by_residual, (residual - per_bin * length, new_pattern))
            if has_fit and bins_used < num_bins:
                bisect.insort(
                    by_residual, (residual, BinPattern(contents, num_bins - bins_used))
                )
    return [pattern for _, pattern in by_residual]
