"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best-fit decreasing.

Items of the same size are interchangeable, so a packing is a list of patterns, each with the number of bins that use it.
Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A bin layout: `items` holds (size, copies) pairs in packing order, and `bins` is the number of bins that use it."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly `counts[size]` items of each size. Sizes must be between 1 and `capacity`."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return bins of up to three items that are part of some optimal packing, and the remaining item counts.

    One feasible set for an item dominates another if the other can be partitioned into subsets that are each no larger
    than a distinct member of the first. A set that dominates all others can be fixed (Martello and Toth, 1990).
    Removing items only removes alternatives, so the set is fixed as many times as the item counts allow.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    patterns: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[size]
                and (dominant_items := _find_dominant_items(histogram, size))
                is not None
            ):
                items = Counter([size, *dominant_items])
                num_bins = int(
                    min(
                        histogram[item_size] // copies
                        for item_size, copies in items.items()
                    )
                )
                histogram[list(items)] -= num_bins * np.array(list(items.values()))
                patterns.append(Pattern(tuple(items.items()), num_bins))
                changed = True
    return patterns, {
        size: int(histogram[size]) for size in np.flatnonzero(histogram).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place each item, largest first, in the fullest bin that can hold it. Identical bins are filled in bulk."""
    open_bins: list[tuple[int, Pattern]] = []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(open_bins, (size,))
            free_space, (items, num_bins) = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (capacity, Pattern((), remaining))
            )
            # Once a bin receives an item, it remains the best fit for that size until it runs out of space.
            copies = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // copies)
            insort(
                open_bins,
                (
                    free_space - copies * size,
                    Pattern((*items, (size, copies)), num_filled),
                ),
            )
            if items and num_filled < num_bins:
                insort(open_bins, (free_space, Pattern(items, num_bins - num_filled)))
            remaining -= num_filled * copies
    return [pattern for _, pattern in open_bins]


def _find_dominant_items(histogram: np.ndarray, size: int) -> list[int] | None:
    """Return a dominant set of up to two items to pack with an item of `size`, or None if dominance cannot be proven."""
    free_space = len(histogram) - 1 - size
    available_counts = histogram[: free_space + 1].copy()
    if size <= free_space:
        available_counts[size] -= 1
    candidate_sizes = np.flatnonzero(available_counts)
    # Items that fit, in ascending order. The checks below need at most three of each size.
    items = np.repeat(candidate_sizes, np.minimum(available_counts[candidate_sizes], 3))
    if len(items) < 2 or items[-1] == free_space or items[:2].sum() > free_space:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # No three items fit, so only single items and pairs are feasible. Pair each item with its best-fitting match.
    match_idx = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    larger = items[match_idx >= 0]
    smaller = items[match_idx[match_idx >= 0]]
    second_item = items[match_idx[-1]] if match_idx[-1] >= 0 else 0
    if np.all((smaller <= second_item) | (larger + smaller <= items[-1])):
        return [int(item) for item in (items[-1], second_item) if item]
    return None
