"""Bin packing on a histogram of sizes: Martello and Toth's reduction, then best fit decreasing.

Identical bins are stored as one pattern with a count, so time and memory depend on the capacity and not on
the number of items. See Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem", Discrete Applied Mathematics 28 (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """``count`` identical bins, each with the (size, quantity) pairs in ``runs`` and free capacity ``room``."""

    room: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``histogram[size]`` items of each size into bins. Sizes range from 1 to ``capacity``."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins of up to three items that belong to an optimal packing, along with the remaining items.

    Removing items only eliminates competing sets, so a dominant set is reused until its items run out.
    The sizes are rescanned until no dominant set is found.
    """
    remaining, fixed_bins, prev_count = +Counter(histogram), [], None
    while len(fixed_bins) != prev_count:
        prev_count = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                items := _find_dominant_set(size, remaining, capacity)
            ):
                needed = Counter(items)
                count = min(
                    remaining[item_size] // n for item_size, n in needed.items()
                )
                fixed_bins.append(
                    BinPattern(
                        capacity - sum(items),
                        tuple(sorted(needed.items(), reverse=True)),
                        count,
                    )
                )
                remaining -= Counter(
                    {item_size: n * count for item_size, n in needed.items()}
                )
    return fixed_bins, remaining


def _find_dominant_set(
    size: int, remaining: Counter, capacity: int
) -> tuple[int, ...] | None:
    """Return a feasible set containing an item of ``size`` that dominates all other such sets, or None."""
    free_space = capacity - size
    # The checks below need at most three items of each size.
    candidates = [
        s
        for s in sorted(remaining)
        if s <= free_space
        for _ in range(min(3, remaining[s] - (s == size)))
    ]
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or sum(candidates[:2]) > free_space
    ):
        return size, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    total, larger, smaller = _find_best_fit_pair(candidates, free_space)
    if largest >= total:
        return size, largest
    # The best-fit pair fails to dominate another pair only if both of that pair's items exceed ``smaller``.
    competing_pair = candidates[bisect_right(candidates, smaller) :][:2]
    if larger == largest and (
        len(competing_pair) < 2 or sum(competing_pair) > free_space
    ):
        return size, larger, smaller
    return None


def _find_best_fit_pair(
    sorted_sizes: list[int], free_space: int
) -> tuple[int, int, int]:
    """Return the total, larger and smaller size of the pair of items that best fills ``free_space``."""
    best = (0, 0, 0)
    low = 0
    high = len(sorted_sizes) - 1
    while low < high:
        total = sorted_sizes[low] + sorted_sizes[high]
        if total > free_space:
            high -= 1
        else:
            best = max(best, (total, sorted_sizes[high], sorted_sizes[low]))
            low += 1
    return best


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin that fits it, opening a new bin if none does."""
    bins: list[BinPattern] = []
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, size, key=lambda pattern: pattern.room)
            pattern = (
                bins.pop(index)
                if index < len(bins)
                else BinPattern(capacity, (), remaining)
            )
            # The chosen bin remains the best fit for items of this size until no more fit.
            items_per_bin = min(pattern.room // size, remaining)
            bins_used = min(pattern.count, remaining // items_per_bin)
            insort(
                bins,
                BinPattern(
                    pattern.room - items_per_bin * size,
                    (*pattern.runs, (size, items_per_bin)),
                    bins_used,
                ),
            )
            if pattern.runs and bins_used < pattern.count:
                insort(bins, pattern._replace(count=pattern.count - bins_used))
            remaining -= bins_used * items_per_bin
    return bins
