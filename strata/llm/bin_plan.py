"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best-fit decreasing.

Items of the same size are interchangeable, so both steps process identical bins as a group. Runtime
and plan size depend only on the capacity, not on the number of items. The dominance rules
are from Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

# The dominance rules consider at most three additional items per bin.
_MAX_RELEVANT_COPIES = 3


class BinGroup(NamedTuple):
    """``count`` identical bins, each holding the ``(size, copies)`` pairs in ``content``."""

    content: tuple[tuple[int, int], ...]
    count: int


def pack_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter[int]]:
    """Return bins that are part of some optimal packing, and the remaining items.

    Removing items never creates new feasible sets, so a dominant set is packed as many times as possible.
    """
    remaining, fixed_bins = +Counter(histogram), []
    while True:
        previous_count = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while (
                size in remaining
                and (
                    completion := _find_dominant_completion(
                        remaining, size, capacity - size
                    )
                )
                is not None
            ):
                content = Counter([size, *completion])
                count = min(
                    remaining[item_size] // copies
                    for item_size, copies in content.items()
                )
                remaining -= Counter(
                    {item_size: copies * count for item_size, copies in content.items()}
                )
                fixed_bins.append(BinGroup(tuple(content.items()), count))
        if len(fixed_bins) == previous_count:
            return fixed_bins, remaining


def _find_dominant_completion(
    remaining: Counter[int], size: int, free_space: int
) -> list[int] | None:
    """Return a completion of the item's bin that dominates all others, or None if no dominance rule applies."""
    candidates = sorted(
        item_size
        for item_size, count in remaining.items()
        if item_size <= free_space
        for _ in range(min(count - (item_size == size), _MAX_RELEVANT_COPIES))
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[0] + candidates[1] > free_space
    ):
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    def count_pairs(index: int) -> int:
        """Count the earlier candidates that fit in the bin together with the one at ``index``."""
        return bisect_right(candidates, free_space - candidates[index], hi=index)

    largest = candidates[-1]
    last_index = len(candidates) - 1
    if all(
        item + candidates[count_pairs(i) - 1] <= largest
        for i, item in enumerate(candidates)
        if count_pairs(i)
    ):
        return [largest]
    too_large = candidates[count_pairs(last_index) :]
    if count_pairs(last_index) and (
        len(too_large) < 2 or too_large[0] + too_large[1] > free_space
    ):
        return [largest, candidates[count_pairs(last_index) - 1]]
    return None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, in decreasing order of size, to the fullest bin that can hold it."""
    by_free_space: dict[int, list[BinGroup]] = defaultdict(
        list, {capacity: [BinGroup((), sum(histogram.values()))]}
    )
    for size, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            free_space = next(
                space for space in range(size, capacity + 1) if by_free_space.get(space)
            )
            content, n_bins = by_free_space[free_space].pop()
            copies = min(free_space // size, n_items)
            n_filled = min(n_bins, n_items // copies)
            if n_filled < n_bins:
                by_free_space[free_space].append(BinGroup(content, n_bins - n_filled))
            by_free_space[free_space - copies * size].append(
                BinGroup((*content, (size, copies)), n_filled)
            )
            n_items -= n_filled * copies
    return [
        group
        for space in sorted(by_free_space)
        for group in by_free_space[space]
        if group.content
    ]
