"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Items of equal length are interchangeable, so each packing pattern is repeated while enough items
remain. Runtime and plan size therefore depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A bin layout with ``items[length]`` items of each length, repeated ``bins`` times."""

    items: dict[int, int]
    bins: int


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for a histogram of item lengths between 1 and ``capacity``."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Only lengths from 1 to {capacity} can be packed.")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        items = _fill_one_bin(remaining.copy(), capacity)
        lengths = list(items)
        counts = np.array(list(items.values()))
        num_bins = int((remaining[lengths] // counts).min())
        remaining[lengths] -= num_bins * counts
        yield PackingPattern(items, num_bins)


def _fill_one_bin(remaining: np.ndarray, capacity: int) -> dict[int, int]:
    """Fill a bin longest-first, then swap its shortest item for a pair if that reduces waste."""
    items: Counter[int] = Counter()
    free_space = capacity
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        items[length] = int(min(remaining[length], free_space // length))
        remaining[length] -= items[length]
        free_space -= items[length] * length
    shortest = min(items)
    pair = _find_best_fit_pair(remaining, free_space + shortest)
    if sum(pair) > shortest:
        items[shortest] -= 1
        items.update(pair)
    return dict(sorted((+items).items(), reverse=True))


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two item lengths with the largest sum that fits in ``free_space``, if any.

    Ties go to the most balanced pair, which saves very short items to fill gaps in later bins.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    partner_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    candidates = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(candidates):
        return ()
    best_index = candidates[
        np.argmax(lengths[candidates] + lengths[partner_indices[candidates]])
    ]
    return int(lengths[best_index]), int(lengths[partner_indices[best_index]])
