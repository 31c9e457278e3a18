"""Bin packing by linear grouping, based on Fernandez de la Vega and Lueker (1981).

1. Sort the large items into groups of equal cardinality, and round each up to its group's maximum.
2. Solve a linear program (LP) over the few remaining sizes for the count of each bin configuration.
3. Assign the actual items to the configurations' slots.
4. Use best-fit decreasing for the small items and those left over from rounding the LP solution.
5. Eliminate the extra bins caused by rounding and fragmentation (see ``spare_bins``).
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from reviewprep.llm.spare_bins import eliminate_spare_bins

# An item is large if no more than this many of its size fit into a bin.
_MAX_SLOTS = 3
_PIVOTS_PER_SIZE = 30
_TOLERANCE = 1e-9


class _SizeBuckets:
    """A sorted multimap keyed by integer size that supports popping a value by nearest size."""

    def __init__(self, entries: Iterable[tuple[int, int]]):
        self._sizes, self._things = [], defaultdict(list)
        for size, value in entries:
            self.put(size, value)

    def put(self, size: int, value: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(value)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        bucket = self._things[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()


def assign_bins(
    lengths: np.ndarray, capacity: int, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset in that bin. Items must fit ``capacity``."""
    bins = eliminate_spare_bins(
        lengths, _fill_bins(lengths, capacity, n_groups), capacity
    )
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    _, bin_starts, bin_ids = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    bins[order], offsets[order] = (
        bin_ids,
        prefix_sums - prefix_sums[bin_starts][bin_ids],
    )
    return bins, offsets


def _fill_bins(lengths: np.ndarray, capacity: int, n_groups: int) -> np.ndarray:
    """Assign items to bins, using LP configurations for large items and best fit for the rest."""
    sizes, loads = lengths.tolist(), []
    bins = np.full(len(sizes), -1, np.int64)

    def assign_item(item: int, bin_id: int) -> None:
        if bin_id == len(loads):
            loads.append(0)
        bins[item] = bin_id
        loads[bin_id] += sizes[item]

    large_items = np.flatnonzero(
        (lengths > capacity // (_MAX_SLOTS + 1)) & (lengths < capacity)
    )
    pending = _SizeBuckets((sizes[item], item) for item in large_items.tolist())
    for slots, n_bins in choose_configurations(
        *round_up_lengths(lengths[large_items], n_groups), capacity
    ):
        for _ in range(n_bins):
            # Fill each slot with the largest item that fits the accumulated free space, to reclaim
            # capacity lost to rounding. The item intended for this slot will fit a later one.
            bin_id, free_space = len(loads), capacity - sum(slots)
            for slot in slots:
                free_space += slot
                if (item := pending.take_at_most(free_space)) is not None:
                    assign_item(item, bin_id)
                    free_space -= sizes[item]

    open_bins = _SizeBuckets(
        (capacity - load, bin_id) for bin_id, load in enumerate(loads)
    )
    unassigned = np.flatnonzero(bins < 0)
    for item in unassigned[np.argsort(-lengths[unassigned], kind="stable")].tolist():
        bin_id = open_bins.take_at_least(sizes[item])
        bin_id = len(loads) if bin_id is None else bin_id
        assign_item(item, bin_id)
        open_bins.put(capacity - loads[bin_id], bin_id)
    return bins


def round_up_lengths(
    lengths: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round equal-count groups up to their maximum and return the distinct sizes and counts."""
    ordered = np.sort(lengths)[::-1]
    group_size = max(1, -(-len(lengths) // n_groups))
    return np.unique(
        ordered[np.arange(len(ordered)) // group_size * group_size], return_counts=True
    )


def choose_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return bin configurations as pairs of descending slot sizes and number of bins.

    Uses the revised simplex method with column generation (Gilmore and Gomory, 1961): start from
    single-size bins and repeatedly add the configuration with the highest value at the current dual
    prices. The solution is feasible at every iteration. Bin counts are rounded down.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the counts slightly, since ties cause degenerate pivots that stall the simplex method.
    n_bins = inverse @ (
        counts + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(n_bins[candidates] / direction[candidates])]
        step = n_bins[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        n_bins = n_bins - step * direction
        inverse = inverse - np.outer(direction, pivot_row)
        basis[leaving], n_bins[leaving], inverse[leaving] = entering, step, pivot_row
    slots = [np.repeat(sizes, configuration)[::-1].tolist() for configuration in basis]
    return sorted(zip(slots, (n_bins + 0.01).astype(int).tolist()), reverse=True)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal item count for each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent and can be vectorized.
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        candidates = np.where(residuals >= 0, best_value[residuals] + values, 0)
        best_value[capacities] = np.maximum(candidates.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while (size_idx := last_item[free_space]) >= 0:
        counts[size_idx] += 1
        free_space -= sizes[size_idx]
    return counts
