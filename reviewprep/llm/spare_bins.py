"""Reduce the bin count of a packing whose fragmented free space adds up to whole bins.

The local search drains a bin by moving an item into another bin's free space, or by swapping it
for a smaller item whose bin can fit the difference. The least full bin is drained until it is
empty. If no move is possible, other bins are drained to consolidate free space for its items.

No step exceeds a bin's capacity, so the search can stop at any point and never worsens the packing.
"""

import numpy as np

# Each search scans all items once, so this limit bounds the running time.
_MAX_SEARCHES = 8192
_CLOSED = -1


def eliminate_spare_bins(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each item's new bin id. Input ids must be contiguous; eliminated bins leave gaps."""
    packing = _Packing(lengths, bins, capacity)
    for _ in range(min(packing.gaps.sum() // capacity, len(packing.gaps) - 1)):
        if not packing.close(packing.gaps.argmax()):
            break
    return packing.bins


class _Packing:
    """Packing state: each item's bin id (``bins``) and each bin's free capacity (``gaps``)."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths, self.bins = lengths, bins.copy()
        self.gaps = capacity - np.bincount(bins, lengths).astype(np.int64)
        self._searches_left = _MAX_SEARCHES

    def close(self, bin_id: int) -> bool:
        """Close a bin to new items, try to relocate its items, and return whether it is empty."""
        self.gaps[bin_id] = _CLOSED
        for other_bin in np.argsort(-self.gaps, kind="stable"):
            self._lighten(bin_id)
            if (
                bin_id not in self.bins
                or not self._searches_left
                or self.gaps[other_bin] == _CLOSED
            ):
                break
            gap, self.gaps[other_bin] = self.gaps[other_bin], _CLOSED
            self.gaps[other_bin] = gap + self._lighten(other_bin)
        return bin_id not in self.bins

    def _lighten(self, bin_id: int) -> int:
        """Drain a closed bin into the open bins as far as possible and return the space freed."""
        lengths = self.lengths
        bins = self.bins
        gaps = self.gaps
        freed = 0
        pending = sorted(np.flatnonzero(bins == bin_id), key=lengths.__getitem__)
        while pending and self._searches_left:
            self._searches_left -= 1
            item = pending.pop()
            size = lengths[item]
            if len(candidate_bins := np.flatnonzero(gaps >= size)):
                bins[item] = candidate_bins[gaps[candidate_bins].argmin()]
            elif len(
                swap_candidates := np.flatnonzero(
                    (lengths < size) & (lengths + gaps[bins] >= size)
                )
            ):
                swap_item = swap_candidates[lengths[swap_candidates].argmin()]
                bins[item], bins[swap_item], size = (
                    bins[swap_item],
                    bin_id,
                    size - lengths[swap_item],
                )
                pending.append(swap_item)
            else:
                continue
            gaps[bins[item]] -= size
            freed += size
        return freed
