"""Partition unit vectors into Voronoi cells, replicating them to co-locate all neighbouring pairs.

A vector's home cell is that of its nearest pivot. Its margin to another cell is the distance to
that cell's pivot minus the distance to its home pivot. If two vectors are within a radius r, then
by the triangle inequality their margins to each other's cells sum to at most 2r. Either replication
rule therefore guarantees that they share a cell:

- one-way: replicate to higher-numbered cells with a margin of at most 2r;
- two-way: replicate to all cells with a margin of at most r.

The two-way rule creates far fewer replicas on clustered data, but up to twice as many otherwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The square root amplifies rounding error in near-zero distances, so pad the radius by this much.
_DISTANCE_TOLERANCE = 1e-6
# Quantizing to this step makes dot products exact, so every task computes identical margins.
_QUANTIZATION_STEP = 2.0**-24
_UNREACHABLE_DISTANCE = 10.0
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Cells:
    """The Voronoi cells of ``pivots``, and the rule for replicating vectors across them."""

    pivots: np.ndarray
    radius: float
    both_ways: bool

    @classmethod
    def around(cls, pivots: np.ndarray, radius: float) -> "Cells":
        """Build cells with the rule that creates fewer replicas, using the pivots as a sample."""
        distances = _pivot_distances(pivots[: _rows_per_batch(pivots)], pivots)
        np.fill_diagonal(distances, _UNREACHABLE_DISTANCE)
        candidates = [cls(pivots, radius, both_ways) for both_ways in (False, True)]
        return min(
            candidates, key=lambda cells: np.count_nonzero(cells._visited(distances))
        )

    def routes(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each point's home cell followed by all its target cells, home cell included."""
        batch_size = _rows_per_batch(self.pivots)
        for start in range(0, len(points), batch_size):
            distances = _pivot_distances(
                points[start : start + batch_size], self.pivots
            )
            for home_cell, is_target in zip(
                distances.argmin(axis=1), self._visited(distances)
            ):
                yield np.append(home_cell, np.flatnonzero(is_target)).astype(np.int32)

    def visits(
        self, points: np.ndarray, home_cell: int, other_cells: np.ndarray
    ) -> np.ndarray:
        """Return whether each point in ``home_cell`` is replicated to each of ``other_cells``."""
        distances = _pivot_distances(
            points, self.pivots[np.append(home_cell, other_cells)]
        )
        return self._in_reach(
            distances[:, 1:] - distances[:, :1], other_cells >= home_cell
        )

    def _visited(self, distances: np.ndarray) -> np.ndarray:
        is_home_or_higher = np.arange(len(self.pivots)) >= distances.argmin(
            axis=1, keepdims=True
        )
        return self._in_reach(
            distances - distances.min(axis=1, keepdims=True), is_home_or_higher
        )

    def _in_reach(
        self, margins: np.ndarray, is_home_or_higher: np.ndarray
    ) -> np.ndarray:
        radius = (
            self.radius
            + _DISTANCE_TOLERANCE
            + math.sqrt(self.pivots.shape[1]) * _QUANTIZATION_STEP
        )
        return (
            margins <= radius
            if self.both_ways
            else is_home_or_higher & (margins <= 2 * radius)
        )


def _rows_per_batch(pivots: np.ndarray) -> int:
    return max(1, _DISTANCES_PER_BATCH // len(pivots))


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    points = np.rint(points / _QUANTIZATION_STEP)
    pivots = np.rint(pivots / _QUANTIZATION_STEP)
    squared_norm_sums = np.square(points).sum(axis=1, keepdims=True) + np.square(
        pivots
    ).sum(axis=1)
    return np.sqrt(squared_norm_sums - 2 * points @ pivots.T) * _QUANTIZATION_STEP
