"""The small broadcast index for approximate neighbour search: leaf centroids and the leaf-to-shard mapping."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCES_PER_BATCH = 2**17
# Number of grid steps from the origin to a typical point. Outliers are clipped to 64 times this value.
_GRID_STEPS = 2**14


class ProbeLimits(NamedTuple):
    """Adaptive probing limits: a point probes few centroids if well inside its leaf, and more near a boundary."""

    horizon: int
    remoteness: float


@dataclass(frozen=True)
class Centroids:
    """Centroids quantised to an integer grid. Grid distances are exact, so results don't depend on row batching."""

    origin: np.ndarray
    step: float
    positions: np.ndarray

    def __len__(self) -> int:
        return len(self.positions)

    @classmethod
    def at(cls, points: np.ndarray) -> Centroids:
        origin = np.median(points, axis=0)
        grid = cls(
            origin,
            np.quantile(np.abs(points - origin).max(axis=1), 0.9) / _GRID_STEPS or 1.0,
            points,
        )
        return replace(grid, positions=grid.snap(points))

    def snap(self, points: np.ndarray) -> np.ndarray:
        return np.rint(
            np.clip(
                (points - self.origin) / self.step, -64 * _GRID_STEPS, 64 * _GRID_STEPS
            )
        )

    def moved_to_means(self, flat_indices: np.ndarray, sums: np.ndarray) -> Centroids:
        """Return updated centroids from a sparse matrix with a row per centroid: coordinate sums, then point count."""
        totals = np.zeros((len(self), self.positions.shape[1] + 1))
        totals.flat[flat_indices] = sums
        means = np.rint(totals[:, :-1] / np.maximum(totals[:, -1:], 1))
        return replace(
            self, positions=np.where(totals[:, -1:] > 0, means, self.positions)
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [dists.argmin(axis=1) for _, dists in self._distances(points)]
        )

    def places(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the given centroid's rank for each point: the number of centroids at least as close."""
        masks = (
            dists <= np.take_along_axis(dists, centres[rows, None], axis=1)
            for rows, dists in self._distances(points)
        )
        return np.concatenate([mask.sum(axis=1) for mask in masks])

    def remoteness(
        self, points: np.ndarray, centres: np.ndarray, horizon: int
    ) -> np.ndarray:
        """Return each point's scaled distance to the given centroid: 0 at its nearest, 1 at its ``horizon``-th."""
        scaled_batches = self._scaled_distances(points, horizon)
        return np.concatenate(
            [
                np.take_along_axis(dists, centres[rows, None], axis=1)[:, 0]
                for rows, dists in scaled_batches
            ]
        )

    def within(
        self, points: np.ndarray, limits: ProbeLimits
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the point and centroid indices of all pairs within the probe limits."""
        scaled_batches = self._scaled_distances(points, limits.horizon)
        pairs = [
            np.flatnonzero(dists <= limits.remoteness) + rows.start * len(self)
            for rows, dists in scaled_batches
        ]
        return np.divmod(np.concatenate(pairs), len(self))

    def _scaled_distances(
        self, points: np.ndarray, horizon: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        for rows, dists in self._distances(points):
            excess = (dists - dists.min(axis=1, keepdims=True)).astype(np.float32)
            yield rows, excess / np.maximum(
                np.partition(excess, horizon - 1, axis=1)[:, [horizon - 1]], 1
            )

    def _distances(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of squared distances to all centroids, minus each point's squared norm."""
        left_factor = np.column_stack([self.snap(points), np.ones(len(points))])
        right_factor = np.vstack(
            [-2 * self.positions.T, np.square(self.positions).sum(axis=1)]
        )
        batch_size = max(_DISTANCES_PER_BATCH // len(self), 16)
        for start in range(0, max(len(points), 1), batch_size):
            yield slice(start, start + batch_size), left_factor[
                start : start + batch_size
            ] @ right_factor


@dataclass(frozen=True)
class LeafIndex:
    """Maps centroids to leaves and shards. Centroid c owns leaves ``first_leaves[c]:first_leaves[c + 1]``.

    A centroid usually has one leaf, none if it has no points, and several if its points exceed the shard size.
    """

    centres: Centroids
    first_leaves: np.ndarray
    leaf_sizes: np.ndarray
    shard_of: np.ndarray
    reach: ProbeLimits

    @property
    def n_shards(self) -> int:
        return int(self.shard_of.max()) + 1

    @classmethod
    def plan(
        cls,
        centres: Centroids,
        sizes: np.ndarray,
        limits: ProbeLimits,
        shard_rows: int,
        k: int,
    ) -> LeafIndex:
        """Split leaves on their highest-variance axis into shards of about ``shard_rows`` points, and more than k."""
        leaf_counts = -(-sizes // shard_rows)
        centroid_idx = np.repeat(np.arange(len(sizes)), leaf_counts)
        leaf_sizes = sizes[centroid_idx] // leaf_counts[centroid_idx]
        positions = centres.positions[centroid_idx]
        shard_of = np.zeros(len(centroid_idx), np.int32)
        n_shards = 0
        pending = [np.arange(len(centroid_idx))]
        while pending:
            leaves = pending.pop()
            leaves = leaves[
                np.argsort(
                    positions[leaves, positions[leaves].var(axis=0).argmax()],
                    kind="stable",
                )
            ]
            cum_sizes = leaf_sizes[leaves].cumsum()
            n_needed = max(round(cum_sizes[-1] / shard_rows), 1)
            split_idx = np.abs(
                cum_sizes - cum_sizes[-1] * (n_needed // 2) / n_needed
            ).argmin()
            if n_needed > 1 and k < cum_sizes[split_idx] < cum_sizes[-1] - k:
                pending += np.split(leaves, [split_idx + 1])
            else:
                shard_of[leaves], n_shards = n_shards, n_shards + 1
        return cls(
            centres, np.append(0, leaf_counts.cumsum()), leaf_sizes, shard_of, limits
        )

    def homes(self, ids: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return each point's leaf. If a centroid has several leaves, its points are hash-partitioned by id."""
        hashes = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 33).view(
            np.int64
        )
        return self.first_leaves[centres] + hashes % np.diff(self.first_leaves)[centres]

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and leaves, covering every leaf of the centroids within the probe limits."""
        query_idx, centres = self.centres.within(points, self.reach)
        leaf_counts = np.diff(self.first_leaves)[centres]
        pair_idx = np.repeat(np.arange(len(centres)), leaf_counts)
        leaves = (self.first_leaves[centres + 1] - leaf_counts.cumsum())[
            pair_idx
        ] + np.arange(len(pair_idx))
        return query_idx[pair_idx], leaves
