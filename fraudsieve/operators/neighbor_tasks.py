"""Executor-side matrix operations for exact neighbour search, run on tiles of bounded size."""

import sys
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from fraudsieve.schema import KEY, VECTOR

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows on each side of a matrix product, small enough for the result to fit in the CPU cache.
_ROWS_PER_CHUNK = 512
# Margin added to distance bounds, well above the relative rounding error of distances from a matrix product.
_DISTANCE_TOLERANCE = 1e-11


def search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each ``wanted`` point's k nearest neighbours in the tile's other block, or its own if ``low == high``."""
    accumulator = _NeighborAccumulator(tile, k, tile["wanted"].to_numpy())
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    if tile["low"][0] == tile["high"][0]:
        accumulator.compare_all(low_rows)
    elif len(low_rows) and len(high_rows):
        for rows, other_rows in product(_chunk_rows(low_rows), _chunk_rows(high_rows)):
            accumulator.compare(rows, other_rows)
    is_found = np.isfinite(accumulator.distances)
    ids = accumulator.ids.repeat(is_found.sum(axis=1))
    return pa.table(
        {
            KEY: ids,
            "neighbor_id": accumulator.neighbors[is_found],
            "distance": accumulator.distances[is_found],
        }
    )


class _NeighborAccumulator:
    """Tracks the k nearest neighbours seen so far for each ``wanted`` point in a table."""

    def __init__(self, table: pa.Table, k: int, wanted: np.ndarray) -> None:
        self.k, self.wanted = k, wanted
        self.ids = table[KEY].to_numpy()
        self.points = as_matrix(table[VECTOR])
        self.neighbors = np.zeros((len(self.ids), k), np.int64)
        self.distances = np.full((len(self.ids), k), np.inf)

    def compare_all(self, rows: np.ndarray) -> None:
        for chunk, other_chunk in combinations_with_replacement(_chunk_rows(rows), 2):
            self.compare(chunk, other_chunk)

    def compare(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        """Update the neighbours of both chunks, using a single matrix product to select candidate pairs."""
        origin = self.points[other_rows].mean(axis=0)
        left_factor = left_distance_factor(self.points[rows] - origin)
        right_factor = right_distance_factor(self.points[other_rows] - origin)
        sq_distances = left_factor @ right_factor
        if self.wanted[rows].any():
            self._measure(rows, other_rows, sq_distances, left_factor[:, -1])
        if other_rows is not rows and self.wanted[other_rows].any():
            self._measure(other_rows, rows, sq_distances.T, right_factor[-2])

    def _measure(
        self,
        rows: np.ndarray,
        other_rows: np.ndarray,
        sq_distances: np.ndarray,
        sq_norms: np.ndarray,
    ) -> None:
        """Recompute the distances of candidate pairs directly, so that identical points tie exactly."""
        tolerance = _DISTANCE_TOLERANCE * sq_norms[:, None]
        is_candidate = (
            sq_distances
            <= self.distances[rows, -1:] ** 2 * (1 + _DISTANCE_TOLERANCE) + tolerance
        )
        # If there are many candidates, the nearest k + 1 per point are enough: one may be the point itself.
        if np.count_nonzero(is_candidate) > len(rows) * (self.k + 1):
            is_candidate &= (
                sq_distances
                <= np.partition(sq_distances, self.k, axis=1)[:, [self.k]]
                * (1 + _DISTANCE_TOLERANCE)
                + tolerance
            )
        layout = "C" if is_candidate.flags.c_contiguous else "F"
        query_idx, neighbor_idx = np.unravel_index(
            np.flatnonzero(is_candidate.ravel(layout)), is_candidate.shape, layout
        )
        is_not_self = rows[query_idx] != other_rows[neighbor_idx]
        query_idx = rows[query_idx[is_not_self]]
        neighbor_idx = other_rows[neighbor_idx[is_not_self]]
        self._keep(
            query_idx,
            self.ids[neighbor_idx],
            np.sqrt(squared_norms(self.points[query_idx] - self.points[neighbor_idx])),
        )

    def _keep(
        self, query_idx: np.ndarray, neighbor_ids: np.ndarray, distance: np.ndarray
    ) -> None:
        updated_rows = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, updated_rows.repeat(self.k)])
        neighbor_ids = np.concatenate(
            [neighbor_ids, self.neighbors[updated_rows].ravel()]
        )
        distance = np.concatenate([distance, self.distances[updated_rows].ravel()])
        order = np.lexsort((neighbor_ids, distance, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.neighbors[updated_rows], self.distances[updated_rows] = (
            neighbor_ids[top_k],
            distance[top_k],
        )


def left_distance_factor(points: np.ndarray) -> np.ndarray:
    """Return the left factor of the squared-distance matrix: rows of (x, 1, |x|^2)."""
    return np.column_stack([points, np.ones(len(points)), squared_norms(points)])


def right_distance_factor(points: np.ndarray) -> np.ndarray:
    """Return the right factor of the squared-distance matrix: columns of (-2y, |y|^2, 1)."""
    return np.column_stack([-2 * points, squared_norms(points), np.ones(len(points))]).T


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points).sum(axis=1)


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, max(round(len(rows) / _ROWS_PER_CHUNK), 1))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )
