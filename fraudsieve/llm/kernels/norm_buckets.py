"""Top-k inner product search within a bucket of vectors with similar norms (Teflioudi et al., SIGMOD 2015)."""

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.arrays import spread
from fraudsieve.llm.kernels.scores import (
    directions,
    keep_top_k,
    to_padded_matrix,
    compute_dot_products,
    select_top_k_candidates,
)

_FOCUS_COORDINATES = 4
_PAIRS_PER_CHUNK = 2**19
# Approximate cost of checking one candidate by random access, relative to one entry of a matrix product.
_SCATTER_COST = 5
# Safety margin added to bounds, well above the floating-point error of a norm or an angle.
_TOLERANCE = 1e-6


class BucketSearch:
    """Find each query's top k candidates in a bucket, among those scoring at least its ``floor``.

    A score is the product of two norms and a cosine, so a floor implies a minimum norm and, given the bucket's largest
    norm, a minimum cosine. That cosine bounds each coordinate of a normalized candidate to an interval around the
    query's. Each query uses the cheaper of norm and coordinate pruning; ``n_verified`` counts the exact dot products.
    """

    def __init__(self, queries: pa.Table, bucket: pa.Table, width: int, k: int):
        self.longest_first = np.argsort(-bucket["length"].to_numpy())
        bucket = bucket.take(self.longest_first)
        self.k, self.n_verified = k, 0
        self.queries = to_padded_matrix(queries["vector"], width)
        self.vectors = to_padded_matrix(bucket["vector"], width)
        self.own_rows, self.floors, self.query_lengths = (
            queries[x].to_numpy() for x in ("row_no", "floor", "length")
        )
        self.rows, self.ids, self.lengths = (
            bucket[x].to_numpy() for x in ("row_no", "vec_id", "length")
        )
        self.directions = directions(self.vectors, self.lengths)

        min_norms = (
            np.maximum(self.floors, 0)
            / np.maximum(self.query_lengths, 1)
            * (1 - _TOLERANCE)
        )
        self.n_long_enough = np.searchsorted(-self.lengths, -min_norms, "right")
        min_cosines = np.minimum(min_norms / max(self.lengths[0], 1), 1)
        self._confine_coordinates(min_cosines)
        self.by_coordinates = (min_cosines > 0) & (
            _SCATTER_COST * self.n_listed < self.n_long_enough
        )

    def finds(self) -> np.ndarray:
        """Return one (query index, candidate index, score) column per match. Indices refer to the input tables."""
        chunk_size = max(_PAIRS_PER_CHUNK // len(self.ids), 1)
        matches = [np.empty((3, 0), np.int64)]
        for mask, search in (
            (self.by_coordinates, self._by_coordinates),
            (~self.by_coordinates, self._by_length),
        ):
            queries = np.flatnonzero(mask & (self.n_long_enough > 0))
            queries = queries[np.argsort(self.n_long_enough[queries])]
            for start in range(0, len(queries), chunk_size):
                matches.append(
                    keep_top_k(
                        search(queries[start : start + chunk_size]), self.ids, self.k
                    )
                )
        query_idx, candidate_idx, scores = np.hstack(matches)
        return np.array([query_idx, self.longest_first[candidate_idx], scores])

    def _confine_coordinates(self, min_cosines: np.ndarray) -> None:
        """Compute feasible intervals for each query's largest-magnitude coordinates.

        For the largest one, also find the matching range in the list of candidates sorted by that coordinate.
        """
        unit_queries = directions(self.queries, self.query_lengths)
        self.focus = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(
            np.clip(np.take_along_axis(unit_queries, self.focus, axis=1), -1, 1)
        )
        max_deviation = np.arccos(min_cosines)[:, None]
        self.lows = np.cos(np.minimum(angles + max_deviation, np.pi)) - _TOLERANCE
        self.highs = np.cos(np.maximum(angles - max_deviation, 0)) + _TOLERANCE

        self.sorted_lists = np.zeros(self.directions.T.shape, np.int32)
        self.first_listed, self.n_listed = np.zeros((2, len(unit_queries)), np.int64)
        for coordinate in np.unique(self.focus[min_cosines > 0, 0]):
            self.sorted_lists[coordinate] = order = np.argsort(
                self.directions[:, coordinate]
            )
            values = self.directions[order, coordinate]
            mask = self.focus[:, 0] == coordinate
            self.first_listed[mask] = np.searchsorted(values, self.lows[mask, 0])
            self.n_listed[mask] = (
                np.searchsorted(values, self.highs[mask, 0], "right")
                - self.first_listed[mask]
            )

    def _by_length(self, queries: np.ndarray) -> np.ndarray:
        n_to_scan = self.n_long_enough[queries].max()
        score_bound = self.query_lengths[queries].max() * self.lengths[0]
        scores = compute_dot_products(
            self.queries[queries], self.vectors[:n_to_scan], score_bound
        )
        self.n_verified += scores.size
        is_eligible = (scores >= self.floors[queries, None]) & (
            self.rows[:n_to_scan] != self.own_rows[queries, None]
        )
        query_idx, candidate_idx = select_top_k_candidates(scores, is_eligible, self.k)
        return np.array(
            [queries[query_idx], candidate_idx, scores[query_idx, candidate_idx]]
        )

    def _by_coordinates(self, queries: np.ndarray) -> np.ndarray:
        segment_ids, positions = spread(self.n_listed[queries])
        query_idx = queries[segment_ids]
        candidate_idx = self.sorted_lists[
            self.focus[query_idx, 0], self.first_listed[query_idx] + positions
        ]
        for focus, low, high in zip(
            self.focus.T[1:], self.lows.T[1:], self.highs.T[1:]
        ):
            values = self.directions[candidate_idx, focus[query_idx]]
            in_range = (low[query_idx] <= values) & (values <= high[query_idx])
            query_idx = query_idx[in_range]
            candidate_idx = candidate_idx[in_range]
        scores = np.einsum(
            "pd,pd->p",
            self.queries[query_idx],
            self.vectors[candidate_idx],
            dtype=np.int64,
            casting="unsafe",
        )
        self.n_verified += len(scores)
        is_eligible = (scores >= self.floors[query_idx]) & (
            self.rows[candidate_idx] != self.own_rows[query_idx]
        )
        return np.array([query_idx, candidate_idx, scores])[:, is_eligible]
