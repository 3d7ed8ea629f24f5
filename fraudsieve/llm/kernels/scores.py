"""Exact dot products of integer vectors and top-k selection."""

import numpy as np
import pyarrow as pa

from fraudsieve.llm.kernels.arrays import flatten_lists

MIN_SCORE = np.iinfo(np.int64).min


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector. Components are below 2**32, so float64 is exact."""
    values, bounds = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrix


def directions(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(norms, 1)[:, None]


def compute_dot_products(
    queries: np.ndarray, candidates: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute the exact dot product of every query-candidate pair.

    ``score_bound`` is an upper bound on the product of two norms. Below 2**52, float64 accumulation is exact.
    """
    if score_bound >= 2**52:
        return queries.astype(np.int64) @ candidates.astype(np.int64).T
    return (queries @ candidates.T).astype(np.int64)


def select_top_k_candidates(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of scores allowed by ``mask``, covering at least each row's top k and any ties."""
    if np.count_nonzero(mask) > 8 * k * len(scores):
        mask = mask & (
            scores
            >= np.partition(np.where(mask, scores, MIN_SCORE), -k, axis=1)[:, [-k]]
        )
    return np.divmod(np.flatnonzero(mask), max(scores.shape[1], 1))


def keep_top_k(matches: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top k (query, candidate, score) columns by descending score, breaking ties by smaller id."""
    matches = matches[:, np.lexsort((ids[matches[1]], -matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) < k
    ]
