"""Vectorised Gini split calculations for tree training tasks.

A candidate split lies between two adjacent values of a feature. ``left_weight`` and ``left_fraud`` are the total and
fraud weights of the rows below it; ``total`` and ``total_fraud`` are those of its whole node. All are integers.
"""

import sys
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance, well above a gain's rounding error. Gains within it are compared as exact fractions.
GAIN_TOLERANCE = 1e-12
# Up to this node weight, gains are equal as doubles only if they are equal as fractions.
_MAX_EXACT_WEIGHT = 512
MAX_HEAP_DEPTH = 30


@dataclass(frozen=True)
class SplitParams:
    """Stopping criteria and feature sampling settings. ``None`` means unlimited depth or all features."""

    max_depth: int | None = None
    min_split_rows: int = 2
    features_per_split: int | None = None
    seed: int = 0

    def may_split(
        self, depth: int, n_rows: np.ndarray, total: np.ndarray, total_fraud: np.ndarray
    ) -> np.ndarray:
        below_max_depth = self.max_depth is None or depth < self.max_depth
        return (
            below_max_depth
            & (n_rows >= self.min_split_rows)
            & (total_fraud > 0)
            & (total_fraud < total)
        )

    def candidates(
        self, tree_no: int, node_nos: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Sample sorted, zero-based feature indices for each node. Deterministic given the seed, tree and node."""
        if (self.features_per_split or n_features) >= n_features:
            return np.tile(np.arange(n_features), (len(node_nos), 1))
        salts = np.random.SeedSequence([self.seed % 2**64, tree_no]).generate_state(
            n_features, np.uint64
        )
        hashes = _splitmix64(_splitmix64(node_nos.astype(np.uint64))[:, None] ^ salts)
        return np.sort(
            np.argpartition(hashes, self.features_per_split, axis=1)[
                :, : self.features_per_split
            ],
            axis=1,
        )

    def children(
        self, node_nos: np.ndarray, n_left_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node numbers, using heap indexing (2k + 1, 2k + 2) if the depth limit keeps them small.

        Deeper trees reserve the next 2n - 1 numbers for a left subtree of n rows. Neither scheme requires
        coordination between tasks.
        """
        if self.max_depth is not None and self.max_depth <= MAX_HEAP_DEPTH:
            return 2 * node_nos + 1, 2 * node_nos + 2
        return node_nos + 1, node_nos + 2 * n_left_rows


def gini_gains(
    left_weight: np.ndarray,
    left_fraud: np.ndarray,
    total: np.ndarray,
    total_fraud: np.ndarray,
) -> np.ndarray:
    """Return the decrease in weighted Gini impurity for each split, or 0 if either side is empty."""
    if np.max(total, initial=0) >= 2**31:
        left_weight, left_fraud, total, total_fraud = (
            np.asarray(x).astype(object)
            for x in (left_weight, left_fraud, total, total_fraud)
        )
    excess_fraud = left_fraud * total - left_weight * total_fraud
    weight_product = np.maximum(left_weight * (total - left_weight), 1)
    return (
        np.square(excess_fraud.astype(float))
        / weight_product.astype(float)
        * (2 / np.asarray(total, float))
    )


def find_best_splits(
    nodes: np.ndarray,
    left_weight: np.ndarray,
    left_fraud: np.ndarray,
    totals: np.ndarray,
    total_frauds: np.ndarray,
) -> np.ndarray:
    """Return the index of the highest-gain split for each node that has candidates, in node order.

    Gains are compared exactly, and ties go to the first split. ``nodes`` maps each split to its node's index in
    ``totals`` and ``total_frauds``.
    """
    gains = gini_gains(left_weight, left_fraud, totals[nodes], total_frauds[nodes])
    max_gains = np.zeros(len(totals))
    np.maximum.at(max_gains, nodes, gains)
    needs_exact_check = totals > _MAX_EXACT_WEIGHT
    top_splits = np.flatnonzero(
        gains >= (max_gains * (1 - GAIN_TOLERANCE * needs_exact_check))[nodes]
    )
    top_splits = top_splits[np.argsort(nodes[top_splits], kind="stable")]
    unique_nodes, offsets, counts = np.unique(
        nodes[top_splits], return_index=True, return_counts=True
    )

    def exact_gain(split: int) -> Fraction:
        left = int(left_weight[split])
        total = int(totals[nodes[split]])
        return Fraction(
            (int(left_fraud[split]) * total - left * int(total_frauds[nodes[split]]))
            ** 2,
            left * (total - left),
        )

    best = top_splits[offsets]
    for i in np.flatnonzero((counts > 1) & needs_exact_check[unique_nodes]):
        best[i] = max(top_splits[offsets[i] : offsets[i] + counts[i]], key=exact_gain)
    return best


def midpoints(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoints of ``low`` and ``high``, or ``low`` where no double lies between the two."""
    middle = low / 2 + high / 2
    return np.where((low <= middle) & (middle < high), middle, low)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash ``values`` with the SplitMix64 mixing function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
