"""Executor-side scans of large tree nodes: route each row to its node, then aggregate or emit it."""

import sys
from collections.abc import Collection, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from fraudsieve.schema import LABEL, VECTOR

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_SCHEMA = "tree_no int, n_rows bigint, weight bigint, fraud bigint"
BANDS = "bands"
SUBTREE_SCHEMA = f"tree_no int, node_no bigint, depth int, {VECTOR} array<double>, {LABEL} int, weights array<tinyint>"
RANGE_KEY = ["tree_no", "node_no", "position", "band", "part"]
RANGE_SCHEMA = (
    "tree_no int, node_no bigint, position bigint, band bigint, part double,"
    " low double, high double, n_rows bigint, weight bigint, fraud bigint"
)
# Aggregate functions that merge partial statistics for the same range.
RANGE_AGGREGATES = {
    "low": "min",
    "high": "max",
    "n_rows": "sum",
    "weight": "sum",
    "fraud": "sum",
}

# Bands (histogram bins) have equal width below 1. Above 1, they keep 6 of a double's 52 mantissa bits, which gives 64
# bands per power of two. The last band holds any overflow.
_EVEN_BANDS = 128
_BAND_SHIFT = 46
_LAST_BAND = 2**15 - 1
_BITS_OF_ONE = np.float64(1).view(np.int64)
_RANGE_STATS_PER_BATCH = 200_000
# Spark reads thousands of packed rows at a time, so the total size of each row must stay small.
_PACKED_ROW_BYTES = 8_192
_CELLS_PER_CHUNK = 2_500

Node = tuple[int, int]
# The feature position, threshold and two children of each node that has been split, parents first.
Splits = Mapping[Node, tuple[int, float, int, int]]
Batches = Iterable[pa.RecordBatch]


def packed_columns(positions: Iterable[int] = ()) -> list[str]:
    """Return the ``pack_rows`` column names for the labels, the weights and the features at ``positions``."""
    return [LABEL, "weights", *map(_feature_column, positions)]


def pack_rows(batches: Batches) -> Batches:
    """Pack several rows into each binary cell, which Spark reads and transfers to Python far faster than numbers.

    Each feature is stored in its own column to allow column pruning. A final column holds the band index of every
    value, at a quarter of the size.
    """
    for batch in filter(len, batches):
        values = np.asarray(batch[VECTOR].flatten(), float).reshape(len(batch), -1)
        labels = np.asarray(batch[LABEL], np.int8)
        weights = np.asarray(batch["weights"].flatten(), np.int8)
        columns = dict(
            zip(
                packed_columns(range(values.shape[1])),
                [labels, weights, *values.T.copy()],
            )
        )
        columns[BANDS] = _assign_bands(values)
        rows_per_cell = max(
            _PACKED_ROW_BYTES
            * len(batch)
            // sum(column.nbytes for column in columns.values()),
            1,
        )
        offsets = np.append(np.arange(0, len(batch), rows_per_cell), len(batch))
        yield pa.record_batch(
            {
                name: _pack_array(column, offsets * column.nbytes // len(batch))
                for name, column in columns.items()
            }
        )


def tally_roots(batches: Batches) -> Batches:
    """Yield each tree's sampled row count, total weight and fraud weight per batch of packed labels and weights."""
    for batch in _chunk_batches(batches):
        labels = _unpack_array(batch[LABEL], np.int8)
        weights = (
            _unpack_array(batch["weights"], np.int8)
            .reshape(len(labels), -1)
            .astype(np.int64)
        )
        stats = {
            "n_rows": (weights > 0).sum(axis=0),
            "weight": weights.sum(axis=0),
            "fraud": labels @ weights,
        }
        yield pa.record_batch(
            {"tree_no": np.arange(1, weights.shape[1] + 1, dtype=np.int32)} | stats
        )


def tally_bands(
    batches: Batches, splits: Splits, candidates: Mapping[Node, np.ndarray]
) -> Batches:
    """Build histograms of each node's candidate features. ``low`` and ``high`` are band edges, not observed values."""
    for node, batch, row_indices, labels, weights in _route_rows_to_nodes(
        batches, splits, candidates
    ):
        n_packed = len(_unpack_array(batch[LABEL], np.int8))
        bands = (
            _unpack_array(batch[BANDS], np.int16)
            .reshape(n_packed, -1)
            .take(row_indices, axis=0)
        )
        repeated_indices = np.flatnonzero(weights > 1)
        fraud_indices = np.flatnonzero(labels)
        histograms = []
        for position in candidates[node]:
            bins = bands[:, position].astype(np.int64)
            bins -= (min_band := bins.min())
            n_rows = np.bincount(bins)
            weight = n_rows + np.bincount(
                bins[repeated_indices], weights[repeated_indices] - 1, len(n_rows)
            ).astype(np.int64)
            fraud_weight = np.bincount(
                bins[fraud_indices], weights[fraud_indices], len(n_rows)
            ).astype(np.int64)
            nonempty = np.flatnonzero(n_rows)
            histograms.append(
                (
                    np.full(len(nonempty), position),
                    nonempty + min_band,
                    n_rows[nonempty],
                    weight[nonempty],
                    fraud_weight[nonempty],
                )
            )
        positions, nonempty, *stats = map(np.concatenate, zip(*histograms))
        yield _make_range_batch(
            node,
            positions,
            nonempty,
            np.zeros(len(nonempty)),
            *_band_bounds(nonempty),
            *stats,
        )


def tally_parts(
    batches: Batches,
    splits: Splits,
    cut: Mapping[Node, dict[int, np.ndarray]],
    n_parts: int,
) -> Batches:
    """Yield finer-grained statistics for the ranges in ``cut``, given as bounds and row counts per node and feature.

    A range of up to ``n_parts`` rows is split by distinct value, and a larger one into ``n_parts`` equal-width parts.
    """
    for node, batch, row_indices, labels, weights in _route_rows_to_nodes(
        batches, splits, cut
    ):
        range_stats = []
        for position, (lows, highs, row_counts) in cut[node].items():
            column = _read_feature(batch, row_indices, position)
            band = np.searchsorted(lows, column, "right") - 1
            in_range = np.flatnonzero((band >= 0) & (column <= highs[band]))
            value = column[in_range]
            band = band[in_range]
            weight = weights[in_range].astype(np.int64)
            part_index = np.floor(
                (value - lows[band]) / (highs[band] - lows[band]) * n_parts
            )
            key = (
                np.full(len(in_range), position),
                band,
                np.where(row_counts[band] <= n_parts, value, part_index),
            )
            range_stats.append(
                (
                    *key,
                    value,
                    value,
                    np.ones_like(weight),
                    weight,
                    weight * labels[in_range],
                )
            )
        yield _make_range_batch(node, *map(np.concatenate, zip(*range_stats)))


def merge_range_stats(partial_stats: Batches) -> Batches:
    """Pre-aggregate a task's statistics by range, using a bounded buffer, to reduce the data sent to the JVM."""

    def merge_buffer(buffer: list[pa.RecordBatch]) -> Batches:
        table = (
            pa.Table.from_batches(buffer)
            .group_by(RANGE_KEY, use_threads=False)
            .aggregate(list(RANGE_AGGREGATES.items()))
        )
        renamed = table.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in RANGE_AGGREGATES.items()}
        )
        return renamed.select([*RANGE_KEY, *RANGE_AGGREGATES]).to_batches()

    buffer, n_buffered = [], 0
    for batch in filter(len, partial_stats):
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= _RANGE_STATS_PER_BATCH:
            yield from merge_buffer(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield from merge_buffer(buffer)


def hand_over(
    batches: Batches, splits: Splits, depths: Mapping[Node, int], n_features: int
) -> Batches:
    """Yield the rows of the nodes in ``depths``, in the input schema of ``growth_tasks.grow_subtrees``."""
    for node, batch, row_indices, labels, weights in _route_rows_to_nodes(
        batches, splits, depths
    ):
        values = np.array(
            [
                _read_feature(batch, row_indices, position)
                for position in range(n_features)
            ]
        ).T
        offsets = np.arange(len(values) + 1, dtype=np.int32)
        columns = {
            "depth": np.full(len(values), depths[node], np.int32),
            VECTOR: pa.ListArray.from_arrays(offsets * values.shape[1], values.ravel()),
            LABEL: labels.astype(np.int32),
            "weights": pa.ListArray.from_arrays(offsets, weights),
        }
        yield pa.record_batch(_node_key_columns(node, len(values)) | columns)


def _route_rows_to_nodes(
    batches: Batches, splits: Splits, nodes: Collection[Node]
) -> Iterator[tuple[Node, pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each packed batch, yield the indices, labels and weights of the rows routed to each non-empty node."""
    tree_nos = {tree_no for tree_no, _ in nodes}
    for batch in _chunk_batches(batches):
        labels = _unpack_array(batch[LABEL], np.int8)
        weights = _unpack_array(batch["weights"], np.int8).reshape(len(labels), -1)
        indices_by_node = {
            (tree_no, 0): np.flatnonzero(weights[:, tree_no - 1])
            for tree_no in tree_nos
        }
        for (tree_no, node_no), (
            position,
            threshold,
            left_no,
            right_no,
        ) in splits.items():
            if len(row_indices := indices_by_node.pop((tree_no, node_no), ())):
                left_mask = _read_feature(batch, row_indices, position) <= threshold
                (
                    indices_by_node[tree_no, left_no],
                    indices_by_node[tree_no, right_no],
                ) = (row_indices[left_mask], row_indices[~left_mask])
        for node, row_indices in indices_by_node.items():
            if len(row_indices) and node in nodes:
                yield node, batch, row_indices, labels[row_indices], weights[
                    :, node[0] - 1
                ][row_indices]


def _read_feature(
    batch: pa.RecordBatch, row_indices: np.ndarray, position: int
) -> np.ndarray:
    return _unpack_array(batch[_feature_column(position)], float).take(row_indices)


def _feature_column(position: int) -> str:
    return f"feature_{position}"


def _assign_bands(values: np.ndarray) -> np.ndarray:
    """Map values of any scale to order-preserving band indices. Negative bands mirror the positive ones."""
    magnitudes = np.abs(values)
    unsigned_bands = (np.minimum(magnitudes, 1) * _EVEN_BANDS).astype(np.int16)
    unsigned_bands += (
        ((magnitudes.view(np.int64) - _BITS_OF_ONE) >> _BAND_SHIFT)
        .clip(0, _LAST_BAND - _EVEN_BANDS)
        .astype(np.int16)
    )
    return unsigned_bands ^ -(values < 0).view(np.int8)


def _band_bounds(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive lower and upper bounds of each band."""

    def lower_bound(unsigned_bands: np.ndarray) -> np.ndarray:
        log_scale_bounds = (
            _BITS_OF_ONE + ((unsigned_bands - _EVEN_BANDS) << _BAND_SHIFT)
        ).view(float)
        return np.where(
            unsigned_bands < _EVEN_BANDS, unsigned_bands / _EVEN_BANDS, log_scale_bounds
        )

    unsigned_bands = np.maximum(bands, ~bands)
    min_abs = lower_bound(unsigned_bands)
    max_abs = np.nextafter(
        np.where(unsigned_bands < _LAST_BAND, lower_bound(unsigned_bands + 1), np.inf),
        0,
    )
    return np.where(bands < 0, -max_abs, min_abs), np.where(
        bands < 0, -np.maximum(min_abs, np.nextafter(0, 1)), max_abs
    )


def _chunk_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _CELLS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), _CELLS_PER_CHUNK)
    )


def _pack_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_array(packed: pa.Array, dtype: type) -> np.ndarray:
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)


def _make_range_batch(node: Node, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        _node_key_columns(node, len(columns[0]))
        | dict(zip([*RANGE_KEY[2:], *RANGE_AGGREGATES], columns, strict=True))
    )


def _node_key_columns(node: Node, n_rows: int) -> dict[str, np.ndarray]:
    return {
        "tree_no": np.full(n_rows, node[0], np.int32),
        "node_no": np.full(n_rows, node[1], np.int64),
    }
