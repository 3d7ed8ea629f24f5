"""Executor-side serialisation and traversal of fitted trees."""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of (row, tree) pairs traversed in one vectorised batch.
_TRAVERSALS_PER_BATCH = 65_536
# Dtypes of a packed tree's arrays: root, features, thresholds, delta-encoded child indices and fraud shares.
_PACKED_DTYPES = (np.int32, np.int32, np.float64, np.int32, np.float64)

# Scaler means, scaler scales and bundles of ``pack_tree`` output. A task unpacks one bundle at a time.
PackedForest = tuple[np.ndarray, np.ndarray, Sequence[Sequence[bytes]]]


def pack_tree(nodes: pa.Table) -> bytes:
    """Compress one tree losslessly. Leaves omit thresholds and children, and array indices replace node numbers."""
    nodes = nodes.sort_by("node_no")
    node_nos, left, right = (
        nodes[name].to_numpy() for name in ("node_no", "left_no", "right_no")
    )
    is_split = (left >= 0) & (nodes["feature_no"].to_numpy() > 0)
    children = np.searchsorted(
        node_nos[:-1], np.column_stack([left, right])[is_split].ravel()
    )
    arrays = (
        np.flatnonzero(node_nos == 0),
        np.where(is_split, nodes["feature_no"].to_numpy(), 0),
        nodes["threshold"].to_numpy()[is_split],
        np.diff(children, prepend=0),
        nodes["fraud_share"].to_numpy(),
    )
    buffers = [
        array.astype(dtype).tobytes() for array, dtype in zip(arrays, _PACKED_DTYPES)
    ]
    return np.cumsum(list(map(len, buffers))).tobytes() + pa.compress(
        b"".join(buffers), "zstd", asbytes=True
    )


def add_leaf_shares(
    vectors: pa.Array, sums: pa.Array, packed_forest: PackedForest
) -> pa.Array:
    """Scale each row and add its leaf value from every tree to its sum. Rows with a non-finite feature yield null.

    Values are added sequentially in tree order, so floating-point rounding does not depend on how trees are grouped.
    """
    means, scales, bundles = packed_forest
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
    sums = sums.to_numpy(zero_copy_only=False, writable=True)
    with np.errstate(over="ignore"):
        scaled = (values - means) / scales
    for forest in map(_unpack_trees, bundles):
        batch_size = max(_TRAVERSALS_PER_BATCH // max(len(forest["roots"]), 1), 1)
        for start in range(0, len(scaled), batch_size):
            batch = slice(start, start + batch_size)
            sums[batch] = np.column_stack(
                [sums[batch], _leaf_shares(scaled[batch], forest)]
            ).cumsum(axis=1)[:, -1]
    return pa.array(sums, mask=~np.isfinite(values).all(axis=1))


def add_contributions(
    vectors: pa.Array, sums: pa.Array, packed_forest: PackedForest
) -> pa.Array:
    """Add the change in fraud share at each split on a row's paths to that feature's sum. Features must be finite."""
    means, scales, bundles = packed_forest
    n_features = len(means)
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
    sums = sums.flatten().to_numpy(zero_copy_only=False, writable=True)
    with np.errstate(over="ignore"):
        scaled = (values - means) / scales
    for forest in map(_unpack_trees, bundles):
        batch_size = max(_TRAVERSALS_PER_BATCH // max(len(forest["roots"]), 1), 1)
        for start in range(0, len(scaled), batch_size):
            batch_sums = sums[start * n_features : (start + batch_size) * n_features]
            for _, flat_indices, parents, children in _traverse_trees(
                scaled[start : start + batch_size], forest
            ):
                np.add.at(
                    batch_sums,
                    flat_indices,
                    forest["shares"][children] - forest["shares"][parents],
                )
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * n_features, sums
    )


def _unpack_trees(bundle: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Unpack a bundle of trees into flat node arrays. The children of node i are at 2i and 2i + 1 in ``children``."""
    trees, node_offset = [], 0
    for packed in bundle:
        ends = np.frombuffer(packed, np.int64, len(_PACKED_DTYPES))
        payload = np.frombuffer(
            pa.decompress(packed[ends.nbytes :], int(ends[-1]), "zstd", asbytes=True),
            np.uint8,
        )
        root, feature_nos, split_thresholds, deltas, shares = map(
            np.ndarray.view, np.split(payload, ends[:-1]), _PACKED_DTYPES
        )
        splits = np.flatnonzero(feature_nos)
        thresholds = np.zeros(len(shares))
        children = np.zeros((len(shares), 2), np.int32)
        thresholds[splits], children[splits] = (
            split_thresholds,
            node_offset + deltas.cumsum().reshape(-1, 2),
        )
        trees.append(
            (node_offset + root, feature_nos - 1, thresholds, children.ravel(), shares)
        )
        node_offset += len(shares)
    return dict(
        zip(
            ("roots", "features", "thresholds", "children", "shares"),
            map(np.concatenate, zip(*trees)),
        )
    )


def _leaf_shares(scaled: np.ndarray, forest: Mapping[str, np.ndarray]) -> np.ndarray:
    leaves = np.tile(forest["roots"], len(scaled))
    for traversal_ids, _, _, children in _traverse_trees(scaled, forest):
        leaves[traversal_ids] = children
    return forest["shares"][leaves].reshape(len(scaled), -1)


def _traverse_trees(
    scaled: np.ndarray, forest: Mapping[str, np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per level: active traversal IDs, flat indices of the ``scaled`` values tested, nodes and next nodes."""
    roots, features, thresholds, children = (
        forest[name] for name in ("roots", "features", "thresholds", "children")
    )
    traversal_ids = np.arange(len(scaled) * len(roots))
    next_nodes = np.tile(roots, len(scaled))
    while len(active := np.flatnonzero(features[next_nodes] >= 0)):
        traversal_ids = traversal_ids[active]
        nodes = next_nodes[active]
        flat_indices = traversal_ids // len(roots) * scaled.shape[1] + features[nodes]
        next_nodes = children[
            2 * nodes + (scaled.take(flat_indices) > thresholds[nodes])
        ]
        yield traversal_ids, flat_indices, nodes, next_nodes
