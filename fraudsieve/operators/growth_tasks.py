"""Executor-side tree training: evaluate the value ranges of a large node, or grow the full subtree of a small one."""

import sys
from collections.abc import Iterable, Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from fraudsieve.operators.gini import (
    GAIN_TOLERANCE,
    SplitParams,
    find_best_splits,
    gini_gains,
    midpoints,
)
from fraudsieve.schema import LABEL, VECTOR

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = (
    "tree_no int, node_no bigint, depth int, n_rows bigint, weight bigint, fraud bigint,"
    " feature_no int, threshold double, left_no bigint, right_no bigint, impurity_decrease double"
)
# Each sort key bit-packs a row's node, value rank, weight and label.
_RANK_BITS, _WEIGHT_BITS = 28, 6
MAX_TASK_ROWS = 2**_RANK_BITS

Nodes = dict[str, np.ndarray]


def review_ranges(ranges: pa.Table) -> pa.Table:
    """Find the best split between one node's value ranges, and flag ranges that may contain one at least as good.

    Those ranges are marked ``is_open``, and ranges below the split ``goes_left``. The gain is convex in the left-side
    class weights, so within a range it is bounded by ordering all fraud first or last (Alsabti et al., KDD 1998).
    An unrefined band adjacent to the split is also open, since the threshold needs its actual values. Features that
    can no longer provide the best split are pruned.
    """
    ranges = ranges.sort_by([("position", "ascending"), ("low", "ascending")])
    position, low, high, weight, fraud = (
        ranges[x].to_numpy() for x in ("position", "low", "high", "weight", "fraud")
    )
    feature_rank = np.searchsorted(np.unique(position), position)
    totals = weight[feature_rank == 0].sum(keepdims=True), fraud[feature_rank == 0].sum(
        keepdims=True
    )
    left_weight = weight.cumsum() - feature_rank * totals[0]
    left_fraud = fraud.cumsum() - feature_rank * totals[1]

    goes_left = np.zeros(len(ranges), bool)
    is_adjacent = np.zeros(len(ranges), bool)
    best_gain = 0.0
    if len(splits := np.flatnonzero(left_weight < totals[0])):
        best = splits[
            find_best_splits(
                np.zeros_like(splits), left_weight[splits], left_fraud[splits], *totals
            )
        ]
        goes_left = (position == position[best]) & (low <= low[best])
        is_adjacent[best] = is_adjacent[best + 1] = True
        best_gain = gini_gains(left_weight[best], left_fraud[best], *totals)
    fraud_first_gain = gini_gains(left_weight - weight + fraud, left_fraud, *totals)
    fraud_last_gain = gini_gains(left_weight - fraud, left_fraud - fraud, *totals)
    is_mixed = (low < high) & (fraud > 0) & (fraud < weight)
    is_open = is_mixed & (
        np.maximum(fraud_first_gain, fraud_last_gain)
        >= best_gain * (1 - GAIN_TOLERANCE)
    )
    is_open |= is_adjacent & ranges["is_band"].to_numpy()
    flagged = ranges.append_column("is_open", pa.array(is_open)).append_column(
        "goes_left", pa.array(goes_left)
    )
    return flagged.filter(np.isin(position, position[is_open | goes_left]))


def split_between_ranges(ranges: pa.Table, rule: SplitParams, depth: int) -> pa.Table:
    """Return the split node and its two children as leaves, given ``review_ranges`` output with no open ranges."""
    goes_left, (tree_no, node_no, position) = ranges[
        "goes_left"
    ].to_numpy(), _read_group_key(ranges, "position")
    range_stats = np.array([ranges[name] for name in ("n_rows", "weight", "fraud")])
    child_stats = np.column_stack(
        [range_stats[:, goes_left].sum(axis=1), range_stats[:, ~goes_left].sum(axis=1)]
    )
    node = _make_leaves(
        tree_no, np.array([node_no]), depth, *child_stats.sum(axis=1, keepdims=True)
    )
    threshold = midpoints(
        ranges["high"].to_numpy()[goes_left].max(),
        ranges["low"].to_numpy()[~goes_left].min(),
    )
    return _levels_to_table(
        [
            node,
            _apply_splits(
                node, np.array([0]), position, threshold, child_stats[:, :1], rule
            ),
        ]
    )


def grow_subtrees(
    rows: pa.Table | Iterable[pa.RecordBatch], rule: SplitParams
) -> pa.Table:
    """Grow the subtree rooted at ``node_no`` from its rows, for one tree per weight, numbered from ``tree_no``.

    The split search needs only value ranks, and each threshold only two values. Values are therefore spilled to a
    temporary file batch by batch, so the task never holds them all in memory.
    """
    labels, weights = [], []
    with TemporaryFile() as spill_file:
        for batch in rows.to_batches() if isinstance(rows, pa.Table) else rows:
            first_tree, node_no, depth = _read_group_key(batch, "depth")
            spill_file.write(np.asarray(pc.list_flatten(batch[VECTOR]), float))
            labels.append(batch[LABEL].to_numpy().astype(np.int8))
            weights.append(
                pc.list_flatten(batch["weights"])
                .to_numpy()
                .astype(np.int8)
                .reshape(len(batch), -1)
            )
        spill_file.flush()
        labels, weights = np.concatenate(labels), np.concatenate(weights)
        columns = _RankedColumns(
            np.asarray(np.memmap(spill_file, float, "r+")).reshape(len(labels), -1)
        )
        return pa.concat_tables(
            _levels_to_table(
                list(
                    _grow_subtree(
                        columns,
                        labels,
                        tree_weights.astype(np.int64),
                        tree_no,
                        node_no,
                        depth,
                        rule,
                    )
                )
            )
            for tree_no, tree_weights in enumerate(weights.T, first_tree)
        )


class _RankedColumns:
    """Each feature's sorted distinct values and each row's dense rank among them. Overwrites ``values`` in place."""

    def __init__(self, values: np.ndarray) -> None:
        self.n_rows, self.n_features = values.shape
        self.ranks = np.empty(values.T.shape, np.int32)
        self.distinct = values.T
        for position, column in enumerate(self.distinct):
            distinct, self.ranks[position] = np.unique(column, return_inverse=True)
            column[: len(distinct)] = distinct


def _grow_subtree(
    columns: _RankedColumns,
    labels: np.ndarray,
    weights: np.ndarray,
    tree_no: int,
    node_no: int,
    depth: int,
    rule: SplitParams,
) -> Iterator[Nodes]:
    """Grow one subtree breadth-first, yielding each level.

    ``rows`` holds the active row indices, and ``row_nodes`` each row's node index within the current level.
    """
    rows = np.flatnonzero(weights)
    packed_weight_labels = weights << 1 | labels
    level = _make_leaves(
        tree_no,
        np.array([node_no]),
        depth,
        *np.array([[len(rows)], [weights.sum()], [weights @ labels]]),
    )
    row_nodes = np.zeros_like(rows)
    while n_nodes := len(level["node_no"]):
        needs_split = rule.may_split(
            depth, level["n_rows"], level["weight"], level["fraud"]
        )
        best_splits = np.full((6, n_nodes), -1)
        # Fall back to all features if a node's sampled features are all constant.
        for sampling_rule in (rule, SplitParams()):
            if needs_split.any():
                candidates = sampling_rule.candidates(
                    tree_no, level["node_no"], columns.n_features
                )
                pending = np.flatnonzero(needs_split[row_nodes])
                nodes, *splits = _find_level_splits(
                    columns,
                    rows[pending],
                    row_nodes[pending],
                    packed_weight_labels,
                    level,
                    needs_split,
                    candidates,
                )
                best_splits[:, nodes], needs_split[nodes] = splits, False
        nodes = np.flatnonzero(is_split := best_splits[0] >= 0)
        position, left_rank, right_rank = best_splits[:3, nodes]
        thresholds = midpoints(
            columns.distinct[position, left_rank],
            columns.distinct[position, right_rank],
        )
        children = _apply_splits(
            level, nodes, position, thresholds, best_splits[3:, nodes], rule
        )
        yield level

        active = np.flatnonzero(is_split[row_nodes])
        rows, row_nodes = rows[active], row_nodes[active]
        goes_right = (
            columns.ranks.take((best_splits[0] * columns.n_rows)[row_nodes] + rows)
            > best_splits[1][row_nodes]
        )
        level = children
        depth = depth + 1
        row_nodes = (is_split.cumsum() - 1)[row_nodes] + len(nodes) * goes_right


def _find_level_splits(
    columns: _RankedColumns,
    rows: np.ndarray,
    row_nodes: np.ndarray,
    packed_weight_labels: np.ndarray,
    level: Nodes,
    needs_split: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Find the best split for each node flagged in ``needs_split``.

    Returns the node, the feature, the ranks on either side, and the left side's row count, weight and fraud weight.

    One sort per candidate feature covers all nodes. A split between two values of the same single class is never
    optimal, so it is skipped where the adjacent rows show this. Only each candidate's best splits are kept, so
    memory doesn't grow with the number of candidates.
    """
    node_offsets = [
        np.cumsum(level[name] * needs_split) - level[name] * needs_split
        for name in ("n_rows", "weight", "fraud")
    ]
    shift = _WEIGHT_BITS + 1
    rank_mask = MAX_TASK_ROWS - 1
    base_keys = row_nodes << (_RANK_BITS + shift) | packed_weight_labels[rows]
    splits = []
    for positions in candidates.T:
        keys = (
            columns.ranks.take((positions * columns.n_rows)[row_nodes] + rows).astype(
                np.int64
            )
            << shift
            | base_keys
        )
        keys.sort()
        values = keys >> shift
        weights = (keys >> 1) & (2**_WEIGHT_BITS - 1)
        is_fraud = (keys & 1).astype(bool)
        is_tied = np.concatenate([[False], values[1:] == values[:-1], [False]])
        boundaries = np.flatnonzero(
            ~is_tied[1:-1]
            & ((is_fraud[1:] != is_fraud[:-1]) | is_tied[:-2] | is_tied[2:])
        )
        boundaries = boundaries[
            (values[boundaries] ^ values[boundaries + 1]) <= rank_mask
        ]
        nodes = values[boundaries] >> _RANK_BITS
        prefix_sums = (
            boundaries + 1,
            weights.cumsum()[boundaries],
            (weights * is_fraud).cumsum()[boundaries],
        )
        left_stats = [
            sums - offsets[nodes] for sums, offsets in zip(prefix_sums, node_offsets)
        ]
        best = find_best_splits(nodes, *left_stats[1:], level["weight"], level["fraud"])
        nodes, boundaries = nodes[best], boundaries[best]
        ranks = values[boundaries] & rank_mask, values[boundaries + 1] & rank_mask
        splits.append(
            [nodes, positions[nodes], *ranks, *(sums[best] for sums in left_stats)]
        )
    splits = np.concatenate(splits, axis=1)
    return splits[
        :,
        find_best_splits(
            splits[0], splits[-2], splits[-1], level["weight"], level["fraud"]
        ),
    ]


def _make_leaves(
    tree_no: int,
    node_nos: np.ndarray,
    depth: int,
    n_rows: np.ndarray,
    weight: np.ndarray,
    fraud: np.ndarray,
) -> Nodes:
    def fill_column(value: float, dtype: type) -> np.ndarray:
        return np.full(len(node_nos), value, dtype)

    return {
        "tree_no": fill_column(tree_no, np.int32),
        "node_no": node_nos,
        "depth": fill_column(depth, np.int32),
        "n_rows": n_rows,
        "weight": weight,
        "fraud": fraud,
        "feature_no": fill_column(-1, np.int32),
        "threshold": fill_column(0, float),
        "left_no": fill_column(-1, np.int64),
        "right_no": fill_column(-1, np.int64),
        "impurity_decrease": fill_column(0, float),
    }


def _apply_splits(
    level: Nodes,
    nodes: np.ndarray,
    positions: np.ndarray,
    thresholds: np.ndarray,
    left_stats: np.ndarray,
    rule: SplitParams,
) -> Nodes:
    """Record the splits of ``nodes`` in ``level`` in place, and return all left children followed by all right ones.

    ``left_stats`` holds the row count, weight and fraud weight of each left child.
    """
    parent_stats = np.array(
        [level[name][nodes] for name in ("n_rows", "weight", "fraud")]
    )
    level["feature_no"][nodes], level["threshold"][nodes] = positions + 1, thresholds
    level["left_no"][nodes], level["right_no"][nodes] = child_nos = rule.children(
        level["node_no"][nodes], left_stats[0]
    )
    level["impurity_decrease"][nodes] = gini_gains(*left_stats[1:], *parent_stats[1:])
    child_stats = np.hstack([left_stats, parent_stats - left_stats])
    return _make_leaves(
        level["tree_no"][0],
        np.concatenate(child_nos),
        level["depth"][0] + 1,
        *child_stats,
    )


def _read_group_key(
    table: pa.Table | pa.RecordBatch, extra_col: str
) -> tuple[int, int, int]:
    return tuple(
        table[column][0].as_py() for column in ("tree_no", "node_no", extra_col)
    )


def _levels_to_table(levels: list[Nodes]) -> pa.Table:
    return pa.table(
        {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    )
