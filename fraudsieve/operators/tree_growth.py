"""Distributed training of decision trees and random forests, using Gini impurity and exact splits.

Each node splits between the two consecutive values of a candidate feature that minimise impurity, compared as exact
fractions. Ties are broken by feature order, then by the lower threshold. Features are not binned.

Nodes with more than ``task_rows`` rows are split by distributed scans, one level of all trees at a time. The rows of a
smaller node are shuffled to a single task, which builds its subtree (Panda et al., VLDB 2009). The result does not
depend on ``task_rows``, row order or partitioning. Only large nodes and their children are collected to the driver.
Their splits are shipped with each scan, so the rows are staged once and are not shuffled until the subtrees are built.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from math import ceil, exp, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.functions.draws import uniform
from fraudsieve.functions.values import double
from fraudsieve.operators import growth_tasks, scan_tasks
from fraudsieve.operators.exact_splits import NODE_KEY, split_nodes
from fraudsieve.operators.gini import SplitParams
from fraudsieve.schema import LABEL, VECTOR
from fraudsieve.storage.scratch import stage, staged_result

# Default cap on the feature values of a node handled by a single task: 128 MB, or 578,524 rows of 29 features.
TASK_VALUES = 2**24

_POISSON_CDF = tuple(accumulate(exp(-1) / factorial(k) for k in range(16)))
_LEAF_SPLIT_EXPRS = (
    "-1 AS feature_no",
    "0D AS threshold",
    "-1L AS left_no",
    "-1L AS right_no",
    "0D AS impurity_decrease",
)


@dataclass(frozen=True)
class BaggingConfig:
    """The number of trees and the ``key`` columns for per-tree bootstrap sampling. An empty key disables sampling."""

    n_trees: int = 1
    key: tuple[str, ...] = ()

    def weight(self, tree_no: str, seed: int) -> str:
        """Return SQL for a row's bootstrap weight in a tree. Weights are Poisson(1), so rows are independent."""
        if not self.key:
            return "1Y"
        uniform_expr = uniform(", ".join([*self.key, tree_no]), seed, "bootstrap")
        when_clauses = " ".join(
            f"WHEN {uniform_expr} < {double(cdf)} THEN {k}Y"
            for k, cdf in enumerate(_POISSON_CDF)
        )
        return f"CASE {when_clauses} ELSE {len(_POISSON_CDF)}Y END"


@staged_result
def grow_trees(
    rows: DataFrame,
    n_rows: int,
    n_features: int,
    rule: SplitParams,
    sampling: BaggingConfig = BaggingConfig(),
    task_rows: int | None = None,
) -> DataFrame:
    """Fit trees on ``n_rows`` labelled rows with finite ``features`` and return the node table (see ``TreeModel``)."""
    task_rows = TASK_VALUES // n_features if task_rows is None else task_rows
    if not 1 <= task_rows <= growth_tasks.MAX_TASK_ROWS:
        raise InputError(
            f"A task can take 1 to {growth_tasks.MAX_TASK_ROWS:,} rows, not {task_rows:,}."
        )
    if (rule.max_depth or 0) < 0 or sampling.n_trees < 1:
        raise InputError(
            "A fit needs at least one tree and a depth limit of at least 0."
        )
    if n_rows == 0:
        raise InputError(
            "No row is usable; a tree needs one with class 0 or 1 and finite features."
        )
    rows = rows.select(*sampling.key, VECTOR, LABEL)
    if n_rows <= task_rows:
        nodes = _grow_in_tree_batches(rows, rule, sampling)
    else:
        nodes = _grow_by_level(rows, n_features, rule, sampling, task_rows)
    return nodes.withColumn(
        "fraud_share", expr("coalesce(try_divide(fraud, weight), 0)")
    )


def _grow_in_tree_batches(
    rows: DataFrame, rule: SplitParams, sampling: BaggingConfig
) -> DataFrame:
    """Grow a batch of trees per task from one shared copy of the rows. Used when all rows fit in a single task."""
    # These tasks are long-running, so leave a quarter of the cores free for the many short jobs of concurrent fits.
    batch_size = ceil(
        sampling.n_trees
        / ceil(0.75 * rows.sparkSession.sparkContext.defaultParallelism)
    )
    n_batches = ceil(sampling.n_trees / batch_size)
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence(0, {n_batches - 1})) AS grove"
    ).repartitionById(n_batches, "grove")
    tree_nos_expr = f"sequence(grove * {batch_size} + 1, least((grove + 1) * {batch_size}, {sampling.n_trees}))"
    weighted_df = replicated_df.selectExpr(
        "grove",
        f"grove * {batch_size} + 1 AS tree_no",
        "0L AS node_no",
        "0 AS depth",
        VECTOR,
        LABEL,
        f"transform({tree_nos_expr}, tree -> {sampling.weight('tree', rule.seed)}) AS weights",
    )
    return _finish(weighted_df, ["grove"], rule)


def _grow_by_level(
    rows: DataFrame,
    n_features: int,
    rule: SplitParams,
    sampling: BaggingConfig,
    task_rows: int,
) -> DataFrame:
    weights_expr = f"transform(sequence(1, {sampling.n_trees}), tree -> {sampling.weight('tree', rule.seed)}) AS weights"
    schema = ", ".join(
        f"{name} binary"
        for name in (*scan_tasks.packed_columns(range(n_features)), scan_tasks.BANDS)
    )
    packed = stage(
        rows.selectExpr(VECTOR, LABEL, weights_expr).mapInArrow(
            scan_tasks.pack_rows, schema
        )
    )
    frontier = _compute_root_nodes(packed)
    top_nodes = {}
    splits = {}
    subtree_root_depths = {}
    for depth in count():
        large_node_keys = []
        for node in frontier:
            key = (node.tree_no, node.node_no)
            may_split = rule.may_split(depth, node.n_rows, node.weight, node.fraud)
            if may_split and node.n_rows <= task_rows:
                subtree_root_depths[key] = depth
                continue
            top_nodes[key] = node
            if may_split:
                large_node_keys.append(key)
        if not large_node_keys:
            break
        split_results = split_nodes(
            packed, splits, large_node_keys, depth, rule, n_features
        )
        frontier = [node for node in split_results if node.depth > depth]
        for node in (node for node in split_results if node.depth == depth):
            top_nodes[node.tree_no, node.node_no] = node
            splits[node.tree_no, node.node_no] = (
                node.feature_no - 1,
                node.threshold,
                node.left_no,
                node.right_no,
            )
    top_nodes_df = create_small_dataframe(
        rows.sparkSession, top_nodes.values(), growth_tasks.NODE_SCHEMA
    )
    if not subtree_root_depths:
        return top_nodes_df
    route_to_subtrees = partial(
        scan_tasks.hand_over,
        splits=splits,
        depths=subtree_root_depths,
        n_features=n_features,
    )
    return top_nodes_df.union(
        _finish(
            packed.mapInArrow(route_to_subtrees, scan_tasks.SUBTREE_SCHEMA),
            NODE_KEY,
            rule,
        )
    )


def _compute_root_nodes(packed: DataFrame) -> list[Row]:
    """Return the root node of each tree, initialised as a leaf."""
    partials_df = packed.select(scan_tasks.packed_columns()).mapInArrow(
        scan_tasks.tally_roots, scan_tasks.ROOT_SCHEMA
    )
    count_columns = partials_df.columns[1:]
    totals_df = partials_df.groupBy("tree_no").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals_df.selectExpr(
        "tree_no", "0L AS node_no", "0 AS depth", *count_columns, *_LEAF_SPLIT_EXPRS
    ).collect()


def _finish(rows: DataFrame, groups: list[str], rule: SplitParams) -> DataFrame:
    # These type hints make Spark pass each group as an iterator of record batches instead of a single table.
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from growth_tasks.grow_subtrees(batches, rule).to_batches()

    return rows.groupBy(groups).applyInArrow(grow, growth_tasks.NODE_SCHEMA)
