"""A fitted tree or forest, stored as a node table together with the scaler it was trained with."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, col, expr, lit, transform

from fraudsieve.errors import InputError
from fraudsieve.frames import BROADCAST_BYTES, create_small_dataframe
from fraudsieve.functions.metrics import prediction
from fraudsieve.operators import tree_tasks
from fraudsieve.operators.scaling import Scaler
from fraudsieve.schema import VECTOR
from fraudsieve.storage.scratch import stage

TOP_FEATURES = 10

# Size of a node before packing, used to size the groups of trees that are broadcast to scoring tasks.
_NODE_BYTES = 28
MAX_NODES = BROADCAST_BYTES // _NODE_BYTES
# Maximum nodes that a task unpacks at a time. Trees are unpacked whole, so a larger tree gets its own bundle.
_BUNDLE_NODES = 2**17

SCORING_COLUMNS = (
    "tree_no",
    "node_no",
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "fraud_share",
)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that scores a row by averaging the ``fraud_share`` of the leaves it reaches.

    ``nodes`` is keyed by ``tree_no`` and ``node_no``; node 0 is a tree's root. A row goes to ``left_no`` if its scaled
    feature ``feature_no`` (1-based) is at most ``threshold``, otherwise to ``right_no``. On a leaf, ``feature_no``,
    ``left_no`` and ``right_no`` are -1. Models fitted by this package also record each node's ``depth``, training row
    count ``n_rows``, total bootstrap ``weight``, weighted ``fraud`` count, and the ``impurity_decrease`` of its split.

    Forest size is not limited. Trees are read and broadcast whole, in groups of at most ``group_nodes`` nodes
    (default ``MAX_NODES``); a larger tree gets its own group. Grouping does not affect scores.
    """

    name: str
    scaler: Scaler
    nodes: DataFrame
    group_nodes: int | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a batch or streaming DataFrame with unscaled ``features``.

        Both are null for rows with a non-finite feature, so those rows neither fail a stream nor need a second scan.
        Batch input is staged between tree groups, so each task holds one group at a time. Streaming tasks hold all
        groups, in packed form.
        """
        df = df.withColumn("probability", lit(0.0))
        for group_index, group in enumerate(self._groups):
            if group_index and not df.isStreaming:
                df = stage(df)
            df = df.withColumn(
                "probability", _accumulate_leaf_shares(col("probability"), group)
            )
        scored_df = df.withColumn(
            "probability", col("probability") / self._by_feature.tree_no.nunique()
        )
        return scored_df.withColumn("prediction", expr(prediction("probability")))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add per-feature probability ``contributions`` to a batch DataFrame with finite, unscaled ``features``.

        At each split on a row's decision path, the change in ``fraud_share`` is attributed to the split feature. The
        contributions therefore sum to the row's probability minus the mean ``fraud_share`` of the roots.
        """
        df = df.withColumn("contributions", array_repeat(lit(0.0), len(self.features)))
        for group_index, group in enumerate(self._explaining_groups):
            df = stage(df) if group_index else df
            df = df.withColumn(
                "contributions", _accumulate_contributions(col("contributions"), group)
            )
        n_trees = self._by_feature.tree_no.nunique()
        return df.withColumn(
            "contributions", transform("contributions", lambda total: total / n_trees)
        )

    def importances(self) -> DataFrame:
        """Rank features by impurity decrease, normalised within each tree and averaged across trees."""
        split_stats = self._by_feature[self._by_feature.decrease > 0]
        tree_importances = split_stats.decrease / split_stats.groupby(
            "tree_no"
        ).decrease.transform("sum")
        feature_totals = np.bincount(
            split_stats.feature_no - 1, tree_importances, len(self.features)
        )
        importance = feature_totals / (feature_totals.sum() or 1)
        rows = [
            (
                self.features[index],
                index + 1,
                float(importance[index]),
                rank,
                rank <= TOP_FEATURES,
            )
            for rank, index in enumerate(
                np.argsort(-importance, kind="stable").tolist(), 1
            )
        ]
        schema = "feature string, feature_no int, importance double, importance_rank int, in_top_ten boolean"
        return create_small_dataframe(self.nodes.sparkSession, rows, schema)

    @cached_property
    def _by_feature(self) -> pd.DataFrame:
        """Node count ``n_nodes`` and total impurity ``decrease`` (0 if not recorded) per tree and feature."""
        decrease_expr = (
            "sum(impurity_decrease)"
            if "impurity_decrease" in self.nodes.columns
            else "0D"
        )
        grouped = self.nodes.groupBy("tree_no", "feature_no")
        stats = (
            grouped.agg(
                expr("count(*) AS n_nodes"), expr(f"{decrease_expr} AS decrease")
            )
            .toArrow()
            .to_pandas()
        )
        if stats.empty:
            raise InputError(f"Model {self.name} has no nodes.")
        return stats.sort_values(["tree_no", "feature_no"])

    @cached_property
    def _groups(self) -> list[Broadcast]:
        """Tree groups for scoring. Only leaf values are read, so internal node values are zeroed to compress better."""
        leaf_share = expr("if(left_no >= 0 AND feature_no > 0, 0D, fraud_share)")
        return self._broadcast(self.nodes.withColumn("fraud_share", leaf_share))

    @cached_property
    def _explaining_groups(self) -> list[Broadcast]:
        return self._broadcast(self.nodes)

    def _broadcast(self, nodes: DataFrame) -> list[Broadcast]:
        groups = _batch_trees(
            self._by_feature.groupby("tree_no").n_nodes.sum(),
            self.group_nodes or MAX_NODES,
        )
        return [
            nodes.sparkSession.sparkContext.broadcast(self._packed(nodes, sizes))
            for sizes in groups
        ]

    def _packed(self, nodes: DataFrame, sizes: pd.Series) -> tree_tasks.PackedForest:
        """Pack a contiguous range of trees for ``tree_tasks``. ``sizes`` holds their node counts by ``tree_no``."""
        group_df = nodes.where(
            col("tree_no").between(int(sizes.index[0]), int(sizes.index[-1]))
        )
        packed_trees = _pack_trees(group_df.select(*SCORING_COLUMNS))
        bundles = [
            [packed_trees[tree_no] for tree_no in batch.index]
            for batch in _batch_trees(sizes, _BUNDLE_NODES)
        ]
        return np.array(self.scaler.means, float), np.array(self.scaler.scales), bundles


def _batch_trees(sizes: pd.Series, max_nodes: int) -> Iterator[pd.Series]:
    """Split per-tree node counts into consecutive batches of at most ``max_nodes``. A larger tree is batched alone."""
    while len(sizes):
        n_trees = max((sizes.cumsum() <= max_nodes).sum(), 1)
        yield sizes.iloc[:n_trees]
        sizes = sizes.iloc[n_trees:]


def _pack_trees(nodes: DataFrame) -> dict[int, bytes]:
    """Pack the trees on the executors, so the driver collects only a few bytes per node."""

    def pack(tree: pa.Table) -> pa.Table:
        return pa.table(
            {
                "tree_no": tree["tree_no"][:1].cast(pa.int64()),
                "packed": [tree_tasks.pack_tree(tree)],
            }
        )

    return dict(
        nodes.groupBy("tree_no")
        .applyInArrow(pack, "tree_no bigint, packed binary")
        .collect()
    )


def _accumulate_leaf_shares(sums: Column, group: Broadcast) -> Column:
    @arrow_udf("double")
    def add_leaf_shares(vectors: pa.Array, partial_sums: pa.Array) -> pa.Array:
        return tree_tasks.add_leaf_shares(vectors, partial_sums, group.value)

    return add_leaf_shares(VECTOR, sums)


def _accumulate_contributions(sums: Column, group: Broadcast) -> Column:
    @arrow_udf("array<double>")
    def add_contributions(vectors: pa.Array, partial_sums: pa.Array) -> pa.Array:
        return tree_tasks.add_contributions(vectors, partial_sums, group.value)

    return add_contributions(VECTOR, sums)
