from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from fraudsieve.operators import exact_splits
from fraudsieve.operators.gini import SplitParams, find_best_splits
from fraudsieve.operators.growth_tasks import grow_subtrees
from fraudsieve.operators.learners import BASELINE_FOREST, SMOTE_FOREST, ForestLearner
from fraudsieve.operators.training import TrainingData, fit_models
from fraudsieve.operators.tree_growth import BaggingConfig, grow_trees
from fraudsieve.plans.preparation import (
    feature_label_projection,
    prepare_training_data,
    read_training_data,
)
from fraudsieve.storage.files import write_table
from tests.support import make_examples_df, collect_sorted_rows

COMPARISON_COLUMNS = [
    "node_no",
    "depth",
    "n_rows",
    "weight",
    "fraud",
    "feature_no",
    "threshold",
]


def impurity(rows):
    total_weight = sum(w for _, _, w in rows)
    fraud_weight = sum(w * label for _, label, w in rows)
    return total_weight * (
        1
        - Fraction(fraud_weight, total_weight) ** 2
        - Fraction(total_weight - fraud_weight, total_weight) ** 2
    )


def reference_tree(rows, rule, node_no=0, depth=0):
    """Return the tree nodes for (values, label, weight) rows using a brute-force split search."""
    total_weight = sum(w for _, _, w in rows)
    fraud_weight = sum(w * label for _, label, w in rows)
    splits = []
    if (
        depth != rule.max_depth
        and len(rows) >= rule.min_split_rows
        and 0 < fraud_weight < total_weight
    ):
        for feature_index in range(len(rows[0][0])):
            for low, high in pairwise(
                sorted({values[feature_index] for values, _, _ in rows})
            ):
                children = [
                    [row for row in rows if (row[0][feature_index] > low) == is_right]
                    for is_right in (False, True)
                ]
                splits.append(
                    (
                        sum(map(impurity, children)),
                        feature_index,
                        (low + high) / 2,
                        children,
                    )
                )
    if not splits:
        return [(node_no, depth, len(rows), total_weight, fraud_weight, -1, 0)]
    sampled_features = rule.candidates(1, np.array([node_no]), len(rows[0][0]))[0]
    _, feature_index, threshold, (left, right) = min(
        [split for split in splits if split[1] in sampled_features] or splits
    )
    descendants = reference_tree(
        left, rule, 2 * node_no + 1, depth + 1
    ) + reference_tree(right, rule, 2 * node_no + 2, depth + 1)
    return sorted(
        [
            (
                node_no,
                depth,
                len(rows),
                total_weight,
                fraud_weight,
                feature_index + 1,
                threshold,
            ),
            *descendants,
        ]
    )


def grow_trees_from_points(spark, points, labels, rule, **kwargs):
    examples_df = make_examples_df(spark, points, labels).repartition(3)
    return grow_trees(examples_df, len(points), len(points[0]), rule, **kwargs)


def collect_sorted_nodes(nodes_df):
    return sorted(map(tuple, nodes_df.select(COMPARISON_COLUMNS).collect()))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.tuples(*[st.integers(-2, 3)] * 3), st.integers(0, 1), st.integers(0, 40)
        ),
        min_size=1,
    ),
    st.sampled_from(
        [
            SplitParams(30),
            SplitParams(2, 4),
            SplitParams(30, features_per_split=1, seed=5),
        ]
    ),
)
def test_grow_subtrees_matches_brute_force_reference(rows, rule):
    records = [
        {
            "tree_no": 1,
            "node_no": 0,
            "depth": 0,
            "features": list(map(float, x)),
            "class_label": y,
            "weights": [w],
        }
        for x, y, w in rows
    ]
    nodes = (
        grow_subtrees(pa.Table.from_pylist(records), rule)
        .select(COMPARISON_COLUMNS)
        .to_pylist()
    )
    assert sorted(tuple(node.values()) for node in nodes) == reference_tree(
        [row for row in rows if row[2]], rule
    )


def test_split_search_distinguishes_gains_equal_at_double_precision():
    total_weights = np.array([2**62])
    total_fraud_weights = np.array([2**61])
    left_weights = np.array([2**60, 2**60 + 1, 2**60 + 1])
    left_fraud_weights = np.zeros(3, int)
    assert find_best_splits(
        np.zeros(3, int),
        left_weights,
        left_fraud_weights,
        total_weights,
        total_fraud_weights,
    ).tolist() == [1]


def test_scans_match_reference_splits_with_ties_duplicates_and_close_values(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_splits, "_PARTS", 16)
    rng = np.random.default_rng(1)
    rule = SplitParams(max_depth=4, min_split_rows=10)
    close_values = 1e6 + rng.normal(size=240) / 1e3
    extreme_values = rng.normal(size=240) * 1e300
    points = np.column_stack(
        [
            np.zeros(240),
            close_values,
            close_values,
            rng.integers(-2, 2, 240),
            extreme_values,
        ]
    )
    points[:80] = points[0]
    labels = (rng.random(240) < 0.2 + 0.5 * (points[:, 1] > 1e6)).astype(int)
    expected = reference_tree(
        [(values, label, 1) for values, label in zip(points.tolist(), labels.tolist())],
        rule,
    )
    assert (
        collect_sorted_nodes(
            grow_trees_from_points(spark, points, labels, rule, task_rows=70)
        )
        == expected
    )
    assert (
        collect_sorted_nodes(grow_trees_from_points(spark, points, labels, rule))
        == expected
    )


def test_forest_is_independent_of_task_row_limit(spark, as_if_large):
    points = np.random.default_rng(2).normal(size=(300, 4)) * [0, 0, 0, 1]
    labels = (points[:, 3] + np.random.default_rng(3).normal(size=300) / 3 > 0).astype(
        int
    )
    rule = SplitParams(features_per_split=2, seed=7)
    bagging_config = BaggingConfig(5, ("txn_id",))
    task_local_df = grow_trees_from_points(
        spark, points, labels, rule, sampling=bagging_config
    )
    level_wise_df = grow_trees_from_points(
        spark, points, labels, rule, sampling=bagging_config, task_rows=150
    )
    assert collect_sorted_rows(
        level_wise_df.select(task_local_df.columns)
    ) == collect_sorted_rows(task_local_df)
    roots_pdf = task_local_df.where("depth = 0").toPandas()
    assert (
        roots_pdf.n_rows.between(160, 220).all()
        and roots_pdf.weight.between(250, 350).all()
    )
    assert roots_pdf.weight.nunique() > 1 and set(roots_pdf.feature_no) == {4}


@pytest.mark.parametrize("task_rows", [None, 1])
def test_min_split_rows_limits_splitting_but_not_leaf_size(spark, task_rows):
    nodes_df = grow_trees_from_points(
        spark,
        [[n] for n in range(10)],
        [1] + [0] * 8 + [1],
        SplitParams(15, 10),
        task_rows=task_rows,
    )
    assert collect_sorted_nodes(nodes_df) == [
        (0, 0, 10, 10, 2, 1, 0.5),
        (1, 1, 1, 1, 1, -1, 0),
        (2, 1, 9, 9, 1, -1, 0),
    ]


@pytest.mark.parametrize("task_rows", [None, 1])
def test_node_splits_with_zero_gain_between_adjacent_doubles(spark, task_rows):
    low, high = np.nextafter(1, 0), 1.0
    nodes_df = grow_trees_from_points(
        spark,
        [[low], [low], [high], [high]],
        [0, 1, 0, 1],
        SplitParams(15),
        task_rows=task_rows,
    )
    assert collect_sorted_nodes(nodes_df) == [
        (0, 0, 4, 4, 2, 1, low),
        (1, 1, 2, 2, 1, -1, 0),
        (2, 1, 2, 2, 1, -1, 0),
    ]


def make_fixed_price_fraud_payments(spark, n_noise):
    """Build synthetic training data with fraud at 60 fixed prices and no legitimate amount within $2 of them."""
    rng = np.random.default_rng(4)
    fraud_prices = 16.0 * np.arange(1, 61)
    legitimate_amounts = 16 * rng.integers(0, 61, 20_000) + rng.uniform(2, 14, 20_000)
    columns = {f"v{i}": rng.normal(size=20_600) for i in range(n_noise)}
    columns |= {
        "amount": np.r_[legitimate_amounts, fraud_prices.repeat(10)],
        "class_label": np.repeat([0, 1], [20_000, 600]),
    }
    return TrainingData.from_payments(
        spark.createDataFrame(pa.table({"txn_id": np.arange(20_600), **columns}))
    )


def test_baseline_detects_fraud_in_many_narrow_price_bands(spark):
    data = make_fixed_price_fraud_payments(spark, n_noise=0)
    predictions_by_class = (
        data.test_predictions(fit_models(data, [BASELINE_FOREST]))
        .toPandas()
        .groupby("class_label")
        .prediction
    )
    assert predictions_by_class.sum().to_dict() == {0: 0, 1: 120}


def test_feature_with_narrow_fraud_bands_has_highest_importance(spark):
    (forest,) = fit_models(
        make_fixed_price_fraud_payments(spark, n_noise=3), [SMOTE_FOREST]
    )
    assert forest.importances().where("importance_rank = 1").first().feature == "amount"


def test_scores_are_independent_of_tree_grouping(spark, odd_dir):
    data = read_training_data(spark, odd_dir)
    (forest,) = fit_models(
        data, [ForestLearner(name="small", balanced=False, trees=7, min_split_rows=30)]
    )
    examples_df = data.rows.drop("split").union(
        make_examples_df(spark, [[np.nan] * 29])
    )
    expected = collect_sorted_rows(forest.score(examples_df).drop("features"))
    for max_group_nodes in (1, forest.nodes.count() // 2):
        assert (
            collect_sorted_rows(
                replace(forest, group_nodes=max_group_nodes)
                .score(examples_df)
                .drop("features")
            )
            == expected
        )


def test_stream_scoring_uses_all_tree_groups(spark, odd_dir, tmp_path):
    data = read_training_data(spark, odd_dir)
    (forest,) = fit_models(
        data, [ForestLearner(name="small", balanced=False, trees=3, min_split_rows=30)]
    )
    examples_df = write_table(data.rows, f"{tmp_path}/rows")
    scored_df = replace(forest, group_nodes=1).score(
        spark.readStream.schema(examples_df.schema).parquet(f"{tmp_path}/rows")
    )
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/scored").awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scored")
    ) == collect_sorted_rows(forest.score(examples_df))
