from dataclasses import replace

import numpy as np
import pytest

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators.explanations import alert_reasons, feature_influence
from fraudsieve.operators.gini import SplitParams
from fraudsieve.operators.scaling import Scaler
from fraudsieve.operators.tree_growth import BaggingConfig, grow_trees
from fraudsieve.operators.tree_model import TreeModel
from tests.support import make_examples_df


@pytest.fixture(scope="module")
def tree(spark):
    """Return a tree with a fraud probability of 0.625 for amounts above $100, or 1.0 if v1 is also positive."""
    nodes = [
        (1, 0, 2, 0.0, 1, 2, 0.25),
        (1, 1, -1, 0.0, -1, -1, 0.0),
        (1, 2, 1, 0.0, 5, 6, 0.75),
        (1, 5, -1, 0.0, -1, -1, 0.625),
        (1, 6, -1, 0.0, -1, -1, 1.0),
    ]
    schema = "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, fraud_share double"
    return TreeModel(
        "tree",
        Scaler(("v1", "amount"), (0.0, 100.0), (1.0, 50.0)),
        create_small_dataframe(spark, nodes, schema),
    )


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (1, 500.0, 2.0),
        (1, 500.0, 2.0),
        (2, 300.0, -1.0),
        (3, 100.0, 2.0),
        (4, 5.0, 0.0),
        (5, 900.0, None),
    ]
    return create_small_dataframe(
        spark, [*rows, (6, float("inf"), 1.0)], "txn_id long, amount double, v1 double"
    )


def test_alert_reasons_include_only_positive_contributions(tree, payments):
    top_reasons = [(1, 1.0, 1, "amount", 500, 0.5), (2, 0.625, 1, "amount", 300, 0.5)]
    second_reason = (1, 1.0, 2, "v1", 2, 0.25)
    assert sorted(alert_reasons(payments, tree).collect()) == sorted(
        [*top_reasons, second_reason]
    )
    assert sorted(alert_reasons(payments, tree, n_reasons=1).collect()) == top_reasons


def test_influence_counts_each_scorable_payment_once(tree, payments):
    expected = [
        ("amount", 2, 2, 0.125, 0.375, 1, True),
        ("v1", 1, 1, 0.03125, 0.09375, 2, True),
    ]
    assert sorted(feature_influence(payments, tree).collect()) == expected


def test_contributions_sum_to_probability_regardless_of_tree_grouping(spark):
    points = np.random.default_rng(3).normal(size=(600, 4))
    examples_df = make_examples_df(
        spark, points, (np.abs(points[:, 2] - 0.5) < 0.1).astype(int).tolist()
    )
    nodes_df = grow_trees(
        examples_df,
        *points.shape,
        SplitParams(8, features_per_split=2),
        BaggingConfig(3, ("txn_id",))
    )
    forest = TreeModel(
        "forest", Scaler(tuple("abcd"), (0.0,) * 4, (1.0,) * 4), nodes_df
    )
    (base_value,) = nodes_df.where("node_no = 0").selectExpr("avg(fraud_share)").first()
    for model in (forest, replace(forest, group_nodes=1)):
        explanations = model.explain(forest.score(examples_df)).toPandas()
        contributions = np.stack(explanations.contributions)
        np.testing.assert_allclose(
            base_value + contributions.sum(axis=1), explanations.probability, atol=1e-12
        )
        assert np.abs(contributions).mean(axis=0).argmax() == 2


def test_rejects_invalid_explanation_inputs(tree, payments):
    with pytest.raises(InputError, match="at least one reason"):
        alert_reasons(payments, tree, n_reasons=0)
    with pytest.raises(InputError, match="v1"):
        feature_influence(payments.drop("v1"), tree)
