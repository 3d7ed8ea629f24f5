from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from fraudsieve.operators import smote
from fraudsieve.operators.learners import (
    BASELINE_FOREST,
    CANDIDATE_LEARNERS,
    SMOTE_LOGISTIC,
    SMOTE_TREE,
    ForestLearner,
    LogisticLearner,
)
from fraudsieve.operators.training import TrainingData, fit_models
from fraudsieve.plans.preparation import feature_label_projection, read_training_data
from fraudsieve.sources.tables import read_labelled, read_table
from tests.support import (
    pairwise_auc,
    collect_sorted_rows,
)

CANDIDATE_NAMES = [candidate.name for candidate in CANDIDATE_LEARNERS]
AUC_FLOORS = {"baseline_rf": 0.8, "smote_rf": 0.8, "smote_lr": 0.8, "smote_dt": 0.6}


def fit_logistic_newton(features, labels):
    """Return the weights, followed by the intercept, that minimise log loss plus an L2 penalty of 0.5 * ||w||^2."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            @ (design_matrix * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def assert_comparison_matches_predictions(comparison_pdf, predictions_pdf, model_names):
    for row in comparison_pdf.itertuples():
        model_pdf = predictions_pdf[predictions_pdf.model == row.model]
        predicted_fraud = model_pdf.score > 0.5
        confusion_counts = [
            ((model_pdf.class_label == label) & (predicted_fraud == prediction)).sum()
            for prediction in (1, 0)
            for label in (1, 0)
        ]
        assert [row.tp, row.fp, row.fn, row.tn] == confusion_counts
        assert (row.n_test, row.test_frauds) == (
            len(model_pdf),
            model_pdf.class_label.sum(),
        )
        assert row.recall == row.tp / row.test_frauds
        assert row.roc_auc == pytest.approx(
            pairwise_auc(model_pdf.class_label, model_pdf.score)
        )
    assert sorted(comparison_pdf.model) == sorted(model_names)
    assert predictions_pdf.groupby("txn_id").size().eq(len(model_names)).all()


def test_forest_depends_on_seed_but_not_partitioning(spark, odd_dir):
    labelled_df = read_labelled(spark, odd_dir)
    learner = ForestLearner(name="small", balanced=True, trees=6)

    def fit_and_score(df, seed):
        data = TrainingData.from_payments(df, seed)
        (model,) = fit_models(data, [learner])
        return collect_sorted_rows(
            model.score(data.rows).select("txn_id", "probability")
        )

    assert (
        fit_and_score(labelled_df, 42)
        == fit_and_score(labelled_df.repartition(5), 42)
        != fit_and_score(labelled_df, 43)
    )


@pytest.mark.parametrize(
    ("n_rows", "n_fraud"), [(6_000, 60), (100_000, 50), (200_000, 20)]
)
def test_baseline_detects_rare_fraud_in_upper_tail(spark, n_rows, n_fraud):
    label_expr = f"int(id >= {n_rows - n_fraud}) AS class_label"
    data = TrainingData.from_payments(
        spark.range(n_rows).selectExpr(
            "id AS txn_id", "double(id) AS amount", label_expr
        )
    )
    predictions_pdf = data.test_predictions(
        fit_models(data, [BASELINE_FOREST])
    ).toPandas()
    assert predictions_pdf.prediction[predictions_pdf.class_label == 1].mean() >= 0.75
    assert predictions_pdf.prediction[predictions_pdf.class_label == 0].sum() <= 2


def test_training_sample_is_stratified_and_logistic_model_uses_all_rows(spark):
    df = spark.range(5_000).selectExpr(
        "id AS txn_id", "double(id) AS amount", "int(id % 50 = 0) AS class_label"
    )
    data = TrainingData.from_payments(df, max_fit_rows=500)
    class_counts = data.fitted_sizes(BASELINE_FOREST)
    assert (
        dict(
            data.training_rows(False, class_counts)
            .groupBy("class_label")
            .count()
            .collect()
        )
        == class_counts
        == {0: 490, 1: 10}
    )
    assert data.fitted_sizes(SMOTE_LOGISTIC) == {0: 3_920, 1: 3_920}


def test_fits_of_different_sizes_share_one_neighbor_search(
    spark, data_dir, monkeypatch
):
    original_search = smote.nearest_neighbors
    search_calls = []
    monkeypatch.setattr(
        smote,
        "nearest_neighbors",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    data = read_training_data(spark, data_dir, max_fit_rows=60)
    tree, _ = fit_models(data, [SMOTE_TREE, SMOTE_LOGISTIC])
    assert len(search_calls) == 1
    assert collect_sorted_rows(tree.nodes) == collect_sorted_rows(
        fit_models(data, [SMOTE_TREE])[0].nodes
    )


def test_logistic_weights_match_for_cached_and_regenerated_rows(spark, data_dir):
    data = read_training_data(spark, data_dir)
    balanced_pdf = data.training_rows(balanced=True).toPandas()
    expected = fit_logistic_newton(
        np.stack(balanced_pdf.features), balanced_pdf.class_label.to_numpy()
    )
    for model in fit_models(
        data, [SMOTE_LOGISTIC, replace(SMOTE_LOGISTIC, name="scanned", cached_rows=500)]
    ):
        assert model.converged
        np.testing.assert_allclose(
            [*model.weights, model.intercept], expected, rtol=0, atol=2e-5
        )


@pytest.mark.parametrize("cached_rows", [50, 500_000])
def test_fit_reports_non_convergence_at_max_iterations(
    spark, odd_dir, caplog, cached_rows
):
    learner = LogisticLearner(
        name="hurried", balanced=False, max_iterations=2, cached_rows=cached_rows
    )
    (model,) = fit_models(read_training_data(spark, odd_dir), [learner])
    assert model.converged is False and "hurried did not converge" in caplog.text
