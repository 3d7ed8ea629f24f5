import numpy as np
import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators import evaluation
from fraudsieve.plans import evaluation as jobs
from fraudsieve.plans import evaluation_sql
from fraudsieve.storage.releases import get_current_release
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

BY_MODEL = ["model_id"]


@pytest.fixture
def cases(spark):
    labels = [1, 1, 0, 0, 1, 0, 0, 0, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.1]
    return create_small_dataframe(
        spark,
        zip([1] * 10, labels, scores),
        "model_id bigint, class_label int, score double",
    )


def test_metrics_match_known_values(cases, as_if_large):
    row = evaluation.compare_models(evaluation.score_counts(cases, BY_MODEL)).first()
    assert (row.tn, row.fp, row.fn, row.tp, row.n_thresholds) == (5, 2, 1, 2, 8)
    metrics = (
        row.accuracy,
        row.precision,
        row.recall,
        row.f1,
        row.roc_auc,
        row.roc_auc_hard,
    )
    assert metrics == pytest.approx(
        (0.7, 0.5, 0.666667, 0.571429, 0.880952, 0.690476), abs=1e-6
    )


def test_class_report_matches_known_values(cases):
    report_df = evaluation.class_report(
        evaluation.confusion_counts(cases, BY_MODEL), BY_MODEL
    )
    rows = {row.report_row: row[2:] for row in report_df.collect()}
    assert rows["Legitimate"] == pytest.approx(
        (0.833333, 0.714286, 0.769231, 7), abs=1e-6
    )
    assert rows["macro avg"] == pytest.approx(
        (0.666667, 0.690476, 0.670330, 10), abs=1e-6
    )
    assert rows["weighted avg"] == pytest.approx(
        (0.733333, 0.7, 0.709890, 10), abs=1e-6
    )
    assert rows["accuracy"] == (None, None, 0.7, 10)


def test_recall_bands_include_lower_bounds_and_ties_rank_by_id(spark):
    counts = [(4, 8, 0, 2, 0), (3, 4, 0, 1, 0), (2, 1, 0, 1, 0), (1, 0, 0, 0, 5)]
    df = create_small_dataframe(
        spark, counts, "model_id bigint, tp bigint, fp bigint, fn bigint, tn bigint"
    )
    ranked_df = evaluation.with_recall_rank(evaluation.with_metrics(df)).select(
        "model_rank", "model_id", "recall_band"
    )
    assert collect_sorted_rows(ranked_df) == [
        (1, 3, "high"),
        (2, 4, "high"),
        (3, 2, "medium"),
        (4, 1, "low"),
    ]


def test_roc_auc_handles_pair_counts_that_overflow_long(spark):
    counts = [(0.1, 3 * 10**11, 10**9), (0.9, 10**11, 3 * 10**9)]
    df = create_small_dataframe(
        spark, counts, "score double, n_legit bigint, n_fraud bigint"
    )
    assert evaluation.ranking_counts(df, []).first().roc_auc == pytest.approx(0.75)


def assert_close_to_exact_roc(approx_roc, predictions):
    two_class_models = {
        model
        for model, group in predictions.groupby("model_id")
        if group.class_label.nunique() == 2
    }
    assert set(approx_roc.model_id) == two_class_models
    for model_id, curve in approx_roc.sort_values("fpr_pct").groupby("model_id"):
        model_predictions = predictions[predictions.model_id == model_id]
        legit, fraud = (
            np.sort(model_predictions.score[model_predictions.class_label == label])
            for label in (0, 1)
        )
        thresholds = np.unique(model_predictions.score)
        fpr, tpr = (
            1 - np.searchsorted(scores, thresholds) / len(scores)
            for scores in (legit, fraud)
        )
        assert (
            curve.fpr_pct.tolist() == list(range(101))
            and curve.tpr.is_monotonic_increasing
        )
        assert set(zip(curve.n_legit, curve.n_fraud)) == {(len(legit), len(fraud))}
        for target_fpr, approx_tpr in zip(curve.fpr_pct / 100, curve.tpr):
            low, high = (
                tpr[fpr <= target_fpr + margin].max(initial=0)
                for margin in (-0.001, 0.001)
            )
            assert low - 1e-12 <= approx_tpr <= high + 1e-12
        exact_auc = np.mean(
            [np.searchsorted(legit, fraud, side) for side in ("left", "right")]
        ) / len(legit)
        assert (
            curve.roc_auc.nunique() == 1
            and abs(curve.roc_auc.iloc[0] - exact_auc) <= 0.0011
        )


def test_approximate_roc_of_logged_scores_is_within_error_bounds(spark, any_dir):
    predictions = run_sql(evaluation_sql.PREDICTION_TABLE, any_dir).to_pandas()
    assert_close_to_exact_roc(
        jobs.roc_curve_approx(spark, any_dir).toPandas(), predictions
    )


def test_stored_report_contains_all_chart_tables_and_quarantined_scores(
    spark, odd_dir, tmp_path
):
    jobs.evaluation_report(spark, odd_dir, str(tmp_path))
    release = get_current_release(spark, str(tmp_path))
    assert_matches_sql(release.read("roc_points"), evaluation_sql.ROC_CURVE, odd_dir)
    assert_matches_sql(
        release.read("confusion_matrices"), evaluation_sql.CONFUSION_MATRIX, odd_dir
    )
    assert_matches_sql(
        release.read("class_reports"), evaluation_sql.CLASSIFICATION_REPORT, odd_dir
    )

    quarantine = release.read("quarantine").toPandas()
    n_logged = run_sql(
        "SELECT DISTINCT txn_id, model_id FROM model_scores", odd_dir
    ).num_rows
    assert (
        len(quarantine)
        == n_logged - run_sql(evaluation_sql.PREDICTION_TABLE, odd_dir).num_rows
    )
    assert (
        set(quarantine.reason) == {"invalid_score", "unlabelled_payment"}
        and quarantine.txn_id.notna().all()
    )
