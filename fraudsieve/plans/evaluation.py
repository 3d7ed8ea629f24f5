"""Evaluate models from their logged scores.

A case is a deduplicated logged probability whose payment is labelled 0 or 1. A score above 0.5 predicts
fraud. Models are ranked by recall, because a false negative costs more than a false positive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudsieve.functions import display
from fraudsieve.functions.metrics import prediction, verdict
from fraudsieve.functions.values import IS_FRAUD, is_finite
from fraudsieve.operators import curves, head_to_head
from fraudsieve.operators.evaluation import (
    COUNTS,
    class_report,
    compare_models,
    confusion_cells,
    confusion_counts,
    with_recall_rank,
    ranking_counts,
    score_counts,
    count_and_reject_scores,
    join_labels,
    with_metrics,
)
from fraudsieve.operators.profiling import class_balance
from fraudsieve.schema import AMOUNT, KEY, LABEL, MODEL
from fraudsieve.sources.tables import read_labelled, read_table
from fraudsieve.storage.releases import publish
from fraudsieve.storage.scratch import stage, temporary_tables

_RATES = ("precision", "recall", "f1")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged score to its true label and derive the prediction and confusion matrix outcome."""
    prediction_expr = prediction("score")
    return _read_cases(spark, data_dir).selectExpr(
        MODEL,
        KEY,
        LABEL,
        "score",
        f"{prediction_expr} AS prediction",
        f"{verdict(prediction_expr)} AS verdict",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by actual and predicted class."""
    return confusion_cells(
        confusion_counts(_read_cases(spark, data_dir), [MODEL]), [MODEL]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with accuracy and averages."""
    return class_report(
        confusion_counts(_read_cases(spark, data_dir), [MODEL]), [MODEL]
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on accuracy, precision, recall, F1 and ROC AUC, ranked and bucketed by recall."""
    comparison_df = compare_models(_read_score_counts(spark, data_dir))
    return comparison_df.select(
        MODEL, "n", "accuracy", *_RATES, "roc_auc", "model_rank", "recall_band"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest recall, along with its other metrics."""
    best_model_df = compare_models(_read_score_counts(spark, data_dir)).filter(
        "model_rank = 1"
    )
    return _with_model_names(best_model_df, data_dir).select(
        MODEL, "model_name", "accuracy", *_RATES, "roc_auc"
    )


def bank_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models per bank to show where a different model performs best."""
    cases_df = join_labels(
        _read_scores(spark, data_dir, "bank_id"), read_labelled(spark, data_dir)
    )
    comparison_df = compare_models(
        score_counts(cases_df, ["bank_id", MODEL]), ["bank_id"]
    )
    return comparison_df.select(
        "bank_id", MODEL, *COUNTS, *_RATES, "roc_auc", "model_rank"
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics by transaction date."""
    cases_df = _read_cases(spark, data_dir, "txn_time").withColumn(
        "txn_date", expr("date(txn_time)")
    )
    metrics_df = with_metrics(confusion_counts(cases_df, [MODEL, "txn_date"]))
    return metrics_df.select(MODEL, "txn_date", "n", *COUNTS, "accuracy", *_RATES)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the metrics to one row per model and metric, for bar charts."""
    comparison_df = _with_model_names(
        compare_models(_read_score_counts(spark, data_dir)), data_dir
    )
    return comparison_df.unpivot(
        [MODEL, "model_name", "model_rank"], [*_RATES, "roc_auc"], "metric", "value"
    )


def precision_recall_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and false positives per true positive."""
    return _with_model_names(
        _rank_models(_read_cases(spark, data_dir)), data_dir
    ).selectExpr(
        MODEL,
        "model_name",
        "model_rank",
        "precision",
        "recall",
        "try_divide(fp, tp) AS alarms_per_catch",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, both from its probabilities and from its binary predictions."""
    metrics_df = with_metrics(
        ranking_counts(_read_score_counts(spark, data_dir), [MODEL])
    )
    return metrics_df.select(MODEL, "n_legit", "n_fraud", "roc_auc", "roc_auc_hard")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return curves.roc_points(_read_score_counts(spark, data_dir), [MODEL])


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve (101 points) and AUC, using a sketch to avoid a sort."""
    return curves.sketch_roc(
        stage(_read_cases(spark, data_dir).select(MODEL, LABEL, "score")), [MODEL]
    )


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at decision thresholds from 0% to 100%."""
    metrics_df = with_metrics(
        curves.counts_by_threshold(_read_cases(spark, data_dir), [MODEL])
    )
    return metrics_df.select(MODEL, "threshold_pct", *COUNTS, *_RATES)


def threshold_for_recall_goal(
    spark: SparkSession, data_dir: str, *, goal: float = curves.RECALL_GOAL
) -> DataFrame:
    """Find the threshold at which each model reaches the target recall, and the resulting false positives."""
    return curves.threshold_for_recall(
        _read_score_counts(spark, data_dir), [MODEL], goal
    )


def model_gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives that each model adds or removes relative to the baseline (first) model."""
    scores_df = _read_scores(spark, data_dir)
    labelled_df = read_labelled(spark, data_dir)
    return head_to_head.compare_to_baseline(
        head_to_head.find_baseline_model_id(scores_df, labelled_df),
        scores_df,
        labelled_df,
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fraud rate in ten equal-width score bins.

    A model trained on balanced data overestimates fraud, which shows as a positive ``overstatement``. Bins are
    numbered from 0 and include their lower bound; the last also includes 1. Empty bins are omitted.
    """
    score_bin = expr("least(int(floor(10 * score)), 9) AS band")
    bin_stats_df = (
        _read_cases(spark, data_dir)
        .groupBy(MODEL, score_bin)
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({IS_FRAUD}) AS n_fraud"),
            expr("avg(score) AS mean_score"),
        )
    )
    return bin_stats_df.selectExpr(
        "*", "n_fraud / n AS fraud_rate", "mean_score - n_fraud / n AS overstatement"
    )


def model_money_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the dollar amounts of each model's true positives, false negatives and false positives.

    Only cases with a finite, positive amount are included. ``amount_recall`` is null if none of those are fraud.
    """
    valid_df = _read_cases(spark, data_dir, AMOUNT).filter(
        f"{is_finite(AMOUNT)} AND {AMOUNT} > 0"
    )
    outcomes = {
        "caught_amount": (1, 1),
        "missed_amount": (1, 0),
        "false_alarm_amount": (0, 1),
    }
    sum_exprs = (
        expr(
            f"sum(if({LABEL} = {actual} AND {prediction('score')} = {predicted}, {AMOUNT}, 0)) AS {name}"
        )
        for name, (actual, predicted) in outcomes.items()
    )
    totals_df = valid_df.groupBy(MODEL).agg(expr("count(*) AS n"), *sum_exprs)
    return totals_df.selectExpr(
        "*", "try_divide(caught_amount, caught_amount + missed_amount) AS amount_recall"
    )


def winner_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the best model's false negatives and false positives, and whether other models classified them correctly."""
    scores_df = _read_scores(spark, data_dir)
    labelled_df = read_labelled(spark, data_dir)
    best_row = (
        _rank_models(join_labels(scores_df, labelled_df))
        .filter("model_rank = 1")
        .select(MODEL)
        .first()
    )
    return head_to_head.find_model_errors(
        best_row[MODEL] if best_row else None, scores_df, labelled_df
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the run: each model's recall, the best model and the totals of the labelled table."""
    totals = (
        class_balance(read_labelled(spark, data_dir)).selectExpr("struct(*)").scalar()
    )
    return (
        _with_model_names(_rank_models(_read_cases(spark, data_dir)), data_dir)
        .withColumn("totals", totals)
        .selectExpr(
            MODEL,
            "model_name",
            "recall",
            f"first({MODEL}) OVER (ORDER BY model_rank) AS winner_id",
            "first(recall) OVER (ORDER BY model_rank) AS winner_recall",
            "totals.*",
        )
    )


def formatted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each model's metrics as display strings."""
    is_false_negative = (
        f"{IS_FRAUD} AND {prediction('score')} = 0 AND {is_finite(AMOUNT)}"
    )
    max_fn_amount = f"max({AMOUNT}) FILTER (WHERE {is_false_negative}) AS largest_miss"
    return with_metrics(
        confusion_counts(_read_cases(spark, data_dir, AMOUNT), [MODEL], max_fn_amount)
    ).selectExpr(
        MODEL,
        f"{display.grouped('n')} AS n_cases",
        *(f"{display.fixed(name, 4)} AS {name}" for name in ("accuracy", *_RATES)),
        f"{display.percent('recall')} AS detection_rate",
        f"{display.odds('try_divide(n_legit, n_fraud)')} AS imbalance",
        f"{display.dollars('largest_miss')} AS largest_miss",
    )


@temporary_tables()
def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the source tables for all model charts, quarantine invalid scores and flag the best model."""
    counts_df, invalid_df = count_and_reject_scores(
        read_table(spark, data_dir, "model_scores"), read_labelled(spark, data_dir)
    )
    comparison_df = (
        _with_model_names(compare_models(counts_df), data_dir)
        .join(
            invalid_df.groupBy(MODEL).agg(expr("count(*) AS n_unusable")), MODEL, "left"
        )
        .fillna({"n_unusable": 0})
        .withColumn("is_winner", expr("model_rank = 1"))
    )
    with publish(spark, output) as release:
        stored_df = release.write_all(
            comparison=comparison_df,
            roc_points=curves.roc_points(counts_df, [MODEL]),
            quarantine=invalid_df,
        )["comparison"]
        release.write_all(
            confusion_matrices=confusion_cells(stored_df, [MODEL]),
            class_reports=class_report(stored_df, [MODEL]),
        )
    return stored_df.select(
        MODEL,
        "model_name",
        *COUNTS,
        *_RATES,
        "roc_auc",
        "n_thresholds",
        "n_unusable",
        "is_winner",
    )


def _read_scores(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").select(
        KEY, MODEL, "score", *further
    )


def _read_cases(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    return join_labels(
        _read_scores(spark, data_dir), read_labelled(spark, data_dir), *carry
    )


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_counts(_read_cases(spark, data_dir), [MODEL])


def _rank_models(cases_df: DataFrame) -> DataFrame:
    return with_recall_rank(with_metrics(confusion_counts(cases_df, [MODEL])))


def _with_model_names(metrics_df: DataFrame, data_dir: str) -> DataFrame:
    return metrics_df.join(
        read_table(metrics_df.sparkSession, data_dir, "scoring_models"), MODEL, "left"
    )


JOBS = (
    prediction_table,
    confusion_matrix,
    classification_report,
    model_comparison,
    best_model,
    bank_model_comparison,
    daily_model_metrics,
    metric_series,
    precision_recall_tradeoff,
    roc_auc,
    roc_curve,
    roc_curve_approx,
    threshold_tradeoff,
    threshold_for_recall_goal,
    model_gain_over_baseline,
    score_calibration,
    model_money_impact,
    winner_errors,
    run_summary,
    formatted_report,
    evaluation_report,
)
