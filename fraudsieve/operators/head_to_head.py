"""Compare one model with all other models, transaction by transaction.

The selected model has one score per transaction, so these joins are one-to-many and never produce all model pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fraudsieve.functions.metrics import prediction, safe_divide
from fraudsieve.functions.values import IS_FRAUD, IS_LEGITIMATE, finite_or_null
from fraudsieve.operators.evaluation import join_labels, valid_scores
from fraudsieve.schema import AMOUNT, KEY, LABEL, MODEL


def find_baseline_model_id(scores: DataFrame, labelled: DataFrame) -> int | None:
    """Return the smallest model_id with a labelled score. The smallest logged id usually is, so try it first."""
    min_model_scores = scores.filter(
        col(MODEL) == lit(scores.agg(F.min(MODEL)).first()[0])
    )
    for candidates in (min_model_scores, scores):
        model_id = join_labels(candidates, labelled).agg(F.min(MODEL)).first()[0]
        if model_id is not None:
            return model_id
    return None


def compare_to_baseline(
    baseline_id: int | None, scores: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Count each model's changes in detected frauds and false alarms against the baseline, on shared transactions."""
    baseline_df, others_df = _split_predictions_by_model(baseline_id, scores, labelled)
    only_other_flags = "other_prediction > prediction"
    only_baseline_flags = "other_prediction < prediction"
    return (
        baseline_df.join(others_df, KEY)
        .groupBy(col("other_id").alias(MODEL), col(MODEL).alias("baseline_id"))
        .agg(
            expr("count(*) AS n_shared"),
            expr(f"count_if({IS_FRAUD}) AS n_frauds"),
            expr(f"count_if({IS_FRAUD} AND {only_other_flags}) AS frauds_gained"),
            expr(f"count_if({IS_FRAUD} AND {only_baseline_flags}) AS frauds_lost"),
            expr(f"count_if({IS_LEGITIMATE} AND {only_other_flags}) AS alarms_added"),
            expr(
                f"count_if({IS_LEGITIMATE} AND {only_baseline_flags}) AS alarms_removed"
            ),
        )
        .withColumn(
            "recall_gain", expr(safe_divide("frauds_gained - frauds_lost", "n_frauds"))
        )
    )


def find_model_errors(
    model_id: int | None, scores: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Return the model's misclassified transactions, with how many other models scored each and were correct."""
    model_df, others_df = _split_predictions_by_model(model_id, scores, labelled)
    errors_df = model_df.filter(f"prediction != {LABEL}").selectExpr(
        KEY,
        MODEL,
        f"if({IS_FRAUD}, 'missed_fraud', 'false_alarm') AS error_kind",
        "score",
        f"{finite_or_null(AMOUNT)} AS {AMOUNT}",
        LABEL,
    )
    return (
        errors_df.join(others_df, KEY, "left")
        .groupBy(KEY, MODEL, "error_kind", "score", AMOUNT)
        .agg(
            expr("count(other_id) AS n_other_models"),
            expr(f"count_if(other_prediction = {LABEL}) AS n_others_right"),
        )
    )


def _split_predictions_by_model(
    model_id: int | None, scores: DataFrame, labelled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the model's labelled predictions and the other models' predictions. Both are empty if the id is None."""
    is_selected_model = col(MODEL) == lit(model_id)
    model_df = join_labels(
        scores.filter(is_selected_model), labelled, AMOUNT
    ).withColumn("prediction", expr(prediction("score")))
    others_df = valid_scores(scores.filter(~is_selected_model))
    return model_df, others_df.selectExpr(
        KEY, f"{MODEL} AS other_id", f"{prediction('score')} AS other_prediction"
    )
