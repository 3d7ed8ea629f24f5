"""Model evaluation on labelled scores, i.e. scores joined to the true class of their payment.

``groups`` lists the columns to group by, such as the model, or the bank and the model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, struct

from fraudsieve.functions import metrics
from fraudsieve.functions.metrics import DECISION_THRESHOLD
from fraudsieve.functions.values import IS_FRAUD, IS_LEGITIMATE, double
from fraudsieve.operators.ordering import (
    SLICE,
    with_quantile_slices,
    repartition_by_slice,
    over,
)
from fraudsieve.operators.profiling import filter_valid_labels
from fraudsieve.schema import KEY, LABEL, MODEL
from fraudsieve.storage.scratch import stage

IS_PROBABILITY = "score BETWEEN 0 AND 1"
COUNTS = ("tp", "fp", "fn", "tn")


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate logged scores, partitioning by payment so that a join on ``txn_id`` needs no further shuffle.

    Duplicates are exact copies, so each payment's set has one entry per model. They are combined before the shuffle.
    """
    entry = struct(*(name for name in scores.columns if name != KEY))
    return (
        scores.groupBy(KEY)
        .agg(collect_set(entry).alias("logged"))
        .selectExpr(KEY, "inline(logged)")
    )


def valid_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated scores that are valid probabilities."""
    return deduplicate_scores(scores.filter(IS_PROBABILITY))


def join_labels(scores: DataFrame, labelled: DataFrame, *extra_cols: str) -> DataFrame:
    """Join valid scores to their payment's label and ``extra_cols``, keeping only labels 0 and 1."""
    return valid_scores(scores).join(
        filter_valid_labels(labelled).select(KEY, LABEL, *extra_cols), KEY
    )


def count_and_reject_scores(
    scores: DataFrame, labelled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each model's ``score_counts`` and the deduplicated rejected scores with their ``reason``.

    Both are computed in one pass: valid labelled scores are aggregated, and only rejected rows keep their identifiers.
    """
    reason = (
        f"CASE WHEN ({IS_PROBABILITY}) IS NOT TRUE THEN 'invalid_score'"
        f" WHEN {LABEL} IS NULL THEN 'unlabelled_payment' END"
    )
    id_cols = [name for name in scores.columns if name not in (MODEL, "score")]
    validated = (
        deduplicate_scores(scores)
        .join(filter_valid_labels(labelled).select(KEY, LABEL), KEY, "left")
        .withColumn("reason", expr(reason))
        .withColumns(
            {name: expr(f"if(reason IS NULL, NULL, {name})") for name in id_cols}
        )
    )
    aggregated = stage(score_counts(validated, [MODEL, "reason", *id_cols]))
    counts = aggregated.filter("reason IS NULL").drop("reason", *id_cols)
    return counts, aggregated.filter("reason IS NOT NULL").select(
        *scores.columns, "reason"
    )


def confusion_counts(
    labelled_scores: DataFrame,
    groups: Sequence[str],
    *extra_aggs: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute tp, fp, fn, tn and any ``extra_aggs`` per group."""
    confusion_aggs = _confusion_sums(
        f"int({IS_LEGITIMATE})", f"int({IS_FRAUD})", threshold
    )
    return labelled_scores.groupBy(*groups).agg(
        *map(expr, [*confusion_aggs, *extra_aggs])
    )


def score_counts(labelled_scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute n_legit and n_fraud per group and distinct score, so even a very frequent score becomes one row."""
    return labelled_scores.groupBy(*groups, "score").agg(
        expr(f"count_if({IS_LEGITIMATE}) AS n_legit"),
        expr(f"count_if({IS_FRAUD}) AS n_fraud"),
    )


def ranking_counts(
    counts: DataFrame, groups: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute tp, fp, fn, tn, n_thresholds and the exact roc_auc per group from ``score_counts``.

    roc_auc is the fraction of fraud-legitimate pairs that are concordant (the fraud scores higher), with ties
    counting half; it is null if only one class is present. Pairs within a quantile slice are counted locally and
    pairs across slices are derived from the slice totals, so no task processes a whole group. Pair counts use
    doubles because they can overflow 64-bit integers.
    """

    def concordant_pairs_expr(
        legit: str, fraud: str, tie_credit: str, window: str
    ) -> str:
        return f"double({fraud}) * (sum({legit}) {window} - ({legit})) + {tie_credit} AS wins"

    slice_pairs = concordant_pairs_expr(
        "n_legit",
        "n_fraud",
        "0.5D * n_legit * n_fraud",
        over([*groups, SLICE], "score"),
    )
    slice_totals = (
        repartition_by_slice(with_quantile_slices(counts, "score"))
        .selectExpr("*", slice_pairs)
        .groupBy(*groups, SLICE)
        .agg(
            *map(expr, _confusion_sums("n_legit", "n_fraud", threshold)),
            expr("count(*) AS n_thresholds"),
            expr("sum(wins) AS inner_wins"),
        )
    )
    return (
        slice_totals.selectExpr(
            "*",
            concordant_pairs_expr(
                "fp + tn", "tp + fn", "inner_wins", over(groups, SLICE)
            ),
        )
        .groupBy(*groups)
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*COUNTS, "n_thresholds")
            ),
            expr(
                "try_divide(sum(wins), double(sum(tp + fn)) * sum(fp + tn)) AS roc_auc"
            ),
        )
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add class sizes, accuracy, precision, recall, f1, roc_auc_hard and recall_band from tp, fp, fn and tn."""
    return counts.selectExpr(
        "*",
        "tp + fp + fn + tn AS n",
        "fp + tn AS n_legit",
        "tp + fn AS n_fraud",
        f"{metrics.accuracy()} AS accuracy",
        f"{metrics.precision()} AS precision",
        f"{metrics.recall()} AS recall",
        f"{metrics.f1()} AS f1",
        f"{metrics.balanced_accuracy()} AS roc_auc_hard",
        f"{metrics.recall_band(metrics.recall())} AS recall_band",
    )


def with_recall_rank(
    model_metrics: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``model_rank``, where 1 is the highest recall and ties go to the smaller model_id.

    Expects one row per model, so the window size does not depend on the number of scores.
    """
    return model_metrics.withColumn(
        "model_rank",
        expr(f"row_number() {over(partition_cols, f'recall DESC, {MODEL}')}"),
    )


def compare_models(counts: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all counts and metrics, and rank the models within ``partition_cols``.

    ``counts`` is the output of ``score_counts``, grouped by model and any other columns.
    """
    groups = [
        name for name in counts.columns if name not in ("score", "n_legit", "n_fraud")
    ]
    return with_recall_rank(
        with_metrics(ranking_counts(counts, groups)), partition_cols
    )


def confusion_cells(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Unpivot each group's confusion matrix into four rows of actual, predicted and n, including zero counts."""
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    return counts.selectExpr(*groups, cells)


def class_report(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a five-row classification report per group: each class, accuracy, and macro and weighted averages."""
    n_legit = "(fp + tn)"
    n_fraud = "(tp + fn)"
    n = "(tp + fp + fn + tn)"
    legit = [
        metrics.precision("tn", "fn"),
        metrics.recall("tn", "fp"),
        metrics.f1("tn", "fn", "fp"),
    ]
    fraud = [metrics.precision(), metrics.recall(), metrics.f1()]
    rows = [
        ["'Legitimate'", *legit, n_legit],
        ["'Fraud'", *fraud, n_fraud],
        ["'accuracy'", "NULL", "NULL", metrics.accuracy(), n],
        ["'macro avg'", *(f"({a} + {b}) / 2" for a, b in zip(legit, fraud)), n],
        [
            "'weighted avg'",
            *(
                f"({a} * {n_legit} + {b} * {n_fraud}) / {n}"
                for a, b in zip(legit, fraud)
            ),
            n,
        ],
    ]
    cells = ", ".join(cell for row in rows for cell in row)
    return counts.selectExpr(
        *groups,
        f"stack({len(rows)}, {cells}) AS (report_row, precision, recall, f1, support)",
    )


def _confusion_sums(n_legit: str, n_fraud: str, threshold: float) -> list[str]:
    is_flagged = f"score > {double(threshold)}"
    return [
        f"sum(if({is_flagged}, {n_fraud}, 0)) AS tp",
        f"sum(if({is_flagged}, {n_legit}, 0)) AS fp",
        f"sum(if({is_flagged}, 0, {n_fraud})) AS fn",
        f"sum(if({is_flagged}, 0, {n_legit})) AS tn",
    ]
