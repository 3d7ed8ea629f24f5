"""Streaming metrics that are updated as payments, scores and outcomes arrive.

Verdicts come from ``scorer_terms``, or from the model that a training job saved in ``model_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType

from fraudsieve.frames import filter_by_key_ranges
from fraudsieve.functions.metrics import verdict
from fraudsieve.operators import outcomes
from fraudsieve.operators.evaluation import (
    COUNTS,
    IS_PROBABILITY,
    confusion_counts,
    with_metrics,
)
from fraudsieve.operators.examples import with_feature_vector
from fraudsieve.operators.profiling import filter_valid_labels
from fraudsieve.operators.scaling import feature_statistics, fill_missing_statistics
from fraudsieve.operators.scoring import score_payments
from fraudsieve.plans.saved_models import load_active_model
from fraudsieve.schema import AMOUNT, CARD_FEATURES, KEY, LABEL, MODEL
from fraudsieve.sources.tables import read_labelled, stream_table
from fraudsieve.storage.keyed_table import KeyedTable
from fraudsieve.streaming.repeats import deduplicate_stream
from fraudsieve.streaming.runner import StreamJob

# Built from timestamp fields because date_trunc uses the session time zone and is affected by DST gaps.
_HOUR_START_EXPR = "make_timestamp_ntz(year(paid_at), month(paid_at), day(paid_at), hour(paid_at), 0, 0)"

_METRICS_COLUMNS = (
    f"{MODEL} bigint, n bigint, tp bigint, fp bigint, fn bigint, tn bigint,"
    " accuracy double, precision double, recall double, f1 double, last_batch bigint"
)


def stream_hourly_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
    interval: float | None = None,
) -> DataFrame:
    """Aggregate payment counts, alert counts and flagged amounts by payment hour, including late arrivals."""
    scored_df = _score_incoming_payments(
        spark, data_dir, model_dir, [KEY, "txn_time", "received_at"]
    )
    hourly_df = (
        deduplicate_stream(scored_df.drop("probability"), [KEY])
        .withColumn("paid_at", coalesce("txn_time", "received_at"))
        .groupBy(expr(f"{_HOUR_START_EXPR} AS hour_start"))
        .agg(
            expr("count(*) AS n_txns"),
            expr("count_if(prediction IS NULL) AS n_rejected"),
            expr("count_if(prediction = 1) AS n_flagged"),
            expr(f"sum(if(prediction = 1, {AMOUNT}, 0)) AS flagged_amount"),
            expr("count_if(received_at > txn_time + INTERVAL 1 HOUR) AS n_late"),
        )
    )
    with StreamJob(spark, output, interval) as job:
        table = job.upsert("hours", hourly_df, ["hour_start"])
    return table.read()


def stream_verdict_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
    interval: float | None = None,
) -> DataFrame:
    """Match live verdicts with delayed ground-truth labels to determine which alerts were correct.

    The two streams are unioned and aggregated by payment. Unlike a stream-stream join, this keeps one small state
    row per payment, lets either side arrive first and lets a correction update a row that was already written.
    """
    payments_df = _score_incoming_payments(
        spark, data_dir, model_dir, [KEY]
    ).selectExpr(KEY, "true AS arrived", "prediction")
    matched_df = (
        payments_df.unionByName(
            stream_table(spark, data_dir, "txn_outcomes"), allowMissingColumns=True
        )
        .groupBy(KEY)
        .agg(
            expr("max(arrived) AS arrived"),
            expr("max(prediction) AS prediction"),
            *outcomes.latest_report_aggregates(),
        )
        .filter("arrived")
        .selectExpr(
            KEY,
            f"{verdict('prediction')} AS verdict",
            f"{outcomes.OUTCOME_EXPR} AS outcome",
            f"prediction = {outcomes.OUTCOME_EXPR} AS is_right",
        )
    )
    with StreamJob(spark, output, interval) as job:
        table = job.upsert("verdict_outcomes", matched_df, [KEY])
    return table.read()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    interval: float | None = None,
) -> DataFrame:
    """Incrementally update each model's confusion counts and metrics as its scores are logged.

    A stream-static join would shuffle every label in every micro-batch. Instead, each batch of new scores
    reads only the labels in its key ranges, and its counts are added to the stored totals.
    """
    job = StreamJob(spark, output, interval)
    table = KeyedTable(
        spark, job.path("model_metrics"), [MODEL], StructType.fromDDL(_METRICS_COLUMNS)
    )
    labels_df = filter_valid_labels(read_labelled(spark, data_dir)).select(KEY, LABEL)

    def upsert_batch_metrics(batch_df: DataFrame, batch_id: int) -> None:
        try:
            labelled_df = batch_df.persist().join(
                filter_by_key_ranges(labels_df, batch_df, KEY), KEY
            )
            totals_df = _merge_batch_counts(
                table.read(), confusion_counts(labelled_df, [MODEL]), batch_id
            )
            table.upsert(
                with_metrics(totals_df).select(*table.schema.names), change_no=batch_id
            )
        finally:
            batch_df.unpersist()

    scores_df = (
        stream_table(spark, data_dir, "model_scores")
        .filter(IS_PROBABILITY)
        .select(KEY, MODEL, "score")
    )
    with job:
        job.start(
            "model_metrics",
            deduplicate_stream(scores_df, [KEY, MODEL]).writeStream.foreachBatch(
                upsert_batch_metrics
            ),
        )
    return table.read().drop("last_batch")


def stream_scaler_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    interval: float | None = None,
) -> DataFrame:
    """Incrementally update the scaler statistics as labelled payments arrive, reading each payment once."""
    features_df = with_feature_vector(
        stream_table(spark, data_dir, "card_txns"), CARD_FEATURES
    )
    with StreamJob(spark, output, interval) as job:
        table = job.upsert(
            "scaler", feature_statistics(features_df, CARD_FEATURES), ["feature"]
        )
    statistics_df = fill_missing_statistics(table.read(), CARD_FEATURES)
    return statistics_df.select("feature", "n", "n_skipped", "mean", "std", "scale")


def _score_incoming_payments(
    spark: SparkSession, data_dir: str, model_dir: str | None, keep: list[str]
) -> DataFrame:
    incoming_df = stream_table(spark, data_dir, "incoming_txns")
    return score_payments(
        incoming_df, load_active_model(spark, data_dir, model_dir, incoming_df), keep
    )


def _merge_batch_counts(
    stored_df: DataFrame, batch_counts_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add the batch's counts to each model's totals idempotently: rows updated by a failed attempt are unchanged."""
    pending_df = batch_counts_df.join(
        stored_df.filter(f"last_batch = {batch_id}"), MODEL, "left_anti"
    )
    return (
        pending_df.unionByName(stored_df.select(MODEL, *COUNTS))
        .groupBy(MODEL)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in COUNTS),
            expr(f"{batch_id}L AS last_batch"),
        )
    )


JOBS = (
    stream_hourly_verdicts,
    stream_verdict_outcomes,
    stream_model_metrics,
    stream_scaler_fit,
)
