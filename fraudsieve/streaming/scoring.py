"""Streaming jobs that score payments as they arrive.

Each job reads its source once, with one state store, and appends to ``<output>/scored``. That folder holds two
partitions, ``table=verdicts`` and ``table=rejected``, which are committed atomically. ``read_verdicts`` and
``read_rejected`` read the committed data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.operators.forms import align_entries, form_fields
from fraudsieve.operators.learners import SMOTE_FOREST
from fraudsieve.operators.scoring import (
    FraudModel,
    invalid_feature_exprs,
    score_payments,
    with_verdict,
)
from fraudsieve.operators.training import MAX_FIT_ROWS, TrainingData, fit_models
from fraudsieve.plans.preparation import read_training_data, read_uploaded_training_data
from fraudsieve.plans.saved_models import load_model, load_active_model, save_model
from fraudsieve.schema import AMOUNT, AMOUNT_FIELD, DEFAULT_SEED, KEY, VECTOR
from fraudsieve.sources.tables import stream_table
from fraudsieve.storage.releases import Release, find_release, publish
from fraudsieve.storage.scratch import temporary_tables
from fraudsieve.streaming.repeats import deduplicate_stream
from fraudsieve.streaming.runner import StreamJob

_SCORED = "scored"


def score_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
    interval: float | None = None,
) -> DataFrame:
    """Score each incoming payment once with a saved model, appending verdicts and rejected payments.

    The model is ``scorer_terms``, or the one that a training job saved in ``model_dir``.
    """
    incoming_df = stream_table(spark, data_dir, "incoming_txns")
    model = load_active_model(spark, data_dir, model_dir, incoming_df)
    is_invalid, invalid_columns = invalid_feature_exprs(model.features)
    validated_df = incoming_df.selectExpr(
        "*",
        f"if({is_invalid}, struct(*, {invalid_columns} AS bad_columns), NULL) AS rejected",
    )
    scored_df = with_verdict(
        score_payments(validated_df, model, ["rejected", KEY, "received_at"])
    )
    return _append_deduplicated(StreamJob(spark, output, interval), scored_df, KEY)


def live_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    neighbor_recall: float | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
    interval: float | None = None,
) -> DataFrame:
    """Score each form request once with the SMOTE random forest, appending verdicts and rejected requests.

    Uses the model that a training job saved in ``model_dir``, if given. Otherwise the first run trains the
    forest and saves it in ``<output>/forest``, and restarts reuse it.
    """
    job = StreamJob(spark, output, interval)
    if model_dir:
        model = load_model(spark, model_dir)
    else:
        model = _load_or_train_forest(
            job,
            lambda _: read_training_data(
                spark, data_dir, seed, neighbor_recall, max_fit_rows
            ),
        )
    return _score_requests(job, data_dir, model, form_fields(model.features)).drop(
        "n_features"
    )


def upload_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    neighbor_recall: float | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
    interval: float | None = None,
) -> DataFrame:
    """Train the SMOTE random forest on the uploaded files, then use it to score each form request once.

    The form fields are the columns common to all accepted files. The first run saves the model, the rejected
    files and the invalid lines in ``<output>/forest``, and restarts reuse the saved model.
    """

    def load_training_data(release: Release) -> TrainingData:
        return read_uploaded_training_data(
            release, data_dir, seed, neighbor_recall, max_fit_rows
        )

    job = StreamJob(spark, output, interval)
    model = _load_or_train_forest(job, load_training_data)
    return _score_requests(job, data_dir, model, model.features)


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Return one verdict per payment or request processed by a scoring stream, including rejected ones."""
    return _select_verdicts(spark.read.parquet(f"{output}/{_SCORED}"))


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated payments or requests that a stream could not score, with all input columns."""
    return (
        spark.read.parquet(f"{output}/{_SCORED}")
        .filter("table = 'rejected'")
        .select("rejected.*")
    )


def _select_verdicts(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("table = 'verdicts'").drop("table", "rejected")


def _append_deduplicated(job: StreamJob, scored_df: DataFrame, key: str) -> DataFrame:
    """Append the deduplicated stream and return its verdicts. ``rejected`` is the input row if unscored, else null."""
    partition_expr = "explode(if(rejected IS NULL, array('verdicts'), array('verdicts', 'rejected'))) AS table"
    routed_df = deduplicate_stream(scored_df, [key]).selectExpr("*", partition_expr)
    output_df = routed_df.selectExpr(
        "* EXCEPT (rejected)", "if(table = 'rejected', rejected, NULL) AS rejected"
    )
    with job:
        job.append(_SCORED, output_df, "table")
    return _select_verdicts(
        job.spark.read.schema(output_df.schema).parquet(job.path(_SCORED))
    )


def _score_requests(
    job: StreamJob, data_dir: str, model: FraudModel, fields: Sequence[str]
) -> DataFrame:
    requests_df = stream_table(job.spark, data_dir, "form_requests")
    scored_df = with_verdict(
        model.score(align_entries(requests_df, fields))
    ).selectExpr(
        "request_id",
        f"{len(fields)} AS n_features",
        f"{VECTOR}[{fields.index(AMOUNT_FIELD)}] AS {AMOUNT}",
        "n_defaulted",
        "probability IS NOT NULL AS scored",
        "probability",
        "verdict",
        f"if(probability IS NULL, struct({', '.join(requests_df.columns)}), NULL) AS rejected",
    )
    return _append_deduplicated(job, scored_df, "request_id")


def _load_or_train_forest(
    job: StreamJob, load_training_data: Callable[[Release], TrainingData]
) -> FraudModel:
    """Load the job's random forest, training and saving it on the first run."""
    if find_release(job.spark, job.path("forest")) is None:
        with temporary_tables(), publish(job.spark, job.path("forest")) as release:
            save_model(
                release, *fit_models(load_training_data(release), [SMOTE_FOREST])
            )
    return load_model(job.spark, job.path("forest"))


JOBS = (score_stream, live_form_scoring, upload_form_scoring)
