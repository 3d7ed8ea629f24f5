"""Jobs that prepare labelled payments for training: validation, splitting, scaling and class balancing."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fraudsieve.frames import create_small_dataframe
from fraudsieve.functions.metrics import percentage
from fraudsieve.operators import smote, splitting
from fraudsieve.operators.examples import (
    count_classes,
    feature_columns,
    to_examples,
    rejected_rows,
    with_named_features,
    with_feature_vector,
)
from fraudsieve.operators.neighbors import (
    APPROXIMATE,
    EXACT,
    NeighborSearch,
    nearest_neighbors,
)
from fraudsieve.operators.scaling import (
    Scaler,
    feature_shift,
    feature_statistics,
    fill_missing_statistics,
)
from fraudsieve.operators.splitting import TEST_SHARE
from fraudsieve.operators.training import MAX_FIT_ROWS, TrainingData, balance_table
from fraudsieve.operators.uploads import (
    common_features,
    examples_from_lines,
    refused_files,
)
from fraudsieve.parallel import run_concurrently
from fraudsieve.schema import DEFAULT_SEED, FRAUD, KEY, LABEL, LEGITIMATE, VECTOR
from fraudsieve.sources.tables import read_incoming, read_labelled
from fraudsieve.sources.uploads import read_uploads
from fraudsieve.storage.releases import Release, publish
from fraudsieve.storage.scratch import stage, temporary_tables


class StandardisedSet(NamedTuple):
    """All valid labelled payments as a single training set, standardised by a scaler fitted on the same rows."""

    rows: DataFrame
    class_sizes: dict[int, int]
    scaler: Scaler


def read_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the valid labelled payments as examples, along with the feature names."""
    labelled = read_labelled(spark, data_dir)
    features = feature_columns(labelled)
    return to_examples(labelled, features), features


def read_standardised(spark: SparkSession, data_dir: str) -> StandardisedSet:
    examples, features = read_examples(spark, data_dir)
    scaler, class_sizes = run_concurrently(
        spark,
        [partial(Scaler.fit, examples, features), partial(count_classes, examples)],
    )
    return StandardisedSet(scaler.transform(examples), class_sizes, scaler)


def read_training_data(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    neighbor_recall: float | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> TrainingData:
    return TrainingData.from_payments(
        read_labelled(spark, data_dir), seed, neighbor_recall, max_fit_rows
    )


def read_uploaded_training_data(
    release: Release,
    data_dir: str,
    seed: int,
    neighbor_recall: float | None,
    max_fit_rows: int,
) -> TrainingData:
    """Build training data from the columns common to all accepted uploads.

    Rejected files and invalid lines are written to ``release``.
    """
    files, lines = read_uploads(release.spark, data_dir)
    features = common_features(files)
    examples, invalid_lines = examples_from_lines(lines, files, features)
    release.write_all(refused_files=refused_files(files), quarantine=invalid_lines)
    return TrainingData.from_examples(
        examples, features, seed, neighbor_recall, max_fit_rows
    )


def training_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine labelled payments that fail training validation and list their invalid columns."""
    labelled = read_labelled(spark, data_dir)
    with publish(spark, output) as release:
        quarantined = release.write(
            "quarantine", rejected_rows(labelled, feature_columns(labelled))
        )
    return quarantined.select(KEY, "n_bad", "bad_columns", "reason")


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid payment as an ordered feature vector and an integer class label."""
    return read_examples(spark, data_dir)[0]


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Randomly split the valid payments into training and test sets, with exact counts per class."""
    split_df, _ = splitting.stratified_split(
        feature_label_projection(spark, data_dir), seed, test_share
    )
    return split_df.drop(VECTOR)


def stable_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Split the valid payments by hash, so assignments stay stable as the table grows. Split sizes are approximate."""
    return splitting.hash_split(
        feature_label_projection(spark, data_dir), seed, test_share
    ).drop(VECTOR)


def split_summary(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return the row count, class counts and fraud percentage of the stratified training and test sets."""
    sizes = splitting.split_sizes(
        count_classes(feature_label_projection(spark, data_dir)), test_share
    )
    split_counts = {"train": sizes.train, "test": sizes.test}
    rows = [
        (name, sum(counts.values()), counts[LEGITIMATE], counts[FRAUD])
        for name, counts in split_counts.items()
    ]
    summary = create_small_dataframe(
        spark, rows, "split string, n_rows bigint, n_legit bigint, n_fraud bigint"
    )
    return summary.withColumn("fraud_pct", expr(percentage("n_fraud", "n_rows")))


def scaler_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the scaler on all labelled payments and save it. ``Scaler.from_table`` loads the saved table."""
    labelled = read_labelled(spark, data_dir)
    features = feature_columns(labelled)
    statistics = fill_missing_statistics(
        feature_statistics(with_feature_vector(labelled, features), features), features
    )
    with publish(spark, output) as release:
        return release.write("scaler", statistics).select(
            "feature", "feature_no", "n", "mean", "std", "scale"
        )


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise labelled and incoming payments using a scaler fitted on the labelled data."""
    train_df, incoming_df, features = _read_training_and_incoming(spark, data_dir)
    combined = train_df.selectExpr("'train' AS origin", "*").unionByName(
        incoming_df.selectExpr("'new' AS origin", "*")
    )
    return with_named_features(
        Scaler.fit(train_df, features).transform(combined), features
    )


def incoming_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of incoming payments relative to the training scaler."""
    return feature_shift(*_read_training_and_incoming(spark, data_dir))


def minority_knn(spark: SparkSession, data_dir: str, *, k: int = EXACT.k) -> DataFrame:
    """Find the exact k nearest neighbours within the minority class, using standardised features."""
    return _minority_neighbors(read_standardised(spark, data_dir), NeighborSearch(k))


def minority_knn_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EXACT.k,
    recall: float = APPROXIMATE.recall,
) -> DataFrame:
    """Find approximate nearest neighbours within the minority class, with the search bounded by the target recall."""
    return _minority_neighbors(
        read_standardised(spark, data_dir), NeighborSearch(k, recall)
    )


def smote_synthesize(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate SMOTE samples to balance the classes, each traceable to the two payments it is interpolated from."""
    return _synthetic_rows(read_standardised(spark, data_dir), seed, EXACT)


def smote_synthesize_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    recall: float = APPROXIMATE.recall,
) -> DataFrame:
    """Generate SMOTE samples from approximate neighbours, for a minority class too large for exact search."""
    return _synthetic_rows(
        read_standardised(spark, data_dir), seed, NeighborSearch(recall=recall)
    )


def smote_resample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all valid payments, standardised, plus enough SMOTE samples to balance the classes."""
    scaled_df, class_sizes, scaler = read_standardised(spark, data_dir)
    return with_named_features(
        smote.resample(scaled_df, class_sizes, len(scaler.features), seed),
        scaler.features,
    )


def smote_balance(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Count the training rows of each class before and after oversampling."""
    class_sizes = count_classes(feature_label_projection(spark, data_dir))
    return balance_table(spark, splitting.split_sizes(class_sizes, test_share))


@temporary_tables()
def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    neighbor_recall: float | None = None,
) -> DataFrame:
    """Write scaled training and test sets and return their union. Only the training set is oversampled."""
    labelled = read_labelled(spark, data_dir)
    data = TrainingData.from_payments(labelled, seed, neighbor_recall)
    features = data.scaler.features

    def to_output_schema(df: DataFrame, split: str) -> DataFrame:
        split_df = df.selectExpr(
            "is_synthetic",
            "row_id",
            f"'{split}' AS split",
            "* EXCEPT (is_synthetic, row_id)",
        )
        return with_named_features(split_df, features)

    with publish(spark, output) as release:
        saved_tables = release.write_all(
            train=to_output_schema(data.training_rows(balanced=True), "train"),
            test=to_output_schema(
                smote.as_real_rows(data.scaler.transform(data.test_rows())), "test"
            ),
            scaler=data.scaler.to_table(spark),
            quarantine=rejected_rows(labelled, features),
        )
    return saved_tables["train"].unionByName(saved_tables["test"])


def _read_training_and_incoming(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return feature vectors for all labelled payments and deduplicated incoming payments, plus the feature names."""
    labelled = read_labelled(spark, data_dir)
    features = feature_columns(labelled)
    incoming = read_incoming(spark, data_dir)
    train_vectors, new_vectors = (
        with_feature_vector(df, features).select(KEY, VECTOR)
        for df in (labelled, incoming)
    )
    return train_vectors, new_vectors.dropDuplicates([KEY]), features


def _minority_neighbors(
    standardised: StandardisedSet, search: NeighborSearch
) -> DataFrame:
    minority = standardised.rows.filter(
        col(LABEL) == smote.minority_class(standardised.class_sizes)
    )
    return nearest_neighbors(stage(minority.select(KEY, VECTOR)), search)


def _synthetic_rows(
    standardised: StandardisedSet, seed: int, search: NeighborSearch
) -> DataFrame:
    scaled_df, class_sizes, scaler = standardised
    samples = smote.synthesize(
        scaled_df, class_sizes, len(scaler.features), seed, search
    )
    return with_named_features(samples, scaler.features)


JOBS = (
    training_rejects,
    feature_label_projection,
    stratified_split,
    stable_holdout_split,
    split_summary,
    scaler_fit,
    scaler_transform,
    incoming_feature_shift,
    minority_knn,
    minority_knn_approx,
    smote_synthesize,
    smote_synthesize_approx,
    smote_resample,
    smote_balance,
    prepare_training_data,
)
