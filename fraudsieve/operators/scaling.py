"""Feature standardisation using the mean and population standard deviation of a training set.

MLlib's ``StandardScaler`` divides by the sample standard deviation and can't skip missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    create_small_dataframe,
)
from fraudsieve.functions.values import array_of, double, finite_or_null, is_finite
from fraudsieve.operators.examples import feature_name_expr, explode_features
from fraudsieve.schema import VECTOR


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute n, n_skipped, mean, std, scale, min_value and max_value per feature, skipping non-finite values.

    ``scale`` is the population std, or 1 if the feature is constant or has no finite values. This is a single mergeable
    aggregation, so it also works on streams. Empty input gives an empty result; see ``fill_missing_statistics``.
    """
    moments = (
        explode_features(df)
        .withColumn("value", expr(finite_or_null("value")))
        .groupBy("position")
        .agg(
            expr("count(*) AS n_cells"),
            expr("count(value) AS n"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS std"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    return moments.selectExpr(
        f"{feature_name_expr(features)} AS feature",
        "position + 1 AS feature_no",
        "n",
        "n_cells - n AS n_skipped",
        "if(min_value = max_value, min_value, mean) AS mean",
        "if(min_value = max_value, 0D, std) AS std",
        "if(min_value < max_value AND std > 0, std, 1D) AS scale",
        "min_value",
        "max_value",
    )


def fill_missing_statistics(
    statistics: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a row with n = 0 and scale = 1 for each feature missing from the ``feature_statistics`` output."""
    all_features = create_small_dataframe(
        statistics.sparkSession,
        enumerate(features, 1),
        "feature_no int, feature string",
    )
    lookup = broadcast_if_small(statistics, len(features) * NARROW_ROW_BYTES)
    return all_features.join(lookup, ["feature", "feature_no"], "left").fillna(
        {"n": 0, "n_skipped": 0, "scale": 1}
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler: feature names in training order, with the mean and scale of each."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit on the ``features`` array of the training rows."""
        statistics = (
            feature_statistics(df, features)
            .select("feature", "mean", "scale")
            .collect()
        )
        stats_by_feature = {
            feature: (mean, scale) for feature, mean, scale in statistics
        }
        means, scales = zip(
            *(stats_by_feature.get(feature, (None, 1.0)) for feature in features)
        )
        return cls(tuple(features), means, scales)

    @classmethod
    def from_table(cls, statistics: DataFrame) -> Scaler:
        """Build a scaler from a table with one row per feature: feature_no, feature, mean and scale."""
        rows = sorted(
            statistics.select("feature_no", "feature", "mean", "scale").collect()
        )
        _, features, means, scales = zip(*rows)
        return cls(features, means, scales)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            range(1, len(self.features) + 1), self.features, self.means, self.scales
        )
        return create_small_dataframe(
            spark, rows, "feature_no int, feature string, mean double, scale double"
        )

    def scaled(self, fill_value: float | None = None) -> str:
        """Return SQL that scales ``features`` as (x - mean) / scale, using ``fill_value`` where x isn't finite."""
        means = array_of(map(double, self.means))
        scales = array_of(map(double, self.scales))
        value_expr = f"if({is_finite('x')}, (x - {means}[i]) / {scales}[i], {double(fill_value)})"
        return f"transform({VECTOR}, (x, i) -> {value_expr})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise the ``features`` array. Non-finite values become null."""
        return df.withColumn(VECTOR, expr(self.scaled()))


def feature_shift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure feature drift against the training set: n_new, mean_z, std_z and n_outside the training range.

    Returns one row per feature that has finite values in both datasets.
    """
    train_stats = feature_statistics(train_df, features).filter("n > 0")
    lookup = broadcast_if_small(train_stats, len(features) * NARROW_ROW_BYTES)
    return (
        explode_features(new_df)
        .filter(is_finite("value"))
        .join(lookup, expr("position + 1 = feature_no"))
        .groupBy("position")
        .agg(
            expr("count(*) AS n_new"),
            expr("avg((value - mean) / scale) AS mean_z"),
            expr("stddev_pop((value - mean) / scale) AS std_z"),
            expr("count_if(value < min_value OR value > max_value) AS n_outside"),
        )
        .selectExpr(f"{feature_name_expr(features)} AS feature", "* EXCEPT (position)")
    )
