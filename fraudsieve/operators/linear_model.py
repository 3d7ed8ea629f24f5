"""A scaler and logistic model, stored as a table of terms and scored with a single compiled SQL expression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import isfinite

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.functions.metrics import prediction
from fraudsieve.functions.values import all_finite, double, elements
from fraudsieve.operators.scaling import Scaler
from fraudsieve.schema import TABLE_SCHEMAS

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic model. ``converged`` is whether the solver reached its tolerance, or None if loaded."""

    name: str
    scaler: Scaler
    weights: tuple[float, ...]
    intercept: float
    converged: bool | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @classmethod
    def from_terms(
        cls, name: str, terms_df: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Load a model from (term, center, spread, weight) rows: one per feature and one for the intercept."""
        expected = Counter([*features, INTERCEPT])
        # Collecting twice the expected row count is enough to detect and report any mismatch.
        rows = terms_df.select("term", "center", "spread", "weight").take(
            2 * len(expected)
        )
        actual = Counter(row.term for row in rows)
        if actual != expected:
            raise InputError(
                "The saved terms don't match the features."
                f" Absent: {list(expected - actual)}. Unknown or repeated: {list(actual - expected)}."
            )
        for row in rows:
            if (
                not all(value is not None and isfinite(value) for value in row[1:])
                or row.spread <= 0
            ):
                raise InputError(
                    f"The saved term {row.term} needs finite numbers and a spread above 0."
                )
        rows_by_term = {row.term: row for row in rows}
        _, means, scales, weights = zip(
            *(rows_by_term[feature] for feature in features)
        )
        intercept_row = rows_by_term[INTERCEPT]
        intercept = (
            intercept_row.weight * (1 - intercept_row.center) / intercept_row.spread
        )
        return cls(name, Scaler(tuple(features), means, scales), weights, intercept)

    def to_terms(self, spark: SparkSession) -> DataFrame:
        if INTERCEPT in self.features:
            raise InputError(
                f"A table of terms can't hold a feature named {INTERCEPT}; rename that column."
            )
        rows = [
            *zip(self.features, self.scaler.means, self.scaler.scales, self.weights)
        ]
        rows.append((INTERCEPT, 0.0, 1.0, self.intercept))
        return create_small_dataframe(spark, rows, TABLE_SCHEMAS["scorer_terms"])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``prediction`` to a batch or stream with unscaled ``features``.

        All three columns are null if any feature is not finite.
        """
        values = elements(len(self.features))
        term_exprs = [
            f"{double(weight / scale)} * ({value} - {double(mean)})"
            for value, mean, scale, weight in zip(
                values, self.scaler.means, self.scaler.scales, self.weights
            )
        ]
        log_odds = f"if({all_finite(values)}, {' + '.join([*term_exprs, double(self.intercept)])}, NULL)"
        return df.selectExpr("*", f"{log_odds} AS log_odds").selectExpr(
            "*",
            "1 / (1 + exp(-log_odds)) AS probability",
            f"{prediction('log_odds', 0)} AS prediction",
        )
