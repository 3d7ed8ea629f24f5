"""Scoring of new payments. All transformations are shuffle-free and support both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudsieve.functions.metrics import verdict
from fraudsieve.functions.values import (
    all_finite,
    finite_or_null,
    non_finite_columns,
    quoted,
)
from fraudsieve.operators.examples import with_feature_vector
from fraudsieve.operators.linear_model import LinearModel
from fraudsieve.operators.tree_model import TreeModel
from fraudsieve.schema import AMOUNT

# Both model types expose ``name``, ``features`` (in training order) and ``score``.
FraudModel = LinearModel | TreeModel


def score_payments(
    payments: DataFrame, model: FraudModel, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return each payment's ``passthrough_columns``, amount (null unless finite), probability and prediction.

    Features are matched by name, in any column order. The probability is null for payments with missing features.
    """
    with_amount = payments.withColumn(
        "shown_amount", expr(finite_or_null(f"double({AMOUNT})"))
    )
    scored = model.score(with_feature_vector(with_amount, model.features))
    return scored.selectExpr(
        *passthrough_columns, f"shown_amount AS {AMOUNT}", "probability", "prediction"
    )


def with_verdict(scored: DataFrame) -> DataFrame:
    """Replace ``prediction`` with a ``verdict`` column: FRAUD, LEGITIMATE or REJECTED."""
    return scored.selectExpr(
        "* EXCEPT (prediction)", f"{verdict('prediction')} AS verdict"
    )


def rejected_payments(payments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the full rows of payments that can't be scored, listing their invalid features in ``bad_columns``."""
    is_invalid, bad_columns = invalid_feature_exprs(features)
    return payments.filter(is_invalid).withColumn("bad_columns", expr(bad_columns))


def invalid_feature_exprs(features: Sequence[str]) -> tuple[str, str]:
    """Return a SQL predicate for payments that can't be scored, and an expression listing their invalid features."""
    return (
        f"NOT {all_finite(map(quoted, features))}",
        f"array_join({non_finite_columns(features)}, ',')",
    )
