"""Convert payments to training examples with the columns ``txn_id``, ``features`` and ``class_label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from fraudsieve.errors import InputError
from fraudsieve.frames import require_columns
from fraudsieve.functions.values import (
    HAS_CLASS,
    all_finite,
    array_of,
    elements,
    non_finite_columns,
    quoted,
    text,
)
from fraudsieve.schema import METADATA_COLUMNS, CLASSES, KEY, LABEL, VECTOR


def feature_columns(payments: DataFrame) -> list[str]:
    """Return all column names except the label and metadata columns, in schema order."""
    fields = [
        field
        for field in payments.schema
        if field.name not in (*METADATA_COLUMNS, LABEL)
    ]
    non_numeric = [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric:
        raise InputError(
            f"Features must be numeric; drop or encode the column(s) {', '.join(non_numeric)}."
        )
    return [field.name for field in fields]


def with_feature_vector(payments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single ``features`` array, in the given order."""
    require_columns(payments, features, "The table of payments")
    other_cols = [quoted(name) for name in payments.columns if name not in features]
    vector = array_of(f"double({quoted(name)})" for name in features)
    return payments.selectExpr(*other_cols, f"{vector} AS {VECTOR}")


def with_named_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one column per feature, placed after all other columns."""
    other_cols = [quoted(name) for name in df.columns if name != VECTOR]
    feature_exprs = (
        f"{value} AS {quoted(name)}"
        for value, name in zip(elements(len(features)), features)
    )
    return df.selectExpr(*other_cols, *feature_exprs)


def explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` into one row per element, with ``keep_cols``, a zero-based position and the value."""
    return df.selectExpr(*keep_cols, f"posexplode({VECTOR}) AS (position, value)")


def feature_name_expr(features: Sequence[str]) -> str:
    """Return a SQL expression that maps the position from ``explode_features`` to its feature name."""
    return f"{array_of(map(text, features))}[position]"


def to_examples(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert rows with a label of 0 or 1 and only finite features to examples. No values are imputed."""
    valid_rows = with_feature_vector(labelled.filter(_is_usable(features)), features)
    return valid_rows.selectExpr(KEY, VECTOR, f"int({LABEL}) AS {LABEL}")


def rejected_rows(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows that ``to_examples`` drops, with all their columns plus n_bad, bad_columns and reason."""
    bad_cols = f"concat({non_finite_columns(features)}, if({HAS_CLASS}, array(), array({text(LABEL)})))"
    return labelled.filter(f"({_is_usable(features)}) IS NOT TRUE").selectExpr(
        "*",
        f"size({bad_cols}) AS n_bad",
        f"array_join({bad_cols}, ',') AS bad_columns",
        f"if({HAS_CLASS}, 'bad_feature', 'bad_label') AS reason",
    )


def count_classes(examples: DataFrame) -> dict[int, int]:
    """Count the examples in each class, returning 0 for a missing class."""
    counts = examples.selectExpr(
        *(f"count_if({LABEL} = {label})" for label in CLASSES)
    ).first()
    return dict(zip(CLASSES, counts))


def _is_usable(features: Sequence[str]) -> str:
    return f"{HAS_CLASS} AND {all_finite(map(quoted, features))}"
