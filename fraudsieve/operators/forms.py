"""Convert payments submitted through a form to feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsieve.functions.values import array_of, double, finite_or_null, text
from fraudsieve.schema import AMOUNT_FIELD, CARD_FEATURES, CARD_FIELDS, VECTOR

# The value the form shows for a field that has not been filled in.
DEFAULT_VALUE = 0.0


def form_fields(features: Sequence[str]) -> list[str]:
    """Map features to form field names: V1..V28 and Amount for card features, otherwise the feature name.

    Models trained on uploaded files already use the form's field names.
    """
    field_by_feature = (
        {} if AMOUNT_FIELD in features else dict(zip(CARD_FEATURES, CARD_FIELDS))
    )
    return [field_by_feature.get(name, name) for name in features]


def align_entries(
    requests: DataFrame, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Add a ``features`` array to a batch or streaming DataFrame by looking up ``fields`` in its ``entries``.

    Each field takes the last entry whose name matches exactly. Non-finite values become null, and missing fields
    get the default. Also adds ``n_defaulted``, the number of missing fields, and ``n_ignored``, the number of
    entries that match no field.
    """
    field_literals = list(map(text, fields))
    newest_first = requests.selectExpr(
        "*",
        "reverse(coalesce(entries.field_name, array())) AS entered_names",
        # Prepend the default: array_position is 1-based and returns 0 for a missing name.
        f"concat(array({double(DEFAULT_VALUE)}), reverse(coalesce(entries.field_value, array()))) AS offered",
    )
    field_values = array_of(
        f"offered[int(array_position(entered_names, {name}))]"
        for name in field_literals
    )
    # Exploding a single-element array stops Spark from re-evaluating the lookup in every downstream filter.
    return newest_first.selectExpr(
        *requests.columns,
        f"explode(array(transform({field_values}, x -> {finite_or_null('x')}))) AS {VECTOR}",
        f"size(array_except({array_of(field_literals)}, entered_names)) AS n_defaulted",
        f"size(filter(entered_names, name -> (name IN ({', '.join(field_literals)})) IS NOT TRUE)) AS n_ignored",
    )
