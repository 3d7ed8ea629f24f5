import numpy as np
import pytest

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators.examples import feature_columns
from fraudsieve.operators.profiling import label_counts
from fraudsieve.plans import preparation
from fraudsieve.sources.tables import read_labelled

BY_CLASS = ["class_label"]


def make_payments_df(spark, amounts):
    return create_small_dataframe(
        spark,
        [(0, float(amount)) for amount in amounts],
        "class_label int, amount double",
    )


def test_high_cardinality_labels_are_ranked_across_slices(spark, as_if_large):
    labels = [1.0] * 5 + [0.0] * 2 + [i + 0.5 for i in range(300)] + [None] * 93
    counts_df = label_counts(
        create_small_dataframe(
            spark, [(label,) for label in labels], "class_label double"
        )
    )
    rows = counts_df.orderBy("class_rank").collect()
    assert [row.class_rank for row in rows] == list(range(1, 303))
    assert rows[:2] == [(1.0, "Fraud", 5, 1.25, 1), (0.0, "Legitimate", 2, 0.5, 2)]
    assert [row.class_label for row in rows[2:]] == labels[7:307]


def test_string_feature_column_is_rejected(spark):
    with pytest.raises(InputError, match="merchant"):
        feature_columns(
            create_small_dataframe(
                spark, [], "txn_id bigint, merchant string, amount double"
            )
        )


@pytest.mark.parametrize("column", ["amount", "class_label"])
@pytest.mark.parametrize("job", [preparation.training_rejects])
def test_error_names_missing_column(spark, odd_dir, tmp_path, job, column):
    read_labelled(spark, odd_dir).drop(column).write.parquet(
        f"{tmp_path}/card_txns.parquet"
    )
    with pytest.raises(InputError, match=column):
        job(spark, str(tmp_path))
