import pytest

from fraudsieve.errors import InputError
from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators.linear_model import LinearModel
from fraudsieve.operators.scoring import score_payments, with_verdict
from fraudsieve.schema import TABLE_SCHEMAS
from tests.support import INF, NAN

TERMS = [
    ("amount", 10.0, 2.0, 1.0),
    ("intercept", 0.0, 1.0, -1.0),
    ("v1", 0.0, 1.0, 0.0),
]


def make_scorer(spark, terms):
    return LinearModel.from_terms(
        "saved",
        create_small_dataframe(spark, terms, TABLE_SCHEMAS["scorer_terms"]),
        ["v1", "amount"],
    )


def test_verdicts_for_threshold_extreme_and_incomplete_inputs(spark):
    rows = [
        (12.0, 0.0),
        (12.001, 0.0),
        (-1e300, 0.0),
        (1e300, 0.0),
        (1.0, INF),
        (1.0, None),
        (NAN, 0.0),
    ]
    payments_df = create_small_dataframe(spark, rows, "amount double, v1 double")
    assert with_verdict(
        score_payments(payments_df, make_scorer(spark, TERMS), [])
    ).collect() == [
        (12.0, 0.5, "LEGITIMATE"),
        (12.001, pytest.approx(0.500125), "FRAUD"),
        (-1e300, 0.0, "LEGITIMATE"),
        (1e300, 1.0, "FRAUD"),
        (1.0, None, "REJECTED"),
        (1.0, None, "REJECTED"),
        (None, None, "REJECTED"),
    ]


@pytest.mark.parametrize(
    ("terms", "message"),
    [
        (TERMS[:2], r"Absent: \['v1'\]"),
        ([*TERMS, ("v9", 0.0, 1.0, 1.0)], r"repeated: \['v9'\]"),
        ([*TERMS, TERMS[0]], r"repeated: \['amount'\]"),
        ([*TERMS[:2], ("v1", 0.0, 0.0, 1.0)], "spread above 0"),
        ([*TERMS[:2], ("v1", 0.0, 1.0, NAN)], "finite numbers"),
    ],
)
def test_invalid_model_terms_are_rejected(spark, terms, message):
    with pytest.raises(InputError, match=message):
        make_scorer(spark, terms)


def test_scoring_raises_on_missing_feature_column(spark):
    with pytest.raises(InputError, match="v1"):
        score_payments(
            create_small_dataframe(spark, [], "amount double"),
            make_scorer(spark, TERMS),
            [],
        )
