from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.errors import InputError
from fraudsieve.operators.splitting import split_sizes, hash_split, stratified_split
from fraudsieve.plans import preparation
from tests.support import collect_sorted_rows, load_valid_payments


def make_labelled_ids_df(spark, n_rows, n_fraud):
    return spark.range(n_rows).selectExpr(
        "id AS txn_id", f"int(id < {n_fraud}) AS class_label"
    )


@pytest.mark.parametrize(
    ("sizes", "train"),
    [
        ((8, 3), (6, 2)),
        ((9_900, 100), (7_920, 80)),
        ((2, 2), (2, 1)),
        ((0, 0), (0, 0)),
        ((0, 7), (0, 5)),
    ],
)
def test_split_sizes_use_largest_remainder_method(sizes, train):
    assert tuple(split_sizes(dict(enumerate(sizes))).train.values()) == train


@settings(database=None, deadline=None)
@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_split_sizes_are_exact_for_any_row_count(n_legit, n_fraud):
    n_rows = n_legit + n_fraud
    sizes = split_sizes({0: n_legit, 1: n_fraud})
    assert sum(sizes.train.values()) == 4 * n_rows // 5
    assert sizes.train[1] + sizes.test[1] == n_fraud
    assert 2 * abs(sizes.train[1] * n_rows - n_fraud * (4 * n_rows // 5)) <= n_rows


@pytest.mark.parametrize(
    ("n_rows", "n_fraud"), [(0, 0), (2, 0), (11, 3), (300_007, 2_999)]
)
def test_stratified_split_matches_target_sizes_exactly(spark, n_rows, n_fraud):
    split_df, sizes = stratified_split(make_labelled_ids_df(spark, n_rows, n_fraud))
    assert sizes == split_sizes({0: n_rows - n_fraud, 1: n_fraud})
    actual_counts = Counter(
        {
            (split, label): n
            for split, label, n in split_df.groupBy("split", "class_label")
            .count()
            .collect()
        }
    )
    assert [actual_counts["train", label] for label in (0, 1)] == list(
        sizes.train.values()
    )
    assert [actual_counts["test", label] for label in (0, 1)] == list(
        sizes.test.values()
    )


def test_stratified_split_depends_on_seed_but_not_order_or_partitioning(spark):
    df = make_labelled_ids_df(spark, 2_000, 50)
    baseline_rows = collect_sorted_rows(stratified_split(df)[0])
    assert (
        collect_sorted_rows(
            stratified_split(df.orderBy("txn_id", ascending=False).repartition(5))[0]
        )
        == baseline_rows
    )
    assert collect_sorted_rows(stratified_split(df, seed=43)[0]) != baseline_rows
    assert np.mean(
        [txn_id for txn_id, _, split in baseline_rows if split == "test"]
    ) == pytest.approx(1_000, abs=100)


def test_stratified_split_rejects_invalid_input(spark):
    with pytest.raises(InputError, match="Class 1 has only one"):
        stratified_split(make_labelled_ids_df(spark, 10, 1))
    with pytest.raises(InputError, match="distinct txn_id"):
        stratified_split(spark.range(10).selectExpr("1L AS txn_id", "0 AS class_label"))
    with pytest.raises(InputError, match="test share"):
        stratified_split(make_labelled_ids_df(spark, 10, 5), test_share=1)


def test_hash_split_assignments_are_stable_as_data_grows(spark):
    before = dict(
        hash_split(make_labelled_ids_df(spark, 3_000, 30))
        .select("txn_id", "split")
        .collect()
    )
    after = dict(
        hash_split(make_labelled_ids_df(spark, 9_000, 4_000))
        .select("txn_id", "split")
        .collect()
    )
    assert before.items() <= after.items()


@pytest.mark.parametrize(
    "job", [preparation.stratified_split, preparation.stable_holdout_split]
)
def test_split_jobs_hold_out_a_fifth_of_each_class_and_day(spark, any_dir, job):
    valid_pdf = load_valid_payments(any_dir)
    split_pdf = job(spark, any_dir).toPandas().set_index("txn_id").sort_index()
    assert (
        split_pdf.index.equals(valid_pdf.index)
        and (split_pdf.class_label == valid_pdf.class_label).all()
    )
    for group_key in (valid_pdf.class_label, valid_pdf.txn_time.dt.date):
        holdout_stats = (
            (split_pdf.split == "test").groupby(group_key).agg(["sum", "size"])
        )
        assert (
            (holdout_stats["sum"] - holdout_stats["size"] / 5).abs()
            <= 2 * np.sqrt(holdout_stats["size"]) + 1
        ).all()
