import numpy as np
import pytest

from fraudsieve.errors import InputError
from fraudsieve.operators import smote
from fraudsieve.plans import preparation
from fraudsieve.storage.releases import get_current_release
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    FEATURES,
    assert_same_table,
    make_examples_df,
    collect_sorted_rows,
    standardise_features,
    brute_force_neighbors,
    load_valid_payments,
    write_tables,
)


def make_collinear_examples(spark, n_minority, n_majority, minority_label=1):
    points = [(i, 2 * i) for i in range(n_minority)] + [
        (50, i) for i in range(n_majority)
    ]
    labels = [minority_label] * n_minority + [1 - minority_label] * n_majority
    return make_examples_df(spark, points, labels), {
        minority_label: n_minority,
        1 - minority_label: n_majority,
    }


def assert_between_true_neighbors(samples_pdf, minority_pdf, min_true_share=1):
    true_neighbors = brute_force_neighbors(minority_pdf.index, minority_pdf)
    true_pairs = {
        (base_id, neighbor_id)
        for base_id, neighbors in true_neighbors.items()
        for _, neighbor_id in neighbors
    }
    assert (
        np.mean(
            [
                pair in true_pairs
                for pair in zip(samples_pdf.base_id, samples_pdf.neighbor_id)
            ]
        )
        >= min_true_share
    )
    assert samples_pdf.groupby("base_id").neighbor_id.nunique().max() <= 5
    assert samples_pdf.gap.between(0, 1, inclusive="left").all()
    assert samples_pdf.gap.mean() == pytest.approx(
        0.5, abs=1.5 / np.sqrt(len(samples_pdf))
    )
    base = minority_pdf.loc[samples_pdf.base_id].to_numpy()
    neighbor = minority_pdf.loc[samples_pdf.neighbor_id].to_numpy()
    np.testing.assert_allclose(
        samples_pdf[FEATURES],
        base + samples_pdf[["gap"]].to_numpy() * (neighbor - base),
        atol=1e-9,
    )


@pytest.mark.parametrize("minority_label", [0, 1])
def test_samples_interpolate_between_minority_class_rows(spark, minority_label):
    samples = smote.synthesize(
        *make_collinear_examples(spark, 6, 10, minority_label), n_features=2
    ).collect()
    assert sorted(row.sample_no for row in samples) == [1, 2, 3, 4]
    for row in samples:
        x, y = row.features
        assert (
            row.class_label == minority_label
            and 0 <= x <= 5
            and y == pytest.approx(2 * x)
        )


def test_balanced_classes_are_not_oversampled(spark):
    df, class_counts = make_collinear_examples(spark, 7, 7)
    assert collect_sorted_rows(
        smote.resample(df, class_counts, n_features=2)
    ) == collect_sorted_rows(smote.as_real_rows(df))


def test_class_too_small_for_five_neighbors_is_rejected(spark):
    with pytest.raises(InputError, match="Class 1 has 5 training rows"):
        smote.synthesize(*make_collinear_examples(spark, 5, 10), n_features=2)


def test_neighbor_pairs_are_sampled_uniformly_regardless_of_partitioning(
    spark, as_if_large
):
    df, class_counts = make_collinear_examples(spark, 8, 8_008)
    samples_df = smote.synthesize(df, class_counts, n_features=2)
    pair_counts = (
        samples_df.groupBy("base_id", "neighbor_id").count().toPandas()["count"]
    )
    assert len(pair_counts) == 8 * 5 and pair_counts.between(140, 260).all()
    assert collect_sorted_rows(
        smote.synthesize(df.repartition(3), class_counts, n_features=2)
    ) == collect_sorted_rows(samples_df)
    assert collect_sorted_rows(
        smote.synthesize(df, class_counts, n_features=2, seed=1)
    ) != collect_sorted_rows(samples_df)


@pytest.mark.parametrize(
    ("job", "true_share"),
    [(preparation.smote_synthesize, 1), (preparation.smote_synthesize_approx, 0.9)],
)
def test_synthetic_payments_are_traceable_to_source_rows(
    spark, any_dir, job, true_share
):
    valid_pdf = load_valid_payments(any_dir)
    samples_pdf = job(spark, any_dir).toPandas()
    assert sorted(samples_pdf.sample_no) == list(
        range(1, int(len(valid_pdf) - 2 * valid_pdf.class_label.sum()) + 1)
    )
    assert_between_true_neighbors(
        samples_pdf,
        standardise_features(valid_pdf)[valid_pdf.class_label == 1],
        true_share,
    )


def test_sample_limit_returns_prefix_of_full_output(spark):
    df, class_counts = make_collinear_examples(spark, 40, 200)
    expected_df = smote.synthesize(df, class_counts, n_features=2).where(
        "sample_no <= 9"
    )
    assert collect_sorted_rows(
        smote.synthesize(df, class_counts, n_features=2, n_samples=9)
    ) == collect_sorted_rows(expected_df)


def test_resampling_preserves_all_payments_and_balances_classes(spark, odd_dir):
    valid_pdf = load_valid_payments(odd_dir)
    resampled_pdf = preparation.smote_resample(spark, odd_dir).toPandas()
    real_pdf = (
        resampled_pdf[~resampled_pdf.is_synthetic].set_index("row_id").sort_index()
    )
    assert resampled_pdf.class_label.mean() == 0.5
    assert real_pdf.index.equals(valid_pdf.index) and real_pdf[
        ["base_id", "neighbor_id", "gap"]
    ].isna().all(axis=None)
    np.testing.assert_allclose(
        real_pdf[FEATURES], standardise_features(valid_pdf), atol=1e-9
    )
    assert_between_true_neighbors(
        resampled_pdf[resampled_pdf.is_synthetic],
        standardise_features(valid_pdf)[valid_pdf.class_label == 1],
    )


def test_prepared_datasets_are_saved_without_test_feature_leakage(
    spark, odd_dir, tmp_path
):
    valid_pdf = load_valid_payments(odd_dir)
    prepared_df = preparation.prepare_training_data(spark, odd_dir, f"{tmp_path}/first")
    prepared_pdf = prepared_df.toPandas()
    real_pdf = prepared_pdf[~prepared_pdf.is_synthetic].set_index("row_id").sort_index()
    scaled_pdf = standardise_features(
        valid_pdf, training=valid_pdf[real_pdf.split == "train"]
    )

    assert (real_pdf.split == "train").sum() == 4 * len(valid_pdf) // 5
    assert prepared_pdf[prepared_pdf.split == "train"].class_label.mean() == 0.5
    np.testing.assert_allclose(real_pdf[FEATURES], scaled_pdf, atol=1e-9)
    assert_between_true_neighbors(
        prepared_pdf[prepared_pdf.is_synthetic],
        scaled_pdf[(real_pdf.split == "train") & (real_pdf.class_label == 1)],
    )

    labelled_rows = make_edge_case_tables()["card_txns"]
    release = get_current_release(spark, f"{tmp_path}/first")
    assert release.read("quarantine").count() == len(labelled_rows) - len(valid_pdf)
    assert release.read("scaler").count() == len(FEATURES)

    test_ids = set(real_pdf.index[real_pdf.split == "test"])
    altered_rows = [
        row | {"v1": 1e6, "amount": -1.0} if row["txn_id"] in test_ids else row
        for row in labelled_rows
    ]
    rerun_df = preparation.prepare_training_data(
        spark, write_tables(tmp_path / "altered", card_txns=altered_rows)
    )
    assert_same_table(
        rerun_df.where("split = 'train'").toArrow(), release.read("train").toArrow()
    )
