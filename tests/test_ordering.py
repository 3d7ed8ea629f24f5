import numpy as np
import pandas as pd

from fraudsieve.frames import join_on_groups, create_small_dataframe
from fraudsieve.operators.ordering import (
    SLICE,
    with_quantile_slices,
    running_totals,
    with_dense_index,
    with_bucket_index,
)
from tests.support import collect_sorted_rows


def test_skewed_group_is_distributed_across_all_slices(spark, as_if_large):
    df = spark.range(40_000).selectExpr(
        "if(id < 39000, 0, id) AS bank", "0.5 + hash(id) * 1e-18 AS score"
    )
    slice_sizes = [
        size
        for _, size in with_quantile_slices(df.repartition(3), "score")
        .groupBy(SLICE)
        .count()
        .collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < 10_000


def test_running_totals_and_lead_values_span_slice_boundaries(spark, as_if_large):
    rng = np.random.default_rng(2)
    input_pdf = pd.DataFrame(
        {"bank": [None] * 300 + ["a"] * 150 + ["b"], "at": rng.permutation(451)}
    )
    input_pdf["n"] = rng.integers(0, 9, len(input_pdf))
    df = create_small_dataframe(
        spark, input_pdf.itertuples(index=False), "bank string, at bigint, n bigint"
    )
    sliced_df = with_quantile_slices(df.repartition(3), "-at")
    result_pdf = running_totals(
        sliced_df, ["bank"], "-at", {"so_far": "n"}, {"next_n": "n"}
    ).toPandas()

    input_pdf = input_pdf.sort_values("at", ascending=False)
    by_bank = input_pdf.groupby("bank", dropna=False).n
    result_pdf = result_pdf.sort_values("at", ascending=False)
    np.testing.assert_array_equal(result_pdf.so_far, by_bank.cumsum())
    np.testing.assert_array_equal(result_pdf.so_far_total, by_bank.transform("sum"))
    np.testing.assert_array_equal(result_pdf.next_n, by_bank.shift(-1))


def test_dense_index_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(1_000).selectExpr("id * id - 500 AS key")
    indexed_rows = collect_sorted_rows(
        with_dense_index(df, "key", 1_000, "number", slice_rows=70)
    )
    assert sorted(index for _, index in indexed_rows) == list(range(1_000))
    assert (
        collect_sorted_rows(
            with_dense_index(df.repartition(3), "key", 1_000, "number", slice_rows=70)
        )
        == indexed_rows
    )


def test_bucket_index_counts_boundaries_reached(spark):
    bucketed_df = with_bucket_index(
        spark.range(-2, 16), "passed", 11, lambda boundary: f"id >= {boundary}"
    )
    assert dict(bucketed_df.collect()) == {
        value: min(max(value, 0), 11) for value in range(-2, 16)
    }


def test_join_distinguishes_groups_with_colliding_hashes(spark):
    # Spark's hash skips nulls, so the first two groups have the same hash.
    groups = [(1, None), (None, 1), (None, None)]
    df = create_small_dataframe(spark, groups, "a int, b int")
    lookup_df = create_small_dataframe(
        spark,
        [(*group, index) for index, group in enumerate(groups)],
        "a int, b int, n int",
    )
    assert collect_sorted_rows(
        join_on_groups(df, lookup_df, ["a", "b"])
    ) == collect_sorted_rows(lookup_df)
