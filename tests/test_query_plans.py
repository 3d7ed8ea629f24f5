"""Test physical plan properties that cannot be verified from results on small inputs."""

import re

import pytest

from fraudsieve import frames
from fraudsieve.plans import evaluation, ingestion, preparation
from fraudsieve.storage import files as storage_files

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [evaluation.model_comparison, evaluation.winner_errors])
def test_reports_prune_component_columns(spark, odd_dir, plan_of, job):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(job(spark, odd_dir)))
    assert schemas and not any("v1:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.stable_holdout_split,
        ingestion.synthetic_transactions,
    ],
)
def test_split_and_generation_jobs_do_not_shuffle(spark, odd_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, odd_dir))


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [(evaluation.confusion_matrix, 1), (evaluation.model_comparison, 3)],
)
def test_evaluation_avoids_redundant_score_shuffles(
    spark, odd_dir, as_if_large, plan_of, monkeypatch, job, n_shuffles
):
    original_write = storage_files.write_table
    captured_dfs = []
    monkeypatch.setattr(
        storage_files,
        "write_table",
        lambda df, path: captured_dfs.append(df) or original_write(df, path),
    )
    captured_dfs.append(job(spark, odd_dir))
    plan_text = "".join(plan_of(df, "simple") for df in captured_dfs)
    # The labels add one shuffle by txn_id. Shuffles not matched here move only a few rows per model.
    assert (
        len(re.findall(r"Exchange .*(?:txn_id|score|slice_no)", plan_text))
        == n_shuffles + 1
    )
    assert "partial_collect_set" in plan_text


def test_outlier_ids_do_not_widen_batch_scan_range(spark, tmp_path, plan_of):
    stored_df = storage_files.write_table(spark.range(100_000), f"{tmp_path}/stored")
    batch_df = spark.range(40_000, 45_000).union(
        frames.create_small_dataframe(spark, [(3,), (99_000,), (2**62,)], "id long")
    )
    filtered_df = frames.filter_by_key_ranges(stored_df, batch_df, "id")
    assert filtered_df.count() == 5_002 and "GreaterThanOrEqual(id,40000)" in plan_of(
        filtered_df
    )
    sparse_keys_df = spark.range(0, 100_000, 97)
    assert (
        frames.filter_by_key_ranges(stored_df, sparse_keys_df, "id")
        .join(sparse_keys_df, "id")
        .count()
        == sparse_keys_df.count()
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    def get_join_plan(n_bytes):
        return plan_of(
            spark.range(9).join(
                frames.broadcast_if_small(spark.range(3), n_bytes), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(frames.BROADCAST_BYTES)
    assert "SortMergeJoin" in get_join_plan(frames.BROADCAST_BYTES + 1)
