import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from fraudsieve.operators.forms import align_entries
from fraudsieve.plans import ingestion_sql
from fraudsieve.plans.saved_models import load_model
from fraudsieve.sources.tables import read_table
from fraudsieve.storage import keyed_table
from fraudsieve.storage.keyed_table import KeyedTable
from fraudsieve.storage.releases import get_current_release
from fraudsieve.storage.upload_store import UploadStore
from fraudsieve.streaming import ingestion, monitoring, results_sql, runner, scoring
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

STREAMS = [
    (scoring.score_stream, results_sql.SCORE_STREAM, ["incoming_txns"]),
    (monitoring.stream_hourly_verdicts, results_sql.HOURLY_VERDICTS, ["incoming_txns"]),
    (
        monitoring.stream_verdict_outcomes,
        results_sql.VERDICT_OUTCOMES,
        ["incoming_txns", "txn_outcomes"],
    ),
    (monitoring.stream_model_metrics, results_sql.MODEL_METRICS, ["model_scores"]),
    (monitoring.stream_scaler_fit, results_sql.SCALER_STATISTICS, ["card_txns"]),
    (ingestion.stream_csv_ingest, results_sql.FILE_FIGURES, ["csv_lines", "csv_files"]),
]

parametrize_streams = pytest.mark.parametrize(
    ("job", "sql", "arriving"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)


def write_incremental_batches(input_dir, streaming_tables, n_parts):
    """Write the static edge-case tables, then yield after writing each shuffled batch of the streaming tables."""
    tables = make_edge_case_tables()
    write_tables(
        input_dir,
        **{name: rows for name, rows in tables.items() if name not in streaming_tables},
    )
    shuffled_tables = {
        name: random.Random(8).sample(tables[name], len(tables[name]))
        for name in streaming_tables
    }
    for batch_index in range(n_parts):
        yield write_tables(
            input_dir,
            **{
                name: rows[batch_index::n_parts]
                for name, rows in shuffled_tables.items()
            },
        )


@parametrize_streams
def test_single_run_matches_sql_on_sample_tables(spark, data_dir, job, sql, arriving):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@parametrize_streams
def test_empty_tables(spark, empty_dir, job, sql, arriving):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)


@parametrize_streams
def test_output_is_up_to_date_after_each_restart(
    spark, tmp_path, monkeypatch, job, sql, arriving
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    for input_dir in write_incremental_batches(tmp_path / "in", arriving, 3):
        assert_matches_sql(job(spark, input_dir, f"{tmp_path}/out"), sql, input_dir)


@pytest.mark.parametrize(
    ("stream", "store", "method"),
    [
        (STREAMS[1], KeyedTable, "upsert"),
        (STREAMS[3], KeyedTable, "upsert"),
        (STREAMS[5], UploadStore, "load"),
    ],
    ids=["hours", "model_metrics", "uploads"],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, stream, store, method
):
    job, sql, streaming_tables = stream
    original_write = getattr(store, method)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made up for the test")

    batches = write_incremental_batches(tmp_path / "in", streaming_tables, 2)
    job(spark, next(batches), f"{tmp_path}/out")
    input_dir = next(batches)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(store, method, write_and_fail)
        job(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(job(spark, input_dir, f"{tmp_path}/out"), sql, input_dir)


def test_csv_lines_are_buffered_until_late_headers_arrive(spark, tmp_path):
    tables = make_edge_case_tables()
    for batch in (
        {"csv_files": [], "csv_lines": tables["csv_lines"]},
        {"csv_files": tables["csv_files"]},
    ):
        input_dir = write_tables(tmp_path / "in", **batch)
        file_stats_df = ingestion.stream_csv_ingest(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(file_stats_df, results_sql.FILE_FIGURES, input_dir)
    assert_matches_sql(
        UploadStore(spark, f"{tmp_path}/out/uploads").quarantine(),
        ingestion_sql.CSV_REJECTS,
        input_dir,
    )


def test_rejected_payments_are_written_to_rejected_table_exactly_once(spark, tmp_path):
    for input_dir in write_incremental_batches(tmp_path / "in", ["incoming_txns"], 2):
        verdicts_df = scoring.score_stream(spark, input_dir, f"{tmp_path}/out")
    rejected_ids = [
        row.txn_id for row in scoring.read_rejected(spark, f"{tmp_path}/out").collect()
    ]
    assert len(rejected_ids) == 4
    assert sorted(rejected_ids) == sorted(
        row.txn_id for row in verdicts_df.filter("verdict = 'REJECTED'").collect()
    )
    assert collect_sorted_rows(
        scoring.read_verdicts(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(verdicts_df)
    assert [
        checkpoint_dir.name
        for checkpoint_dir in (tmp_path / "out" / "checkpoints").iterdir()
    ] == ["scored"]
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_CONFIG)


def test_running_job_processes_new_files_until_stopped(spark, odd_dir, tmp_path):
    batches = write_incremental_batches(tmp_path / "in", ["csv_lines"], 2)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            ingestion.stream_csv_ingest,
            spark,
            next(batches),
            f"{tmp_path}/out",
            interval=0.2,
        )
        try:
            while len(spark.streams.active) < 2 and not job_future.done():
                time.sleep(0.1)
            next(batches)
            for query in spark.streams.active * 2:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(job_future.result(), results_sql.FILE_FIGURES, odd_dir)
    store = UploadStore(spark, f"{tmp_path}/out/uploads")
    assert_matches_sql(
        store.payments().drop("extras"), ingestion_sql.CSV_INGEST, odd_dir
    )
    assert_matches_sql(store.quarantine(), ingestion_sql.CSV_REJECTS, odd_dir)


def test_live_scoring_matches_batch_scoring_and_reuses_forest_on_restart(
    spark, tmp_path
):
    for input_dir in write_incremental_batches(tmp_path / "in", ["form_requests"], 2):
        verdicts = (
            scoring.live_form_scoring(spark, input_dir, f"{tmp_path}/out")
            .orderBy("request_id")
            .collect()
        )
    assert len(list((tmp_path / "out" / "forest").glob("run-*"))) == 1

    requests_df = align_entries(read_table(spark, input_dir, "form_requests"))
    batch_scores_df = (
        load_model(spark, f"{tmp_path}/out/forest")
        .score(requests_df)
        .select("request_id", "probability")
    )
    assert [(row.request_id, row.probability) for row in verdicts] == sorted(
        dict(batch_scores_df.collect()).items()
    )
    assert [(row.amount, row.n_defaulted, row.scored) for row in verdicts] == [
        *[(2.8, 0, True)] * 2,
        *[(0.0, 29, True)] * 3,
        (5.0, 27, False),
        (None, 27, False),
        (0.0, 28, False),
        (1_999.0, 28, True),
    ]
    assert [row.verdict for row in verdicts[2:8]] == ["LEGITIMATE"] * 3 + [
        "REJECTED"
    ] * 3
    assert sorted(
        row.request_id
        for row in scoring.read_rejected(spark, f"{tmp_path}/out").collect()
    ) == [5, 6, 7]


def test_requests_are_scored_using_uploaded_file_schema(spark, tmp_path):
    # Synthetic data: both features are much larger for fraud than for any legitimate payment.
    lines = [
        f"{n + 100 * (n < 15)},{int(n < 15)},{n + 100 * (n < 15)}" for n in range(60)
    ]
    form_entries = [
        [("v1", 110.0), ("Amount", 110.0)],
        [("V1", 110.0), ("Amount", 20.0)],
        [("v1", None)],
        None,
    ]
    input_dir = write_tables(
        tmp_path / "in",
        csv_files=[{"file_id": 1, "header_line": "v1,Class,Amount"}],
        csv_lines=[
            {"line_id": n, "file_id": 1, "line_text": line}
            for n, line in enumerate([*lines, "junk"])
        ],
        form_requests=[
            {"request_id": n, "entries": entries}
            for n, entries in enumerate(form_entries)
        ]
        * 2,
    )
    assert sorted(
        scoring.upload_form_scoring(spark, input_dir, f"{tmp_path}/out").collect()
    ) == [
        (0, 2, 110.0, 0, True, 1.0, "FRAUD"),
        (1, 2, 20.0, 1, True, 0.0, "LEGITIMATE"),
        (2, 2, 0.0, 1, False, None, "REJECTED"),
        (3, 2, 0.0, 2, True, 0.0, "LEGITIMATE"),
    ]
    assert (
        get_current_release(spark, f"{tmp_path}/out/forest")
        .read("quarantine")
        .first()
        .line_text
        == "junk"
    )
