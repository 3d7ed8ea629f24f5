import os
from datetime import datetime

import pytest

from fraudsieve.plans import ingestion, ingestion_sql
from fraudsieve.storage import files
from fraudsieve.storage.upload_store import UploadStore
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

# Synthetic uploads by file_id: (name, day, header, lines). The two "é.csv" names differ in Unicode normalisation.
UPLOADS = {
    1: ("a.csv", 1, "Amount,Class", ["1,0", "oops", "2,0", "2,0", "3,7"]),
    2: ("a.csv", 3, "Class,V1,Amount", ["0,5,1", "0,NA,2", "0,NA,2", " ", "2,0"]),
    3: ("a.csv", 2, "Amount,Class", ["1,0", "2,0"]),
    4: ("A.csv", 1, "Amount,Class", ["4,1"]),
    5: ("é.csv", 1, "Amount,Class", ["5,0", "bad"]),
    6: ("é.csv", 1, None, []),
    7: ("e\u0301.csv", 1, "Amount,Class", ["7,0"]),
    8: ("e\u0301.csv", 2, "amount,class", ["8,0"]),
}


def write_upload_tables(data_dir, file_ids):
    file_rows = []
    line_rows = [{"line_id": 0, "file_id": 99, "line_text": "9,0"}]
    for file_id in file_ids:
        name, day, header, lines = UPLOADS[file_id]
        file_rows.append(
            dict(
                file_id=file_id,
                file_name=name,
                uploaded_at=datetime(2025, 3, day),
                header_line=header,
            )
        )
        line_rows += [
            {"line_id": 10 * file_id + n, "file_id": file_id, "line_text": text}
            for n, text in enumerate(lines)
        ]
    return write_tables(data_dir, csv_files=file_rows, csv_lines=line_rows)


def read_store_contents(spark, store_dir):
    store = UploadStore(spark, str(store_dir))
    return collect_sorted_rows(store.payments()), collect_sorted_rows(
        store.quarantine()
    )


def write_export(export_dir, lines, mtime, name="export.csv"):
    export_dir.mkdir(exist_ok=True)
    (export_dir / name).write_text("".join(f"{line}\n" for line in lines))
    os.utime(export_dir / name, (mtime, mtime))
    return str(export_dir)


@pytest.mark.parametrize(
    "runs", [[[1, 4, 5, 7], [3, 6], [2, 8, 3]], [[2, 6, 8], [3, 5], [3], [1, 4, 7]]]
)
def test_keeps_latest_versions_regardless_of_upload_order_and_batching(
    spark, tmp_path, runs
):
    for run_no, file_ids in enumerate(runs):
        result_df = ingestion.csv_reupload(
            spark,
            write_upload_tables(tmp_path / f"run{run_no}", file_ids),
            f"{tmp_path}/store",
        )
    assert_matches_sql(
        result_df,
        ingestion_sql.CSV_REUPLOAD,
        write_upload_tables(tmp_path / "all", UPLOADS),
    )
    payments, quarantine = read_store_contents(spark, tmp_path / "store")
    assert [row[0] for row in payments] == [20, 21, 22, 40]
    assert quarantine == [(24, 2, "2,0", "malformed"), (80, 8, "8,0", "bad_header")]


def test_each_version_reports_added_and_removed_lines(spark, tmp_path):
    input_dir = write_upload_tables(tmp_path, UPLOADS)
    changes_df = ingestion.upload_version_changes(spark, input_dir)
    assert_matches_sql(changes_df, ingestion_sql.UPLOAD_VERSION_CHANGES, input_dir)
    file_changes_df = changes_df.filter("file_name = 'a.csv'").drop(
        "file_id", "file_name"
    )
    assert collect_sorted_rows(file_changes_df) == [
        (1, False, 5, 5, 0),
        (2, False, 2, 0, 3),
        (3, True, 4, 3, 1),
    ]


def test_incremental_load_matches_full_load_after_each_edit(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in", ["Amount,Class", "9,1", "junk"], 100, "other.csv"
    )
    edits = [
        (100, ["Amount,Class", "1,0", "bad", "2,0", "3,0"], [1, 2, 3, 9]),
        (100, ["Amount,Class", "1,0", "2,0", "3,0"], [1, 2, 3, 9]),
        (200, ["Amount,Class", "0,1", "1,0", "2,0", "3,5"], [0, 1, 2, 9]),
        (300, ["Amount,Class", "0,1", "1,0", "2,0", "3,1"], [0, 1, 2, 3, 9]),
        (400, [], [9]),
    ]
    for edit_no, (mtime, lines, expected_amounts) in enumerate(edits):
        write_export(tmp_path / "in", lines, mtime)
        payments_df = ingestion.csv_ingest(spark, input_dir, f"{tmp_path}/store")
        assert sorted(row.amount for row in payments_df.collect()) == expected_amounts
        if edit_no:
            ingestion.csv_reupload(spark, input_dir, f"{tmp_path}/fresh{edit_no}")
            assert read_store_contents(
                spark, tmp_path / "store"
            ) == read_store_contents(spark, tmp_path / f"fresh{edit_no}")


def test_stale_upload_and_failed_run_leave_store_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("made up for the test")

    store_dir = f"{tmp_path}/store"
    ingestion.csv_reupload(
        spark,
        write_export(tmp_path / "in", ["Amount,Class", "1,0", "bad"], 200),
        store_dir,
    )
    initial_contents = read_store_contents(spark, store_dir)
    ingestion.csv_reupload(
        spark,
        write_export(tmp_path / "backup", ["Amount,Class", "7,0"], 100),
        store_dir,
    )
    corrected_dir = write_export(tmp_path / "in", ["Amount,Class", "1,0", "2,0"], 300)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "make_empty_file", raise_connection_error)
        ingestion.csv_reupload(spark, corrected_dir, store_dir)
    assert read_store_contents(spark, store_dir) == initial_contents

    result_df = ingestion.csv_reupload(spark, corrected_dir, store_dir)
    assert collect_sorted_rows(result_df.select("version_no", "status", "amount")) == [
        (2, "loaded", 1),
        (2, "loaded", 2),
    ]


def test_mostly_superseded_load_is_compacted(spark, tmp_path):
    for run_no, file_ids in enumerate([[1, 4], [3]]):
        result_df = ingestion.csv_reupload(
            spark,
            write_upload_tables(tmp_path / f"run{run_no}", file_ids),
            f"{tmp_path}/store",
        )
    assert collect_sorted_rows(result_df.select("line_id")) == [(30,), (31,), (40,)]
    assert all("run-000002" in path for path in result_df.inputFiles())
