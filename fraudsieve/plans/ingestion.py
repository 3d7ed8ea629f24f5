"""Jobs that ingest labelled payments from uploaded files, reported outcomes or synthetic data.

For the upload jobs, ``data_dir`` contains either the ``csv_files`` and ``csv_lines`` tables or raw CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, filter_by_key_ranges
from fraudsieve.functions.values import HAS_CLASS, finite_or_null
from fraudsieve.operators import amounts, outcomes
from fraudsieve.operators.quantiles import describe
from fraudsieve.operators.uploads import (
    IS_KEPT,
    check_lines,
    column_profile,
    file_overview,
    first_rows,
    version_changes,
)
from fraudsieve.schema import (
    AMOUNT,
    AMOUNT_FIELD,
    CARD_FEATURES,
    CLASSES,
    DEFAULT_SEED,
    KEY,
    LABEL,
    VECTOR,
)
from fraudsieve.sources.synthetic import generate_payments
from fraudsieve.sources.tables import read_incoming, read_labelled, read_table
from fraudsieve.sources.uploads import (
    Uploads,
    holds_upload_tables,
    read_changed_files,
    read_uploads,
)
from fraudsieve.storage.keyed_table import KeyedTable
from fraudsieve.storage.releases import find_release, publish
from fraudsieve.storage.scratch import create_scratch_folder, stage, temporary_tables
from fraudsieve.storage.upload_store import UploadStore

_FILE_AND_CLASS = ["file_id", LABEL]


@temporary_tables()
def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load uploaded payments into the typed table in ``output``, quarantine invalid lines, and return the table.

    Each row of ``csv_files`` is treated as a separate file. For raw CSV input, a modified file replaces its old rows.
    """
    store = UploadStore(spark, output or create_scratch_folder(spark))
    if holds_upload_tables(spark, data_dir):
        files, lines = read_uploads(spark, data_dir)
        store.load(lines, check_lines(lines, files))
    else:
        _replace_files(store, data_dir)
    return store.payments().drop("extras")


@temporary_tables()
def csv_reupload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace each file's payments and quarantined lines in ``output`` with its latest upload, and return all lines.

    Uploads with identical names are versions of one file, ordered by ``uploaded_at`` and then ``file_id``, or by
    modification time for raw CSV input. A version supersedes the previous one even if it is empty or rejected.
    Re-uploading the same or an older version leaves the stored lines unchanged.
    """
    store = UploadStore(spark, output or create_scratch_folder(spark))
    _replace_files(store, data_dir)
    metadata_exprs = (
        "line_id",
        "file_id",
        "file_name",
        "version_no",
        "coalesce(reason, 'loaded') AS status",
    )
    return store.versions().lines().selectExpr(*metadata_exprs, *CARD_FEATURES, LABEL)


def upload_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the versions of each file in ``csv_files`` and count the lines added and removed per version."""
    return version_changes(
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "csv_lines"),
    )


@temporary_tables()
def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return invalid uploaded lines with their rejection reasons, so the sender can fix them."""
    files, lines = read_uploads(spark, data_dir)
    rejected = check_lines(lines, files).filter(f"NOT {IS_KEPT}")
    with publish(spark, output) as release:
        return release.write(
            "quarantine", rejected.select("line_id", "file_id", "line_text", "reason")
        )


@temporary_tables()
def upload_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a summary of each uploaded file: validation status, shape and fraud rate."""
    files, lines = read_uploads(spark, data_dir)
    with publish(spark, output) as release:
        return release.write(
            "overview", file_overview(files, check_lines(lines, files))
        )


def upload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count and range of every column in each uploaded file, regardless of schema."""
    files, lines = read_uploads(spark, data_dir)
    return column_profile(files, check_lines(lines, files))


def upload_preview(
    spark: SparkSession, data_dir: str, *, n_rows: int = 20
) -> DataFrame:
    """Preview each uploaded file's first valid rows with its own column names, in long format (one row per cell)."""
    files, lines = read_uploads(spark, data_dir)
    return first_rows(files, check_lines(lines, files), n_rows)


def upload_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amounts per uploaded file and class: count, mean, standard deviation, exact quartiles, min and max."""
    payments, _ = _read_uploaded_amounts(read_uploads(spark, data_dir))
    statistics = describe(payments, _FILE_AND_CLASS, AMOUNT)
    return statistics.withColumnsRenamed(
        {"min_value": "min_amount", "max_value": "max_amount"}
    )


def upload_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the amounts for each uploaded file and class."""
    payments, max_groups = _read_uploaded_amounts(read_uploads(spark, data_dir))
    return amounts.box_stats(
        payments,
        describe(payments, _FILE_AND_CLASS, AMOUNT),
        _FILE_AND_CLASS,
        max_groups,
    )


def upload_amount_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = amounts.HISTOGRAM_BINS
) -> DataFrame:
    """Count amounts in equal-width bins for each uploaded file and class."""
    payments, max_groups = _read_uploaded_amounts(read_uploads(spark, data_dir))
    return amounts.histogram(payments, _FILE_AND_CLASS, max_groups, bins)


def synthetic_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    fraud_pct: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate seeded synthetic payments with the labelled table's row count, without using any of its values."""
    return generate_payments(
        spark, read_labelled(spark, data_dir).count(), fraud_pct, seed
    )


@temporary_tables()
def outcome_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert reported outcomes into a stored copy of the labelled table, and return each row with its change type.

    The copy is stored in ``<output>/labelled``. Each run inserts any missing labelled payments and then writes
    only the rows changed by reports. Reports for unknown payments are saved to ``<output>/set_aside`` and
    retried on the next run.
    """
    output = output or create_scratch_folder(spark)
    labelled = outcomes.with_history_columns(read_labelled(spark, data_dir))
    table = KeyedTable(spark, f"{output}/labelled", [KEY], labelled.schema)
    table.insert_missing(labelled)

    reports = read_table(spark, data_dir, "txn_outcomes")
    if retry_release := find_release(spark, f"{output}/set_aside"):
        reports = reports.unionByName(retry_release.read("reports"))
    changes = outcomes.find_changes(
        table.read(), read_incoming(spark, data_dir), reports
    )
    table.upsert(changes.rows)
    with publish(spark, f"{output}/set_aside") as release:
        release.write("reports", changes.unknown_reports)

    return table.read().selectExpr(
        KEY,
        "bank_id",
        f"{finite_or_null(AMOUNT)} AS {AMOUNT}",
        f"if({HAS_CLASS}, int({LABEL}), NULL) AS {LABEL}",
        f"{outcomes.CHANGE_KIND_EXPR} AS change_kind",
    )


def _replace_files(store: UploadStore, data_dir: str) -> None:
    """Commit new uploads to the store, parsing only those that are the latest version of their file name."""
    spark, versions = store.spark, store.versions()
    if holds_upload_tables(spark, data_dir):
        files, lines = read_uploads(spark, data_dir)
        files = files.selectExpr("*", "file_id AS precedence", "bigint(NULL) AS size")
    elif changed_uploads := read_changed_files(spark, data_dir, versions.current()):
        files, lines = changed_uploads
    else:
        return
    new_files = versions.unknown(files)
    if n_new_files := new_files.count():
        latest_files = new_files.filter("is_newest")
        latest_file_ids = broadcast_if_small(
            latest_files.select("file_id"), n_new_files * NARROW_ROW_BYTES
        )
        candidate_lines = (
            lines
            if versions.is_empty
            else filter_by_key_ranges(lines, latest_files, "file_id")
        )
        versions.commit(
            new_files,
            check_lines(
                candidate_lines.join(latest_file_ids, "file_id", "semi"), latest_files
            ),
        )


def _read_uploaded_amounts(uploads: Uploads) -> tuple[DataFrame, int]:
    """Return the amounts from valid lines, staged to avoid reparsing, and the maximum number of file/class groups."""
    valid_lines = check_lines(uploads.lines, uploads.files, [AMOUNT_FIELD]).filter(
        IS_KEPT
    )
    payments = stage(
        valid_lines.selectExpr(*_FILE_AND_CLASS, f"{VECTOR}[0] AS {AMOUNT}")
    )
    return payments, uploads.files.count() * len(CLASSES)


JOBS = (
    csv_ingest,
    csv_reupload,
    upload_version_changes,
    csv_rejects,
    upload_overview,
    upload_column_profile,
    upload_preview,
    upload_amount_describe,
    upload_amount_box_stats,
    upload_amount_histogram,
    synthetic_transactions,
    outcome_upsert,
)
