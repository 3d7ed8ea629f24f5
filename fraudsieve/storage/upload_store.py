"""Incremental storage for uploaded payments, with a quarantine table for rejected lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, filter_by_key_ranges
from fraudsieve.storage import files
from fraudsieve.storage.file_versions import (
    PAYMENT_COLUMNS,
    QUARANTINE_COLUMNS,
    FileVersions,
    to_storage_rows,
)

_TABLES = ("payments", "quarantine", "waiting")


@dataclass(frozen=True)
class UploadStore:
    """A unified view of incrementally appended lines and whole-file uploads that replace earlier ``versions``.

    Appended lines go to the ``table=payments``, ``table=quarantine`` and ``table=waiting`` partitions in a single
    write, so each line is parsed once and no caching is needed. Lines without a valid header are held in
    ``table=waiting`` because the header may arrive late.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        for path in map(self.path, _TABLES):
            files.make_folder(self.spark, path)

    def path(self, table: str) -> str:
        return f"{self.folder}/table={table}"

    def versions(self) -> FileVersions:
        return FileVersions.open(self.spark, f"{self.folder}/_versions")

    def payments(self) -> DataFrame:
        """Return the valid lines as typed rows. ``extras`` maps a file's additional columns to their values."""
        return self._read("payments", PAYMENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return rejected and pending lines with their raw text and reason. Never overlaps with ``payments``."""
        return self._read("quarantine", QUARANTINE_COLUMNS).union(self.waiting())

    def waiting(self) -> DataFrame:
        """Return the lines still waiting for a valid header."""
        deferred = self.spark.read.schema(QUARANTINE_COLUMNS).parquet(
            self.path("waiting")
        )
        return _anti_join(
            deferred,
            self._stored_near(deferred).filter("table != 'waiting'").drop("table"),
        )

    def load(self, lines: DataFrame, parsed_lines: DataFrame) -> None:
        """Append the ``lines`` not already stored, using their ``check_lines`` output in ``parsed_lines``.

        Idempotent: reloading a file or retrying an interrupted load creates no duplicates.
        """
        df = to_storage_rows(
            parsed_lines, "if(reason = 'bad_header', 'waiting', 'quarantine')"
        )
        if any(files.list_names(self.spark, self.path(table)) for table in _TABLES):
            df = _anti_join(df, self._stored_near(lines))
        files.append_rows(df, self.folder, "table")

    def _read(self, table: str, schema: str) -> DataFrame:
        appended = self.spark.read.schema(schema).parquet(self.path(table))
        versions = self.versions()
        if versions.is_empty:
            return appended
        return appended.union(
            versions.lines().filter(f"table = '{table}'").select(appended.columns)
        )

    def _stored_near(self, lines: DataFrame) -> DataFrame:
        stored_keys = self.spark.read.schema(
            "line_id bigint, file_id bigint, table string"
        ).parquet(self.folder)
        return filter_by_key_ranges(stored_keys, lines, "line_id")


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(keys, keys.count() * NARROW_ROW_BYTES),
        keys.columns,
        "left_anti",
    )
