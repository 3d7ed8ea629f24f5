"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    create_small_dataframe,
)
from fraudsieve.storage import files
from fraudsieve.storage.releases import Release, find_release, publish
from fraudsieve.storage.scratch import stage

# Compact the change log into a new snapshot after this many upserts.
COMPACT_EVERY = 200
# Retain the current snapshot, plus the previous one for in-flight reads.
RETAINED_SNAPSHOTS = 2

_CHANGE_NO = "change_no"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus a change log.

    An upsert appends only the changed rows, so its cost is independent of table size. Readers see the
    latest row for each key, so an interrupted upsert is safe to retry. Keys must not be null, and only
    one writer is supported at a time.

    A long-running writer deletes its own snapshots beyond the last ``RETAINED_SNAPSHOTS``, never pre-existing ones.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    _own_releases: list[Release] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        return find_release(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        release = find_release(self.spark, self.folder)
        if release is None:
            return create_small_dataframe(self.spark, [], self.schema)
        snapshot = self.spark.read.schema(self.schema).parquet(release.path("snapshot"))
        changes = self._changes(release)
        if changes is None:
            return snapshot
        key_window = Window.partitionBy(*self.keys).orderBy(desc(_CHANGE_NO))
        latest = changes.withColumn(_CHANGE_NO, row_number().over(key_window)).filter(
            f"{_CHANGE_NO} = 1"
        )
        return latest.drop(_CHANGE_NO).unionByName(
            snapshot.join(changes, list(self.keys), "left_anti")
        )

    def upsert(self, rows: DataFrame, change_no: int | None = None) -> None:
        """Insert or replace rows, which must be unique by key.

        The highest ``change_no`` takes precedence. It defaults to the next sequence number.
        """
        release = find_release(self.spark, self.folder)
        if release is None:
            self._replace(rows)
            return
        if change_no is None:
            change_no = self._last_change_no(release) + 1
        files.append_rows(
            rows.withColumn(_CHANGE_NO, lit(change_no).cast("bigint")),
            release.path("changes"),
        )
        if (change_no + 1) % COMPACT_EVERY == 0:
            self.compact()

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows whose keys are not in the table. Finds the missing keys first to avoid shuffling full rows."""
        if not self.exists():
            self._replace(rows)
            return
        keys = list(self.keys)
        missing_keys = stage(rows.select(*keys).join(self.read(), keys, "left_anti"))
        if n_missing := missing_keys.count():
            self.upsert(
                rows.join(
                    broadcast_if_small(missing_keys, n_missing * NARROW_ROW_BYTES),
                    keys,
                    "left_semi",
                )
            )

    def compact(self) -> None:
        """Merge the change log into a new snapshot so that reads only need a scan."""
        self._replace(self.read())

    def _replace(self, rows: DataFrame) -> None:
        with publish(self.spark, self.folder) as release:
            rows.write.parquet(release.path("snapshot"))
        self._own_releases.append(release)
        if len(self._own_releases) > RETAINED_SNAPSHOTS:
            files.remove_owned_folder(self.spark, self._own_releases.pop(0).folder)

    def _changes(self, release: Release) -> DataFrame | None:
        if not files.exists(self.spark, release.path("changes")):
            return None
        schema = StructType([*self.schema, StructField(_CHANGE_NO, LongType())])
        return self.spark.read.schema(schema).parquet(release.path("changes"))

    def _last_change_no(self, release: Release) -> int:
        changes = self._changes(release)
        return 0 if changes is None else changes.agg(F.max(_CHANGE_NO)).first()[0] or 0
