"""Versioned storage for uploaded files. The latest upload of a file name fully replaces earlier versions.

Each run writes the lines of the new current versions, then a catalogue of all versions whose ``load`` column names the
run folder holding their lines. Readers use the latest published catalogue, so a single commit marker atomically
replaces a file's payments and quarantined lines. An interrupted run has no visible effect, and other files' rows are
unaffected. Only one writer per folder is supported at a time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from fraudsieve.frames import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    join_on_groups,
    create_small_dataframe,
)
from fraudsieve.functions.values import elements
from fraudsieve.schema import CARD_FEATURES, LABEL
from fraudsieve.storage import files
from fraudsieve.storage.releases import find_release, publish
from fraudsieve.storage.scratch import stage

PAYMENT_COLUMNS = (
    f"line_id bigint, file_id bigint, {', '.join(f'{name} double' for name in CARD_FEATURES)},"
    f" {LABEL} int, extras map<string, double>"
)
QUARANTINE_COLUMNS = "line_id bigint, file_id bigint, line_text string, reason string"

_TABLES = {"payments": PAYMENT_COLUMNS, "quarantine": QUARANTINE_COLUMNS}
# For uploads with the same name and timestamp, the higher precedence breaks the tie.
_VERSION_COLUMNS = ["file_name", "uploaded_at", "precedence"]
_CATALOGUE_COLUMNS = (
    "file_name string, uploaded_at timestamp_ntz, precedence bigint, file_id bigint, size bigint,"
    " load string, n_lines bigint"
)


@dataclass(frozen=True)
class FileVersions:
    """A snapshot of a folder's file versions as published by one run, unaffected by later runs."""

    folder: str
    catalogue: DataFrame
    is_empty: bool

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FileVersions":
        if release := find_release(spark, folder):
            return cls(
                folder,
                spark.read.schema(_CATALOGUE_COLUMNS).parquet(
                    release.path("catalogue")
                ),
                False,
            )
        return cls(folder, create_small_dataframe(spark, [], _CATALOGUE_COLUMNS), True)

    def current(self) -> DataFrame:
        """Return the latest version of each file, with its 1-based ``version_no`` among that file's uploads."""
        return _get_latest_versions(self.catalogue)

    def lines(self) -> DataFrame:
        """Return the current payment and quarantine rows with their ``table``, ``file_name`` and ``version_no``."""
        return self._lines_of(self.current())

    def unknown(self, uploads: DataFrame) -> DataFrame:
        """Stage the uploads not yet in the catalogue, flagging those that become current with ``is_newest``.

        ``uploads`` has the columns file_name, uploaded_at, precedence, file_id and size.
        """
        incoming = uploads.join(self.catalogue, _VERSION_COLUMNS, "anti")
        latest = _get_latest_versions(
            incoming.select(_VERSION_COLUMNS).union(
                self.catalogue.select(_VERSION_COLUMNS)
            )
        )
        joined = incoming.join(latest, _VERSION_COLUMNS, "left")
        return stage(
            joined.selectExpr(
                "* EXCEPT (version_no)", "version_no IS NOT NULL AS is_newest"
            )
        )

    def commit(self, incoming: DataFrame, parsed_lines: DataFrame) -> None:
        """Add the uploads from ``unknown`` to the catalogue and write the latest versions' ``check_lines`` output.

        Earlier loads with mostly superseded lines are compacted into the new load to limit read amplification.
        """
        spark = incoming.sparkSession
        df = to_storage_rows(parsed_lines, "'quarantine'")
        existing = self.catalogue
        with publish(spark, self.folder) as release:
            load = lit(release.folder.rpartition("/")[2])
            if (to_compact := self._stragglers(incoming)) is not None:
                df = df.union(self._lines_of(to_compact).select(df.columns))
                compacted = to_compact.select(existing.columns).withColumn("load", load)
                existing = existing.join(
                    to_compact, _VERSION_COLUMNS, "anti"
                ).unionByName(compacted)
            df.withColumn("load", load).write.partitionBy("table").parquet(
                release.path("lines")
            )
            for table in _TABLES:
                files.make_folder(spark, release.path(f"lines/table={table}"))

            counts = (
                spark.read.schema("file_id bigint")
                .parquet(release.path("lines"))
                .groupBy("file_id")
                .count()
            )
            entries = incoming.join(
                counts.withColumnRenamed("count", "n_lines"), "file_id", "left"
            )
            entries = entries.withColumn("load", when(col("n_lines") > 0, load))
            release.write("catalogue", existing.union(entries.select(existing.columns)))

    def _stragglers(self, incoming: DataFrame) -> DataFrame | None:
        """Return the versions still current in loads where over half the lines are superseded, or None."""
        if self.is_empty:
            return None
        active = self.current().join(incoming.filter("is_newest"), "file_name", "anti")
        line_counts = [
            df.groupBy("load").sum("n_lines") for df in (active, self.catalogue)
        ]
        load_stats = (
            line_counts[0]
            .toDF("load", "n_staying")
            .join(line_counts[1].toDF("load", "n_stored"), "load")
        )
        to_compact = stage(
            active.join(load_stats.filter("2 * n_staying < n_stored"), "load", "semi")
        )
        return None if to_compact.isEmpty() else to_compact

    def _lines_of(self, versions: DataFrame) -> DataFrame:
        index = versions.filter("load IS NOT NULL").select(
            "load", "file_id", "file_name", "version_no"
        )
        sizes = dict(
            index.groupBy("load")
            .agg(expr(f"sum({NARROW_ROW_BYTES} + octet_length(file_name))"))
            .collect()
        )
        payments, quarantine = (
            versions.sparkSession.read.schema(f"{schema}, load string")
            .parquet(*(f"{self.folder}/{load}/lines/table={table}" for load in sizes))
            .withColumn("table", lit(table))
            for table, schema in _TABLES.items()
        )
        stored = payments.unionByName(quarantine, allowMissingColumns=True)
        return join_on_groups(
            stored, broadcast_if_small(index, sum(sizes.values())), ["load", "file_id"]
        ).drop("load")


def to_storage_rows(parsed_lines: DataFrame, rejected_table_expr: str) -> DataFrame:
    """Project ``check_lines`` output to the payment and quarantine columns, plus each line's target ``table``."""
    return parsed_lines.selectExpr(
        f"if(reason IS NULL, 'payments', {rejected_table_expr}) AS table",
        "line_id",
        "file_id",
        *(
            f"{value} AS {name}"
            for name, value in zip(CARD_FEATURES, elements(len(CARD_FEATURES)))
        ),
        LABEL,
        "extras",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each file.

    Uses an aggregation instead of a window to avoid skew from frequently uploaded file names.
    """
    latest = max_by(
        struct(versions.drop("file_name").columns), struct(_VERSION_COLUMNS[1:])
    ).alias("newest")
    aggregated = versions.groupBy("file_name").agg(
        latest, expr("int(count(*)) AS version_no")
    )
    return aggregated.select("file_name", "newest.*", "version_no")
