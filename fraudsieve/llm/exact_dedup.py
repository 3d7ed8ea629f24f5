"""Incremental exact deduplication against immutable snapshots of earlier batches.

A snapshot stores each distinct text once, in a table bucketed by digest, with a binary fuse filter per shard of
the digests. A batch first groups its own duplicates by SHA-256 digest. Its distinct digests are then checked against
the filters, and only the texts of filter hits are shuffled to the matching bucket for a byte-for-byte comparison.
Snapshot texts are never shuffled again, and duplicate groups are aggregated map-side before any shuffle.

Texts are equal if they are identical after lower-casing A-Z; null equals empty. Among duplicates, the one in the
oldest snapshot is kept, or else the one with the largest ``doc_id``. Null ids rank lowest, and exactly one of any
identical rows is kept. See ``corpus`` for other edge cases.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    unhex,
)

from fraudsieve.errors import InputError, StorageError
from fraudsieve.frames import join_on_groups, create_small_dataframe
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    lower_ascii,
    select_columns,
    shuffle_partitions,
    stage_with_row_ids,
)
from fraudsieve.llm.kernels.fuse_filter import FuseFilter
from fraudsieve.storage import files
from fraudsieve.storage.scratch import stage, staged_result, create_temporary_folder

# Average number of digests per task when building or probing a filter.
SHARD_KEYS = 500_000

_ENTRY_SCHEMA = "digest binary, keep_id bigint, text string"
_FILTER_SCHEMA = "shard long, seed long, segment_length long, slot_values binary"


@dataclass(frozen=True)
class Snapshot:
    """The persisted distinct texts of one batch: bucketed ``entries``, and ``filters`` for ``n_shards`` shards."""

    entries: DataFrame
    filters: DataFrame
    n_shards: int

    @classmethod
    def seal(cls, docs: DataFrame, path: str, shard_keys: int = SHARD_KEYS) -> Self:
        """Write a snapshot to a new directory, with one bucket per shuffle partition. Layout metadata is written last."""
        spark = docs.sparkSession
        n_buckets = shuffle_partitions(docs)
        if files.list_names(spark, path):
            raise StorageError(
                f"{path} is not empty, and a snapshot is never changed. Use a new folder."
            )
        by_digest = _normalise_and_hash(Corpus(docs).texts).groupBy("digest")
        entries = by_digest.agg(
            F.max("doc.doc_id").alias("keep_id"), any_value("text").alias("text")
        )
        with _temporary_table_name(spark) as table_name:
            entries.write.bucketBy(n_buckets, "digest").saveAsTable(
                table_name, "parquet", path=f"{path}/entries"
            )

        digests = (
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries").select("digest")
        )
        n_shards = max(n_buckets, math.ceil(digests.count() / shard_keys))
        shards = _with_shard(digests, n_shards).drop("digest").groupBy("shard")
        shards.applyInArrow(_build_filter, _FILTER_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        create_small_dataframe(
            spark, [(n_buckets, n_shards)], "n_buckets long, n_shards long"
        ).write.parquet(f"{path}/layout")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        n_buckets, n_shards = spark.read.parquet(f"{path}/layout").first()
        with _temporary_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS"
            location = f"{path}/entries".replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return cls(
                spark.table(table_name),
                spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters"),
                n_shards,
            )

    def screen(
        self, rows: DataFrame, n_rows: int, shard_keys: int = SHARD_KEYS
    ) -> DataFrame:
        """Return the rows whose ``digest`` may be in the snapshot. Large batches are salted to limit group size."""
        n_salts = max(1, math.ceil(n_rows / self.n_shards / shard_keys))
        salted_rows = _with_shard(rows, self.n_shards).withColumn(
            "part", pmod(F.hash("digest"), lit(n_salts))
        )
        filters = self.filters.withColumn(
            "part", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = salted_rows.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_apply_filter, rows.schema)


@staged_result
def find_copies(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Find duplicates within a batch and against ``snapshots``, which must be ordered oldest first.

    Returns one row per document: ``doc_id``, the ``digest`` of its normalised text, ``keep_id`` of the document
    retained for that text, and ``kept``, which flags the retained row.
    """
    texts = Corpus(batch).texts
    digests = stage_with_row_ids(_normalise_and_hash(texts).drop("text"))
    canonical_row = expr("max(struct(doc, row_no)) AS best")
    groups = stage(
        digests.groupBy("digest").agg(canonical_row, expr("count(*) AS n_rows"))
    )

    # Resolve each digest by source precedence (lowest rank first): the snapshots in order, then the current batch.
    batch_matches = groups.filter("n_rows > 1").selectExpr(
        "digest", "best.doc.doc_id AS keep_id", "best.row_no AS keep_row"
    )
    distinct_digests = groups.select("digest", "best.doc")
    matches_by_source = [
        *(
            _find_snapshot_matches(texts, distinct_digests, snapshot)
            for snapshot in snapshots
        ),
        batch_matches,
    ]
    ranked = reduce(
        DataFrame.union,
        (df.withColumn("rank", lit(rank)) for rank, df in enumerate(matches_by_source)),
    )
    survivors = stage(
        ranked.groupBy("digest").agg(
            expr("min(struct(rank, keep_id, keep_row)) AS claim")
        )
    )
    return join_on_groups(digests, as_lookup(survivors), ["digest"], "left").selectExpr(
        "doc.doc_id",
        "digest",
        "if(claim IS NULL, doc.doc_id, claim.keep_id) AS keep_id",
        "claim IS NULL OR claim.keep_row <=> row_no AS kept",
    )


@staged_result
def deduplicate(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Deduplicate a whole table in batches of descending ids, each against snapshots of the preceding batches.

    Returns the columns of ``find_copies`` plus ``group_size``. The result is independent of ``n_batches``, which
    only limits how much data is shuffled at once.
    """
    if n_batches < 1:
        raise InputError("There must be at least one batch.")
    batches = _split_by_descending_id(select_columns(docs, "doc_id", "text"), n_batches)
    snapshots = [
        Snapshot.seal(batch, create_temporary_folder(docs.sparkSession))
        for batch in batches[:-1]
    ]
    results = reduce(
        DataFrame.union,
        (find_copies(batch, snapshots[:i]) for i, batch in enumerate(batches)),
    )
    dropped_counts = stage(
        results.filter("NOT kept")
        .groupBy("digest", "keep_id")
        .agg(expr("count(*) AS n_dropped"))
    )
    with_counts = join_on_groups(
        results, as_lookup(dropped_counts), ["digest", "keep_id"], "left"
    )
    return with_counts.selectExpr(
        *results.columns, "coalesce(n_dropped, 0) + 1 AS group_size"
    )


def _split_by_descending_id(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    doc_id = col("doc_id").cast("long")
    probabilities = [i / n_batches for i in reversed(range(n_batches))]
    (quantiles,) = docs.select(percentile_approx(doc_id, probabilities, 100)).first()
    batches = []
    for boundary in (quantiles or [])[:-1]:
        batches.append(docs.filter(doc_id > boundary))
        docs = docs.filter((doc_id <= boundary) | doc_id.isNull())
    return [*batches, docs]


def _find_snapshot_matches(
    texts: DataFrame, distinct_digests: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the digests whose text is verified to be in the snapshot, with their stored ``keep_id``."""
    filter_hits = stage(
        snapshot.screen(distinct_digests, distinct_digests.count()).select("doc")
    )
    candidates = _normalise_and_hash(
        texts.join(as_lookup(filter_hits), "doc", "semi")
    ).selectExpr("digest", "text AS suspect")
    # ``least`` keeps the texts out of the join key, so that the join can use the snapshot's bucketing.
    joined = snapshot.entries.join(
        candidates.dropDuplicates(["digest"]).hint("shuffle_hash"), "digest"
    )
    return joined.filter("least(true, text = suspect)").selectExpr(
        "digest", "keep_id", "bigint(NULL) AS keep_row"
    )


def _normalise_and_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", lower_ascii(col("text"))).withColumn(
        "digest", unhex(sha2("text", 256))
    )


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    return rows.selectExpr(
        "*", "xxhash64(digest) AS key", f"pmod(key, {n_shards}L) AS shard"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through catalog tables. Dropping an external table leaves its files and
    DataFrames usable.
    """
    table_name = f"snapshot_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["key"].to_numpy().view(np.uint64))
    fields = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "slot_values": [fuse_filter.values.tobytes()],
    }
    return pa.table({"shard": shard["shard"][:1], **fields})


def _apply_filter(rows: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(rows), bool)
    for record in filters.to_pylist():
        fuse_filter = FuseFilter(
            record["seed"],
            record["segment_length"],
            np.frombuffer(record["slot_values"], "<u2"),
        )
        is_candidate |= fuse_filter.contains(rows["key"].to_numpy().view(np.uint64))
    return rows.filter(is_candidate).drop_columns(["key", "shard", "part"])
