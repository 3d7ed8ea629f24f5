"""Read and write WARC web archives, deduplicate payloads, and resolve revisit records.

Only headers are shuffled by payload digest, and partial aggregation first reduces a hot key, such as a payload shared
by a third of all pages, to one row per task. I/O uses Spark's text reader and writer, so any file system that Spark
supports works, files of any size are streamed, and task retries leave no duplicate output.

Records follow ``RECORD_SCHEMA``; extra columns are ignored. A null page becomes an empty payload, a null or empty URL
becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Null page ids sort last.
Duplicate rows are written as identical records. An empty table produces an archive with no records.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fraudsieve.frames import join_on_groups
from fraudsieve.llm.corpus import as_lookup, select_columns
from fraudsieve.llm.kernels.warc_format import (
    BLANK_LINE,
    FIELDS,
    format_capture,
    format_info,
    parse_captures,
)
from fraudsieve.storage import files
from fraudsieve.storage.scratch import stage, staged_result

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {"page_id": pa.int64(), "http_header": pa.binary(), "payload": pa.binary()}
)

# Below this size, a revisit's headers take more space than deduplicating the payload saves.
MIN_PAYLOAD_BYTES = 100

_SUFFIX = ".warc.gz"
_BATCH_BYTES = 4 * 2**20
_GZIP_OPTIONS = {"level": 3, "wbits": 31}
# Selects the original: the first response in sort order among those sharing a payload.
_ORIGINAL_RESPONSE_EXPR = "min(if(record_type = 'response', struct(page_id IS NULL, page_id, date, record_id, url, size), NULL))"


def responses_from_pages(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record per row of ``pages`` (``page_id``, ``url``, ``html``), dated ``captured_at`` or now."""
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = select_columns(pages, "page_id", "url", "html").selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(nullif(string(url), ''), 'about:blank') AS url",
        "binary(coalesce(string(html), '')) AS payload",
        "'sha256:' || sha2(payload, 256) AS payload_digest",
    )
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    response_cols = {
        "record_type": lit("response"),
        "record_id": _record_id(
            to_json(struct("page_id", "url", "payload_digest", lit(date)))
        ),
        "date": lit(date),
        "http_header": concat(lit(http_header), length("payload")).cast("binary"),
    }
    null_cols = dict.fromkeys(
        ("refers_to_id", "refers_to_url", "refers_to_date"), lit(None).cast("string")
    )
    return rows.withColumns(response_cols | null_cols).select(*RECORD_SCHEMA.names)


def deduplicate_payloads(
    records: DataFrame, min_payload_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Keep one response per payload and convert its duplicates to revisit records with new ids and headers.

    The original has the smallest page id, then the earliest date. Responses below ``min_payload_bytes`` are not
    converted. Existing revisits are repointed to the same original, or left unchanged if their response is missing.
    """
    records = select_columns(records, *RECORD_SCHEMA.names)
    joined = records.join(
        as_lookup(_find_revisits(records, min_payload_bytes), "length(original.url)"),
        "record_id",
        "left",
    )
    revisit_cols = {
        "record_type": lit("revisit"),
        "record_id": _record_id(concat("record_id", "original.record_id")),
        "refers_to_id": col("original.record_id"),
        "refers_to_url": col("original.url"),
        "refers_to_date": col("original.date"),
        "payload": lit(None),
    }
    is_unchanged = col("original").isNull()
    updated_cols = {
        name: when(is_unchanged, col(name)).otherwise(value)
        for name, value in revisit_cols.items()
    }
    return joined.withColumns(updated_cols).select(*RECORD_SCHEMA.names)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers with the full payload size (``payload_bytes``) and, for revisits, ``original_page_id``.

    Both are null for a revisit whose response is missing from ``records``.
    """
    headers = stage(_select_headers(select_columns(records, *RECORD_SCHEMA.names)))
    groups = headers.groupBy("payload_digest").agg(
        expr(f"{_ORIGINAL_RESPONSE_EXPR} AS original"),
        expr("any(record_type = 'revisit') AS revisited"),
    )
    originals = as_lookup(
        stage(groups.where("revisited").drop("revisited")),
        "coalesce(length(original.url), 0)",
    )
    return join_on_groups(headers, originals, ["payload_digest"], "left").selectExpr(
        *FIELDS,
        "coalesce(size, original.size) AS payload_bytes",
        "if(record_type = 'revisit', original.page_id, NULL) AS original_page_id",
    )


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write one ``.warc.gz`` file per task to a new directory, with each record as a separate gzip member."""
    spark = records.sparkSession
    members = select_columns(records, *RECORD_SCHEMA.names).mapInArrow(
        _compress, "value binary"
    )
    members.selectExpr("string(value)").write.text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{_SUFFIX}",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the response and revisit records of all ``.warc.gz`` files. A corrupt file fails the job."""
    reader = spark.read.options(
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter=f"*{_SUFFIX}",
        recursiveFileLookup=True,
    )
    fragments = reader.text(input_dir).selectExpr(
        "_metadata.file_path", "binary(value) AS fragment"
    )
    return fragments.mapInArrow(_parse, from_arrow_schema(RECORD_SCHEMA))


@staged_result
def _find_revisits(records: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the ``original`` response for each record that should be a revisit."""
    headers = stage(_select_headers(records))
    groups = headers.groupBy("payload_digest").agg(
        expr(f"{_ORIGINAL_RESPONSE_EXPR} AS original"), expr("count(*) AS n")
    )
    originals = stage(
        groups.where(
            "n > 1 AND original IS NOT NULL AND payload_digest IS NOT NULL"
        ).drop("n")
    )
    joined = join_on_groups(
        headers, as_lookup(originals, "length(original.url)"), ["payload_digest"]
    )
    is_duplicate = f"record_id != original.record_id AND (record_type = 'revisit' OR size >= {min_payload_bytes})"
    return (
        joined.where(is_duplicate)
        .select("record_id", "original")
        .dropDuplicates(["record_id"])
    )


def _select_headers(records: DataFrame) -> DataFrame:
    return records.selectExpr(*FIELDS, "bigint(length(payload)) AS size")


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 8), so that task retries produce the same record ids."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    info_written = False
    for batch in batches:
        chunk_size = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            records = batch[start : start + chunk_size].to_pylist()
            formatted = [format_capture(record) for record in records]
            if not info_written:
                info_id = uuid5(NAMESPACE_URL, str(records[0]["record_id"]))
                formatted = [
                    format_info(f"<{info_id.urn}>", records[0]["date"]),
                    *formatted,
                ]
                info_written = True
            yield pa.record_batch(
                {"value": pa.array(map(_truncated_gzip_member, formatted), pa.binary())}
            )


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the record's length. For records of 16 MiB or more it is non-zero, so an
    empty gzip member is appended to supply the zero.
    """
    member = zlib.compress(record, **_GZIP_OPTIONS)
    return (member + zlib.compress(b"", **_GZIP_OPTIONS) if member[-1] else member)[:-1]


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse fragments into records. Spark never splits a gzip file, so one task gets all its fragments, in order."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["fragment"])
    )
    records, n_bytes = [], 0
    for path, fragments in groupby(rows, itemgetter(0)):
        try:
            for record in parse_captures(fragment.as_py() for _, fragment in fragments):
                records.append(record)
                n_bytes += 1000 + len(record["payload"] or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
