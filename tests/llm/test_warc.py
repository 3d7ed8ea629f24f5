"""The pages, and the damaged archives, are made up for the tests."""

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm import warc
from tests.llm.support import collect_multiset

MONDAY, TUESDAY = (datetime(2025, 3, day, tzinfo=UTC) for day in (3, 4))
PAGE = "<p>é</p>" * 20
PAGES = [
    *((n, f"https://example.org/{n}", PAGE) for n in (7, 3, 12, None)),
    (12, "https://example.org/12", PAGE),
    *((n, None, "é" * 49 + "x") for n in (20, 21)),
    *((n, "", "é" * 50) for n in (22, 23)),
    (30, "https://example.org/a b\r\nWARC-Type: forged", None),
    (31, "https://example.org/ü", ""),
    (
        32,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0\r",
    ),
    (33, "https://example.org/huge", "0123456789abcdef" * 1_100_000),
]


def make_responses_df(spark, rows, date=MONDAY):
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return warc.responses_from_pages(
        pages_df.selectExpr("*", "1 AS payload", "2 AS record_id"), date
    )


def read_warc_records(archive_dir):
    """Yield (header fields, block) for every record, using only the standard library."""
    for path in archive_dir.glob("*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            fields = dict(
                line.decode().removesuffix("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield fields, stream.read(int(fields["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


def test_duplicate_payloads_are_stored_once_and_resolved_on_read(
    spark, tmp_path, as_if_large
):
    warc.write_archives(
        warc.deduplicate_payloads(make_responses_df(spark, PAGES)), f"{tmp_path}/out"
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    original_ids = {7: 3, 12: 3, None: 3, 23: 22}
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected[
            page_id, len(payload), digest, record_type, original_ids.get(page_id)
        ] += 1
    assert (
        collect_multiset(
            resolved_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "original_page_id",
        )
        == expected
    )

    records = list(read_warc_records(tmp_path / "out"))
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in records}
    assert {fields["WARC-Type"] for fields, _ in records} == {
        "warcinfo",
        "response",
        "revisit",
    }
    assert sum(block.endswith(PAGE.encode()) for _, block in records) == 1
    for fields, block in records:
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        if fields["WARC-Type"] == "revisit":
            original = fields_by_id[fields["WARC-Refers-To"]]
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]


def test_payloads_with_mixed_line_endings_round_trip(spark, tmp_path):
    rng = random.Random(1)
    pages = [
        (n, "u", "".join(rng.choices(["\r", "\n", "\r\n", "x", "\0"], k=n % 300)))
        for n in range(3_000)
    ]
    records_df = make_responses_df(spark, pages)
    warc.write_archives(records_df, f"{tmp_path}/out")
    assert collect_multiset(
        warc.read_archives(spark, f"{tmp_path}/out")
    ) == collect_multiset(records_df)


def test_merging_crawls_points_existing_revisits_to_new_original(spark, tmp_path):
    first_crawl_df = warc.deduplicate_payloads(
        make_responses_df(spark, [(5, "a", PAGE), (6, "b", PAGE)])
    )
    warc.write_archives(first_crawl_df, f"{tmp_path}/monday")
    warc.write_archives(
        make_responses_df(spark, [(1, "c", PAGE)], TUESDAY), f"{tmp_path}/tuesday"
    )
    merged_df = warc.deduplicate_payloads(warc.read_archives(spark, str(tmp_path)))
    assert sorted(collect_multiset(merged_df, "page_id", "refers_to_url")) == [
        (1, None),
        (5, "c"),
        (6, "c"),
    ]
    orphan_df = warc.resolve_revisits(
        warc.deduplicate_payloads(first_crawl_df.filter("page_id = 6"))
    )
    assert orphan_df.select(
        "refers_to_url", "payload_bytes", "original_page_id"
    ).collect() == [("a", None, None)]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda data: data[:-50], "cut short"),
        (lambda data: data.replace(b"<p>", b"<b>"), "match its digest"),
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage, message):
    warc.write_archives(make_responses_df(spark, PAGES[:1]), f"{tmp_path}/good")
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "good").glob("*.warc.gz")
    )
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(damage(content)))
    with pytest.raises(PythonException, match=f"bad.warc.gz is damaged.*{message}"):
        warc.read_archives(spark, str(tmp_path)).collect()
