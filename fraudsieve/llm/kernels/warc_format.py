"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

# Terminates a record header, an HTTP header, and the record itself.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps record columns to WARC header fields. X-Page-ID is an extension field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "X-Page-ID",
}

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_SHA256 = re.compile(r"sha256:([0-9a-f]{64})")


def format_capture(record: Mapping) -> bytes:
    """Serialise a response or revisit record, recomputing its content length and block digest."""
    fields = {
        name: record[column]
        for column, name in FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["Content-Type"] = "application/http;msgtype=response"
    return _format_record(
        fields,
        (record["http_header"] or b"HTTP/1.1 200 OK")
        + BLANK_LINE
        + (record["payload"] or b""),
    )


def format_info(record_id: str, date: str) -> bytes:
    """Serialise the warcinfo record that starts an archive."""
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = b"software: fraudsieve\r\nformat: WARC File Format 1.1\r\n"
    return _format_record(fields | {"Content-Type": "application/warc-fields"}, block)


def parse_captures(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Yield the response and revisit records from one archive that has been split on ``BLANK_LINE``.

    Raises ``ValueError`` if a record is malformed or truncated, or if its payload doesn't match its SHA-256 digest.
    """
    for fragment in fragments:
        if header := fragment.lstrip(b"\r\n"):
            fields = _parse_header(header)
            block = _read_block(fragments, int(fields["content-length"]))
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(fields, block)


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _sha256(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda m: quote(m[0]), str(value))}"
        for name, value in fields.items()
    )
    return "\r\n".join(("WARC/1.1", *lines)).encode() + BLANK_LINE + block + BLANK_LINE


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"a record header was expected at {header[:40]!r}")
    return fields


def _read_block(fragments: Iterator[bytes], length: int) -> bytes:
    block = bytearray()
    while len(block) < length:
        fragment = next(fragments, None)
        if fragment is None:
            raise ValueError("the last record is cut short")
        block += fragment + BLANK_LINE
    return bytes(block[:length])


def _parse_capture(fields: Mapping[str, str], block: bytes) -> dict:
    record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    http_header, _, payload = (
        block.partition(BLANK_LINE)
        if block.startswith(b"HTTP/")
        else (None, None, block)
    )
    if record["record_type"] == "revisit":
        return record | {"http_header": http_header, "payload": None}
    # Preserve digests in other formats, because the archive's revisit records reference them.
    actual_digest = _sha256(payload)
    declared_digest = record["payload_digest"] or actual_digest
    if declared_digest != actual_digest and _SHA256.fullmatch(declared_digest):
        raise ValueError(
            f"the payload of {record['record_id']} doesn't match its digest"
        )
    return record | {
        "payload_digest": declared_digest,
        "http_header": http_header,
        "payload": payload,
    }


def _sha256(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"
