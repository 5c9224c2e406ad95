"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit of the ``page_id`` and ``url`` in ``original``.

    Every header is derived from the arguments, so the output is deterministic. A revisit omits the
    payload but keeps the HTTP headers, including the payload's length.
    """
    digest = _digest(payload)
    target_uri = _build_target_uri(page_id, url)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page_id, target_uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_headers + payload)
    original_uri = _build_target_uri(original["page_id"], original["url"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(
            original["page_id"], original_uri, digest, date
        ),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    """Build a file's leading ``warcinfo`` record, with an id derived from the next record."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id("warcinfo", _digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: cohortlens\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from an uncompressed stream. Raises on a corrupt record."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise ValueError(f"Expected a WARC 1.1 record, found {version[:40]!r}")
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"Record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(fields, block)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def _fields(lines) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _serialize_record(fields: dict[str, Any], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION_LINE, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_target_uri(page_id: int | None, url: str | None) -> str:
    """Return a header-safe URI, percent-encoding spaces, control characters and non-ASCII."""
    if url:
        return quote(url, safe=string.punctuation)
    return f"urn:page:{'unknown' if page_id is None else page_id}"


def _build_record_id(*parts: Any) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
