"""Encode and decode WARC 1.1 response and revisit records, each stored as one gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

GZIP = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptRecordError(ValueError):
    """Raised when the bytes at an archive offset are malformed or are not the expected record."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, content_id: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], content_id))).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _extract_metadata(headers: dict[str, str]) -> dict:
    digest = headers.get("warc-payload-digest")
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
    }


def encode(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's gzipped record and its metadata.

    A page with an `original` is encoded as a revisit record with no payload.
    """
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, page["content_id"])
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        headers["Refers-To-Page-ID"] = original["page_id"]
    raw_headers = _format_headers("WARC/1.1", headers)
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP)
    return compressor.compress(
        raw_headers + block + BLANK_LINE
    ) + compressor.flush(), _extract_metadata(_parse_headers(raw_headers))


def decode(record: bytes) -> dict:
    """Parse an uncompressed record into its metadata, `payload` and `payload_bytes`.

    A revisit record has no `payload`; its `payload_bytes` is the length of the referenced payload.
    """
    raw_headers, _, body = record.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = _parse_int(headers.get("content-length"))
    if (
        not raw_headers.startswith(b"WARC/")
        or length is None
        or body[length:] != BLANK_LINE
    ):
        raise CorruptRecordError("not one whole WARC record")
    http_headers, payload = b"", body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        return {
            **_extract_metadata(headers),
            "payload_bytes": _parse_int(
                _parse_headers(http_headers).get("content-length")
            ),
        }
    expected_digest = headers.get("warc-payload-digest", "")
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != f"sha1:{payload_digest(payload)}"
    ):
        raise CorruptRecordError("the payload does not have its digest")
    return {
        **_extract_metadata(headers),
        "payload": payload,
        "payload_bytes": len(payload),
    }
