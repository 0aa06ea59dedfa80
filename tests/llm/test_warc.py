import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_dicts
from weirhouse.llm.warc import (
    archived_pages,
    coalesce_reads,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)

PAGES = [
    *(
        (n, f"http://example.org/{n}", generate_text(n) if n % 3 else "<p>hot</p>")
        for n in range(10, 400)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/é", "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n😀"),
    (4, "http://example.org/long", generate_text("long", 900_000)),
    *[(5, "http://example.org/repeated", "twice")] * 2,
    (None, "http://example.org/no-id", "twice"),
]
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages_df(spark, pages):
    return documents(spark, pages, "page_id bigint, url string, html string")


def brute_force_summaries(pages, revisit_from_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        )
        is_revisit = page_id != original_id and len(payload) >= revisit_from_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *record


@pytest.mark.parametrize("revisit_from_bytes", [0, 6])
def test_records_round_trip(spark, at_scale, tmp_path, revisit_from_bytes):
    pages = with_conflicting_columns(make_pages_df(spark, PAGES))
    index = write_archives(pages, str(tmp_path), revisit_from_bytes=revisit_from_bytes)
    expected_summaries = brute_force_summaries(PAGES, revisit_from_bytes)
    assert_same_rows(read_records(index).select(*SUMMARY_COLUMNS), expected_summaries)
    expected_pages = [
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    ]
    assert_same_rows(read_pages(index, F.lit(True)), expected_pages)


def test_scanning_archives_rebuilds_index(spark, tmp_path):
    output_dir = str(tmp_path / "with blank")
    index = write_archives(
        make_pages_df(spark, PAGES), output_dir, archive_bytes=10_000
    )
    assert index.select("file").distinct().count() > 10
    assert_same_rows(index_archives(spark, output_dir), index)


def test_writes_valid_warc_and_prevents_url_header_injection(spark, tmp_path):
    pages = make_pages_df(
        spark, [(1, "http://example.org/a b\r\nWARC-Type: forged", "<p>hi</p>")]
    )
    write_archives(pages, str(tmp_path), datetime(2024, 5, 6, tzinfo=timezone.utc))
    [archive] = tmp_path.glob("*.warc.gz")
    warc_header, http_header, payload, trailer = (
        gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n")
    )
    assert warc_header.split("\r\n")[:2] == ["WARC/1.1", "WARC-Type: response"]
    assert (
        "\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in warc_header
        and "a%20b%0D%0AWARC-Type" in warc_header
    )
    assert warc_header.endswith(
        f"Content-Length: {len(http_header) + 4 + len(payload)}"
    )
    assert (payload, trailer) == ("<p>hi</p>", "")


def test_reads_only_selected_records_and_reports_corruption(spark, tmp_path):
    index = write_archives(make_pages_df(spark, PAGES[:40]), str(tmp_path))
    entry = index.filter("page_id = 20").first()
    # Simulate corruption by overwriting bytes in the middle of one record.
    with open(entry.file.removeprefix("file:"), "r+b") as archive:
        archive.seek(entry.offset + entry.length // 2)
        archive.write(b"damage")
    assert read_records(index.filter("page_id <> 20")).count() == 39
    with pytest.raises(PythonException, match=f"warc.gz at {entry.offset}"):
        read_records(index).count()


def test_coalesces_nearby_byte_ranges():
    entries = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 500)]
    reads = [
        (start, end, len(batch))
        for start, end, batch in coalesce_reads(entries, max_gap=5)
    ]
    assert reads == [(0, 35, 3), (41, 51, 1), (500, 510, 1)]


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        read_records(write_archives(make_pages_df(spark, []), str(tmp_path))).count()
        == 0
    )


def test_sample_pages_round_trip(spark, sample_shop):
    pages = [tuple(page.values()) for page in read_dicts(sample_shop, "pages")]
    actual = archived_pages(spark, sample_shop).select(*SUMMARY_COLUMNS)
    assert_same_rows(actual, brute_force_summaries(pages))
