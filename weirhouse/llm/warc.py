"""Write web pages to WARC archives and read selected records through an index.

The index stores each record's file, offset, length, URL and digest. It is a regular table, so
records are selected with a filter or join. Selected entries are sorted by file and offset, and
nearby records are fetched in a single byte-range read. The rest of the archive is never read, and
large archives are split across tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import read_table, text_or_empty
from weirhouse.llm.warc_records import GZIP, CorruptRecordError, decode, encode
from weirhouse.operators.frames import task_count
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.filesystem import StoragePath, resolve_task_filesystem
from weirhouse.sources.workspace import materialize, scratch_store, allocate_temp_folder

ARCHIVE_BYTES = 1 << 30
# Reading through a gap smaller than this is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20
ROWS_PER_BATCH = 256

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
    "refers_to_record": pa.string(),
}
INDEX_SCHEMA = pa.schema(_LOCATION_FIELDS | _METADATA_FIELDS)
RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)

Batches = Iterable[pa.RecordBatch]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _to_index_batches(entries: Iterator[dict]) -> Batches:
    while chunk := list(islice(entries, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, max_bytes: int
) -> Iterator[dict]:
    """Write pages to archives and yield their index entries.

    Each task attempt writes uniquely named files, so a retry cannot corrupt indexed files.
    """
    filesystem, root = resolve_task_filesystem(folder)
    for first_page in pages:
        name = f"{uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{root}/.{name}", compression=None
        ) as output:
            for page in chain([first_page], pages):
                record, metadata = encode(page, date)
                location = f"{folder}/{name}", output.tell(), len(record)
                yield metadata | dict(zip(_LOCATION_FIELDS, location))
                output.write(record)
                if output.tell() >= max_bytes:
                    break
        filesystem.move(f"{root}/.{name}", f"{root}/{name}")


def _with_originals(pages: DataFrame, page_hashes: DataFrame) -> DataFrame:
    """Add `original`, the page that stores a duplicate's payload, without shuffling unique pages."""
    page_key = F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    by_content = page_hashes.groupBy("content_id").agg(
        F.min(page_key).alias("original"), F.count("*")
    )
    duplicates = materialize(
        by_content.toDF("content_id", "original", "pages").where("pages > 1")
    )
    unique_pages, candidates = BloomFilter(duplicates.select("content_id")).screen(
        pages, "content_id"
    )
    candidates = lookup_join(
        candidates, duplicates.drop("pages"), "content_id", measured_on=page_hashes
    )
    candidates = candidates.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )
    return unique_pages.unionByName(candidates, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new folder and return the index.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest
    ID (ties broken by URL, null IDs last) becomes a response record and the rest become revisit
    records. Duplicate rows produce identical records. Null html becomes an empty payload, a null
    ID or URL is omitted from the record, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored.

    The index is stored under `index/` and is the source of truth for which files belong to the
    dataset, since a lost task may leave an orphaned archive.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    path = StoragePath(spark, folder).absolute()
    path.make_folder()
    folder_uri = path.uri
    index_uri = (path / "index").uri
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Batches:
        return _to_index_batches(
            _write_files(_iter_rows(batches), folder_uri, date, archive_bytes)
        )

    # Deduplicate on SHA-256 because the WARC digest, SHA-1, is vulnerable to collision attacks.
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("content_id", F.sha2("payload", 256))
    with scratch_store(spark) as store:
        page_hashes = store(
            pages.where(F.length("payload") >= revisit_from_bytes).drop("payload")
        )
        entries = _with_originals(pages, page_hashes).mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        )
        entries.write.parquet(index_uri)
    return spark.read.schema(entries.schema).parquet(index_uri)


def _scan_file(file: str) -> Iterator[dict]:
    filesystem, path = resolve_task_filesystem(file)
    with filesystem.open_input_file(path) as archive:
        offset, buffered = 0, b""
        while offset < archive.size():
            decompressor, decompressed_chunks = zlib.decompressobj(GZIP), []
            while not decompressor.eof:
                if not (chunk := buffered or archive.read(MAX_GAP_BYTES)):
                    raise CorruptRecordError(
                        f"{file} ends inside the record at {offset}"
                    )
                decompressed_chunks.append(decompressor.decompress(chunk))
                buffered = decompressor.unused_data
            length, record = archive.tell() - len(buffered) - offset, decode(
                b"".join(decompressed_chunks)
            )
            yield record | dict(file=file, offset=offset, length=length, payload=None)
            offset += length


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Build an index by scanning the existing .warc.gz files under a path or glob."""

    def scan_partition(batches: Batches) -> Batches:
        return _to_index_batches(
            entry for row in _iter_rows(batches) for entry in _scan_file(row["path"])
        )

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.load(path, "binaryFile")
    return files.select("path").mapInArrow(
        scan_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def coalesce_reads(
    entries: Iterable[dict], max_gap: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce one file's sorted entries into byte ranges, yielding (start, end, entries)."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        if range_entries and (
            entry["offset"] - end > max_gap or end - start >= MAX_READ_BYTES
        ):
            yield start, end, range_entries
            range_entries = []
        start = start if range_entries else entry["offset"]
        end = entry["offset"] + entry["length"]
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _parse_record(member: bytes, entry: dict) -> dict:
    try:
        record = decode(zlib.decompress(member, GZIP))
        if record["record_id"] != entry["record_id"]:
            raise CorruptRecordError("the index lists another record")
    except (zlib.error, CorruptRecordError) as error:
        raise CorruptRecordError(
            f"{entry['file']} at {entry['offset']}: {error}"
        ) from error
    return record


def read_records(entries: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES) -> DataFrame:
    """Read the stored record for each index entry. Revisits have `payload_bytes` but no `payload`.

    The job fails if a record has a bad checksum or digest, or does not match its index entry.
    """

    def read_partition(batches: Batches) -> Batches:
        for file, file_entries in groupby(_iter_rows(batches), itemgetter("file")):
            filesystem, path = resolve_task_filesystem(file)
            with filesystem.open_input_file(path) as archive:
                for start, end, range_entries in coalesce_reads(
                    file_entries, max_gap_bytes
                ):
                    data = memoryview(archive.read_at(end - start, start))
                    members = (
                        data[entry["offset"] - start :][: entry["length"]]
                        for entry in range_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, members, range_entries)), RECORD_SCHEMA
                    )

    # Repartition explicitly: index entries are much smaller than their records, so Spark must not
    # size these tasks from the index.
    offset_bucket = F.floor(F.col("offset") / MAX_READ_BYTES)
    return (
        entries.select(*_LOCATION_FIELDS, "record_id")
        .repartition(task_count(entries.sparkSession), "file", offset_bucket)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def read_pages(index: DataFrame, predicate: Column) -> DataFrame:
    """Return `page_id`, `url` and `payload` for the responses and revisits matching `predicate`.

    A revisit resolves to the payload of its referenced response, which is read only once. The
    payload is null if that response is missing from the index.
    """
    selected = index.where(
        predicate & F.col("record_type").isin("response", "revisit")
    ).select(
        "page_id", "url", F.coalesce("refers_to_record", "record_id").alias("record_id")
    )
    responses = lookup_join(
        index, selected.select("record_id").distinct(), "record_id", "left_semi"
    )
    responses = responses.dropDuplicates(["record_id"])
    payloads = materialize(read_records(responses).select("record_id", "payload"))
    return lookup_join(selected, payloads, "record_id").drop("record_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the index and return each record's metadata."""
    index = write_archives(
        read_table(spark, data_dir, "pages"), allocate_temp_folder(spark, "warc").uri
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return read_records(index).select(*columns)
