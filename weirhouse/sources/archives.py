"""Spark source that expands zip archives (one per row) into one row per member or record.

An archive is invalid if it is `unreadable` (not a zip, truncated or failing its checksum) or
`unsafe` (a member path is absolute or has a `..` segment). Invalid archives are reported and their
contents are skipped entirely.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructType

from weirhouse.operators.frames import estimated_bytes, tasks_for
from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.unzip import PART, cut_into_parts, split_records, write_members

ARCHIVE_SCHEMA = (
    StructType()
    .add("archive_id", LongType(), nullable=False)
    .add("export_date", DateType(), nullable=False)
    .add("sender", StringType(), nullable=False)
    .add("zip_bytes", BinaryType(), nullable=False)
)
RECORD_SCHEMA = (
    "archive_id bigint, export_date date, sender string, problem string, member_path string, "
    "table_name string, header array<string>, record_number bigint, fields array<string>, "
    "undecodable boolean"
)
MEMBER_SCHEMA = "archive_id bigint, member_path string, outcome string, size_bytes bigint, sha256 string"

MAX_CHUNK_BYTES = 16 << 20


def read_zip_files(spark: SparkSession, path: str, export_date: date) -> DataFrame:
    """Read the zip files under a path or glob as one export; `sender` is set to the file path."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("path", "content").alias("archive_id"),
        F.lit(export_date).alias("export_date"),
        F.col("path").alias("sender"),
        F.col("content").alias("zip_bytes"),
    )


def build_csv_member_map(tables: Iterable[str]) -> dict[str, str]:
    """Build the default member mapping: NAME.csv, in any folder, maps to table NAME."""
    return {f"{table}.csv": table for table in tables}


def _distribute_members(
    archives: DataFrame, member_names: Container[str] | None = None
) -> DataFrame:
    """Validate each archive once, before the shuffle, and repartition it into size-bounded chunks.

    Parsing takes ten times as long as validation, so large archives must be spread across tasks.
    Only the compressed bytes of the members selected by `member_names` are shuffled.
    """
    archives = archives.select(*ARCHIVE_SCHEMA.names)
    total_bytes = estimated_bytes(archives)
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, total_bytes // MAX_CHUNK_BYTES), tasks_for(archives)
    )
    chunk_bytes = min(total_bytes // num_partitions, MAX_CHUNK_BYTES)
    chunks = archives.mapInArrow(
        lambda batches: cut_into_parts(batches, chunk_bytes, member_names),
        from_arrow_schema(PART),
    )
    partition_id = F.pmod(
        F.hash("archive_id").cast("long") + F.col("part"), num_partitions
    ).cast("int")
    return chunks.repartitionById(num_partitions, partition_id)


def extract_members(archives: DataFrame, destination: str) -> DataFrame:
    """Extract every file member to destination/ARCHIVE_ID/PATH when the result is evaluated.

    The result has one row per extracted file and one per invalid archive. Extraction is idempotent
    and never overwrites different content. All executors must share the destination.
    """
    output_uri = StoragePath(archives.sparkSession, destination).absolute().uri
    return _distribute_members(archives).mapInArrow(
        lambda batches: write_members(batches, output_uri), MEMBER_SCHEMA
    )


def read_records(
    archives: DataFrame, members: Mapping[str, str], headers_only: bool = False
) -> DataFrame:
    """Parse CSV members into records of string fields. `members` maps file names to table names.

    The result has three row types, so a single pass covers archives, headers and records:

    - one per archive, with a null `table_name` and a `problem` if the archive is invalid;
    - one per file, with `record_number` 0 and the header as its `fields`;
    - one per record, numbered from 1. Quoted line breaks do not start a new record.

    A record is `malformed` if its field count differs from that of its `header`, or if it is
    `undecodable` as UTF-8, in which case invalid bytes are escaped. `layout` is the header's hash.
    """
    members = dict(members)
    records = _distribute_members(archives, members).mapInArrow(
        lambda batches: split_records(batches, members, headers_only), RECORD_SCHEMA
    )
    malformed = is_record() & (
        (F.size("fields") != F.size("header")) | F.col("undecodable")
    )
    return records.withColumns({"malformed": malformed, "layout": F.xxhash64("header")})


def is_header() -> Column:
    return F.col("table_name").isNotNull() & (F.col("record_number") == 0)


def is_record() -> Column:
    return F.col("record_number") > 0


def is_well_formed() -> Column:
    return is_record() & ~F.col("malformed")


def field_named(name: str) -> Column:
    """Return a record's raw value for column `name`, or null if its file has no such column."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias(
        name
    )


def bad_archives(records: DataFrame) -> DataFrame:
    """Return the archives rejected by `read_records`, with the rejection reason."""
    rejected = records.where(
        F.col("table_name").isNull() & F.col("problem").isNotNull()
    )
    return rejected.select("archive_id", "export_date", "sender", "problem")
