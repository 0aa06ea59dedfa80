"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents that share a hash prefix. Only buckets over the size limit are split,
on the next bit, so all other shards keep their name and contents as the corpus grows. A directory,
indexed by prefixes as long as the deepest bucket's, maps each hash to its bucket.

A bucket's id is its prefix with a leading 1 bit, so the parent of bucket n is n >> 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero, integer_divide
from weirhouse.llm.corpus import read_table, text_or_empty
from weirhouse.operators.frames import task_count
from weirhouse.operators.sequences import Preceding, across_ranges
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import (
    Store,
    materialize,
    scratch_store,
    allocate_temp_folder,
)

SHARD_BYTES = 64 << 20
HASH_BITS = 62
# Additional hash bits resolved in each pass; enough that a second pass is rarely needed.
BITS_PER_PASS = 4


class _BucketDirectory(NamedTuple):
    """A mapping from `slot`, a `depth`-bit hash prefix, to the buckets finalized in one pass."""

    depth: int
    slots: DataFrame
    overflows: bool


def _hash_address() -> Column:
    """Return the document's bucket id at the maximum depth."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return bits.bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(depth: int) -> Column:
    return F.shiftright("address", HASH_BITS - depth)


def _measure_buckets(sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Compute size statistics and a `splits` flag for each non-empty bucket at the given depths."""
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    row_stats = {
        "largest": F.col("bytes"),
        "first": F.col("address"),
        "last": F.col("address"),
    }
    leaf_stats = (
        sizes.withColumns(row_stats)
        .groupBy(_bucket_at_depth(depths[-1]).alias("leaf"))
        .agg(*aggregates)
    )
    ancestor = F.call_function("shiftright", F.col("leaf"), depths[-1] - F.col("depth"))
    return (
        leaf_stats.withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy("depth", ancestor.alias("bucket"))
        .agg(*aggregates)
        .withColumn(
            "splits", (F.col("bytes") > max_bytes) & (F.col("first") < F.col("last"))
        )
    )


def _build_directory(buckets: DataFrame, max_bytes: int) -> _BucketDirectory | None:
    """Build a directory of the unsplit buckets whose parent was split, if there are any."""
    unsplit = buckets.filter(~F.col("splits"))
    parents = unsplit.select(F.col("bucket").alias("parent"))
    overflows = F.col("bytes") > F.greatest("largest", F.lit(max_bytes))
    rows_per_page = F.greatest(
        integer_divide(F.lit(max_bytes), F.col("largest")), F.lit(1)
    )
    final_buckets = unsplit.join(
        parents, F.shiftright("bucket", 1) == F.col("parent"), "left_anti"
    )
    final_buckets = final_buckets.withColumn(
        "rows_per_page", F.when(overflows, rows_per_page)
    )
    depth, overflow_count = final_buckets.agg(
        F.max("depth"), F.count("rows_per_page")
    ).first()
    if depth is None:
        return None
    num_slots = F.call_function(
        "shiftleft", F.lit(1).cast("long"), depth - F.col("depth")
    )
    slots = F.sequence(
        F.col("bucket") * num_slots, F.col("bucket") * num_slots + (num_slots - 1)
    )
    entry = F.struct("bucket", "depth", "rows_per_page").alias("found")
    slot_entries = materialize(
        final_buckets.select(F.explode(slots).alias("slot"), entry)
    )
    return _BucketDirectory(depth, slot_entries, overflow_count > 0)


def _iter_directories(
    sizes: DataFrame, max_bytes: int, store: Store
) -> Iterator[_BucketDirectory]:
    """Yield one directory per pass. Later passes cover only buckets that are still oversized."""
    min_shards = sizes.agg(sum_or_zero("bytes")).first()[0] // max_bytes
    depths = range(min_shards.bit_length() + BITS_PER_PASS)
    while True:
        buckets = store(_measure_buckets(sizes, depths, max_bytes))
        if directory := _build_directory(buckets, max_bytes):
            yield directory
        oversized = buckets.filter(
            F.col("splits") & (F.col("depth") == depths[-1])
        ).select("bucket")
        if oversized.isEmpty():
            return
        sizes = sizes.withColumn("bucket", _bucket_at_depth(depths[-1]))
        sizes = store(
            lookup_join(sizes, oversized, "bucket", "left_semi").drop("bucket")
        )
        depths = range(depths.stop, min(depths.stop + BITS_PER_PASS, HASH_BITS + 1))


def _with_overflow_pages(rows: DataFrame) -> DataFrame:
    """Assign overflow pages to the rows of oversized, unsplittable buckets of any size."""
    overflows = F.col("rows_per_page").isNotNull()
    overflow_rows = materialize(
        rows.filter(overflows).withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = across_ranges(
        overflow_rows, ["bucket"], ["copy"], {"earlier": Preceding(F.sum, F.lit(1))}
    )
    page = integer_divide(F.coalesce("earlier", F.lit(0)), F.col("rows_per_page"))
    return rows.filter(~overflows).unionByName(
        numbered.withColumn("page", page).select(rows.columns)
    )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's `shard`, such as h0110, and `shard_depth`, the hash prefix length in bits.

    A shard holds at most `max_bytes` of UTF-8 text, with null counting as zero bytes. The only
    exception is a single text over the limit, which gets its own shard. The hash covers both id and
    text, so null and reused ids cause no skew. Rows with the same id and text stay together, and
    spill into overflow pages h0110-0, h0110-1 and so on if they exceed the limit.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address = _hash_address().alias("address")
    size = F.octet_length(text_or_empty()).alias("bytes")
    null_entry = F.lit(None).cast(
        "struct<bucket: long, depth: int, rows_per_page: long>"
    )
    rows = docs.select(
        F.struct("*").alias("document"), address, null_entry.alias("entry")
    )
    with scratch_store(docs.sparkSession) as store:
        sizes = store(docs.select(address, size))
        directories = list(_iter_directories(sizes, max_bytes, store))
        for depth, slots, _ in directories:
            rows, join_keys = (
                df.withColumn("slot", _bucket_at_depth(depth)) for df in (rows, sizes)
            )
            rows = lookup_join(rows, slots, "slot", measured_on=join_keys)
            rows = rows.withColumn("entry", F.coalesce("entry", "found")).drop("found")
    rows = rows.select("document", "entry.*", F.lit(None).cast("long").alias("page"))
    if any(directory.overflows for directory in directories):
        rows = _with_overflow_pages(rows)
    shard_name = F.concat_ws("-", F.overlay(F.bin("bucket"), F.lit("h"), 1), "page")
    document = (
        F.col("document")
        .withField("shard", shard_name)
        .withField("shard_depth", F.col("depth"))
    )
    return rows.select(document.alias("document")).select("document.*")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of `assign_shards` to a new folder, one file per shard, and read it back."""
    # Bucket ids are nearly consecutive, so unlike hashes they spread shards evenly over partitions.
    prefix, page = (F.split_part("shard", F.lit("-"), F.lit(part)) for part in (1, 2))
    bucket = F.conv(F.translate(prefix, "h", "1"), 2, 10).cast("long")
    num_partitions = task_count(sharded.sparkSession)
    partition_id = (
        bucket % num_partitions + F.coalesce(page.try_cast("long"), F.lit(0))
    ).cast("int")
    writer = sharded.repartitionById(num_partitions, partition_id).write
    writer.parquet(folder, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    stored = write_shards(sharded, allocate_temp_folder(spark, "shards").uri)
    size = F.octet_length(text_or_empty()).cast("long").alias("text_bytes")
    return stored.select("doc_id", "shard", "shard_depth", size)
