"""Compact the small files created by appends to keep table reads fast."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.frames import inline_table
from weirhouse.operators.skew import row_hash
from weirhouse.sources.tables import NULL_PARTITION, Table, partition_of

SMALL_FILE_BYTES = 32 << 20
MERGED_FILE_BYTES = 128 << 20
WRITES_BETWEEN_COMPACTIONS = 16
MAX_COMPACTION_PASSES = 3


class FileStats(NamedTuple):
    """File count, total size and largest file size (in bytes) for a set of data files."""

    files: int
    size: int
    largest: int


def _compute_file_stats(sizes: list[int]) -> FileStats:
    return FileStats(len(sizes), sum(sizes), max(sizes, default=0))


def _list_file_sizes(table: Table) -> dict[str, dict[str, list[int]]]:
    """Return the table's file sizes, grouped by partition and then by folder."""
    partitions = {}
    for folder in table.published().folders:
        partitions.setdefault(partition_of(folder), {})[folder] = (
            table.path / folder
        ).file_sizes()
    return partitions


def get_partition_stats(table: Table) -> dict[str, FileStats]:
    """Return file statistics for each partition of a table."""
    return {
        name: _compute_file_stats(sum(folders.values(), []))
        for name, folders in _list_file_sizes(table).items()
    }


def _find_folders_to_compact(table: Table, small_bytes: int) -> dict[str, int]:
    """Return small-file folders and their total sizes, for partitions with too many files."""
    candidates = {}
    for folders in _list_file_sizes(table).values():
        file_count, total_bytes, _ = _compute_file_stats(sum(folders.values(), []))
        if file_count > 1 + total_bytes // small_bytes:
            folder_stats = {
                folder: _compute_file_stats(sizes) for folder, sizes in folders.items()
            }.items()
            candidates |= {
                folder: stats.size
                for folder, stats in folder_stats
                if stats.size < stats.files * small_bytes
            }
    return candidates


def _repartition_for_compaction(
    table: Table, folders: dict[str, int], file_bytes: int
) -> DataFrame:
    """Read `folders` and repartition the rows into one Spark partition per output file."""
    partition_sizes = Counter()
    for folder, size in folders.items():
        partition_sizes[partition_of(folder)] += size
    file_counts = [size // file_bytes + 1 for size in partition_sizes.values()]
    layout = zip(partition_sizes, accumulate(file_counts, initial=0), file_counts)
    # Safe to broadcast: with at most one row per partition, it is smaller than the table manifest.
    layout = inline_table(
        table.spark, layout, "_partition string, _first_file int, _files int"
    )
    df = table.read(folders)
    partition_cols = table.version().partition_by
    partition_value = (
        F.coalesce(df[partition_cols[-1]].cast("string"), F.lit(NULL_PARTITION))
        if partition_cols
        else ""
    )
    file_index = F.coalesce(
        F.col("_first_file") + F.pmod(row_hash(df), "_files"), F.lit(0)
    )
    joined = df.join(
        F.broadcast(layout), F.col("_partition") == partition_value, "left"
    )
    return joined.repartitionById(sum(file_counts), file_index).drop(*layout.columns)


def compact(
    table: Table,
    small_bytes: int = SMALL_FILE_BYTES,
    file_bytes: int = MERGED_FILE_BYTES,
) -> None:
    """Merge small files into files of roughly `file_bytes`, leaving the data unchanged.

    Partitions with at most `1 + size // small_bytes` files are skipped, as are folders of large
    files in other partitions, so a rerun is a no-op. Files are replaced atomically, so compaction
    is safe to interrupt.
    """
    if file_bytes < 2 * small_bytes:
        raise ValueError("file_bytes must be at least twice small_bytes")
    # Merged files compress better and can end up small enough to need another pass.
    for _ in range(MAX_COMPACTION_PASSES):
        if not (folders := _find_folders_to_compact(table, small_bytes)):
            return
        table.replace_folders(
            _repartition_for_compaction(table, folders, file_bytes), folders
        )


def compact_if_needed(table: Table) -> None:
    """Compact the table every `WRITES_BETWEEN_COMPACTIONS` writes.

    Call this after every append so the folder count scales with data size rather than write count.
    """
    if table.published().number % WRITES_BETWEEN_COMPACTIONS == 0:
        compact(table)
