"""A blocked Bloom filter built from Spark expressions, used to prefilter rows before a shuffle join.

Each key hashes to one cache-line-sized block and sets one bit in each of the block's eight words
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each block is
a row, so a bitwise OR aggregation builds the filter and a single broadcast join probes it.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName, as_column, unique_column_name
from weirhouse.operators.frames import MIN_TASK_BYTES
from weirhouse.sources.workspace import materialize

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
# Gives a false positive rate of about 0.1%.
BYTES_PER_KEY = 2
MAX_FILTER_BYTES = 64 << 20


class BloomProbeResult(NamedTuple):
    """Rows split by whether their key is definitely absent from the filter or possibly present."""

    absent: DataFrame
    possible: DataFrame


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return the key's single-bit mask for each word in its block."""
    secondary_hash = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    bit_offsets = (
        F.shiftright(secondary_hash, 6 * i).bitwiseAND(63)
        for i in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame, which is scanned twice.

    The filter is capped at `max_bytes` to bound the broadcast size. Exceeding its capacity raises
    the false positive rate but never causes false negatives.
    """

    def __init__(self, keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> None:
        target_blocks = ceil(keys_df.count() * BYTES_PER_KEY / BLOCK_BYTES)
        self._block_count = max(min(target_blocks, max_bytes // BLOCK_BYTES), 1)
        self._key_type = keys_df.schema[0].dataType
        hashes_df = keys_df.toDF("key").select(F.xxhash64("key").alias("hash"))
        word_aggs = (
            F.bit_or(mask).alias(f"word{i}")
            for i, mask in enumerate(_bit_masks(F.col("hash")))
        )
        by_block = hashes_df.groupBy(
            F.pmod("hash", F.lit(self._block_count)).alias("block")
        )
        num_partitions = ceil(self._block_count * BLOCK_BYTES / MIN_TASK_BYTES)
        self._blocks = materialize(by_block.agg(*word_aggs).coalesce(num_partitions))

    def screen(self, df: DataFrame, key: ColumnOrName) -> BloomProbeResult:
        """Split `df` into definite misses and possible matches on `key`, without a shuffle."""
        temp_cols = [
            unique_column_name(df, name) for name in ("hash", *self._blocks.columns)
        ]
        key_hash, block, *words = map(F.col, temp_cols)
        probed_df = df.withColumn(
            temp_cols[0], F.xxhash64(as_column(key).cast(self._key_type))
        ).join(
            F.broadcast(self._blocks.toDF(*temp_cols[1:])),
            block == F.pmod(key_hash, F.lit(self._block_count)),
            "left",
        )
        bit_checks = (
            word.bitwiseAND(mask) != 0
            for word, mask in zip(words, _bit_masks(key_hash))
        )
        is_hit = F.coalesce(reduce(and_, bit_checks), F.lit(False))
        return BloomProbeResult(
            probed_df.filter(~is_hit).drop(*temp_cols),
            probed_df.filter(is_hit).drop(*temp_cols),
        )
