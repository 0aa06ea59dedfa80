"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which excludes the common case of joining to an aggregate. These joins sample the join key instead.
Each hot key's rows are distributed across salt buckets (slices), and the other side's matching rows
are replicated to every bucket. Without hot keys, a regular join is used. The result is the same
either way.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from weirhouse.functions.columns import quoted, unique_column_name
from weirhouse.operators.frames import (
    estimated_bytes,
    inline_table,
    is_broadcastable,
    task_count,
)
from weirhouse.session import run_concurrently

# A key is hot if it exceeds a quarter of the average rows per task. Salt buckets are much smaller
# than that because they are hash-partitioned, and a few large ones would collide in the same task.
HOT_KEYS_PER_TASK = 4
SLICES_PER_TASK = 32
SAMPLED_ROWS_PER_TASK = 400
# Estimating the row count from the byte size avoids a scan. Overestimating the key width is safer.
GUESSED_KEY_BYTES = 100

_HOT_KEY = "_hot_key"
_SLICES = "_slices"


def row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows evenly.

    A hash is used instead of a random number because task retries must be deterministic.
    Including the input partition ID spreads out duplicate rows from different partitions.
    """
    hashable_cols = (quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    return F.hash(*hashable_cols, F.spark_partition_id())


def _get_most_frequent_keys(
    keys: DataFrame, fraction: float, limit: int
) -> tuple[int, list[tuple]]:
    """Sample the keys and return the sample size and the most frequent keys with their counts."""
    groups = keys.sample(fraction, seed=0).rollup(_HOT_KEY)
    counts = groups.agg(
        F.count("*").alias("rows"), F.grouping(_HOT_KEY).alias("is_total")
    )
    top = counts.orderBy(F.desc("is_total"), F.desc("rows")).take(limit + 1)
    return (top[0].rows if top else 0), [(value, count) for value, count, _ in top[1:]]


class HotKeys:
    """The skewed values of a key column and the number of salt buckets for each."""

    def __init__(self, key: str, slices: DataFrame) -> None:
        self.key = key
        self._slices = slices

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> HotKeys | None:
        """Detect hot keys, which may include null. Return None if there are none.

        A hot key must exceed a fixed fraction of the sample, so there are fewer than
        `HOT_KEYS_PER_TASK` per task regardless of table size. This bounds the data collected and
        broadcast. Sampling only affects partitioning, never which rows are returned.
        """
        if is_broadcastable(df):
            return None
        keys = df.select(F.col(key).alias(_HOT_KEY))
        num_tasks = task_count(df.sparkSession)
        max_keys = HOT_KEYS_PER_TASK * num_tasks
        target_size = SAMPLED_ROWS_PER_TASK * num_tasks
        estimated_rows = max(estimated_bytes(keys) // GUESSED_KEY_BYTES, target_size)
        sample_size, counts = _get_most_frequent_keys(
            keys, target_size / estimated_rows, max_keys
        )
        if sample_size < target_size < estimated_rows:
            sample_size, counts = _get_most_frequent_keys(
                keys, target_size / max(keys.count(), target_size), max_keys
            )

        hot_threshold = max(sample_size / max_keys, 1)
        slice_size = max(sample_size / (SLICES_PER_TASK * num_tasks), 1)
        slices = [
            (value, ceil(count / slice_size))
            for value, count in counts
            if count > hot_threshold
        ]
        schema = keys.schema.toNullable().add(_SLICES, IntegerType())
        return (
            cls(key, inline_table(df.sparkSession, slices, schema)) if slices else None
        )

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add `salt_col`, distributing each hot key's rows across its salt buckets."""
        salt = F.coalesce(F.pmod(row_hash(df), F.col(salt_col)), F.lit(0))
        return self._join(df, "left", salt_col).withColumn(salt_col, salt)

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets."""
        salts = F.sequence(F.lit(0), F.coalesce(F.col(salt_col) - 1, F.lit(0)))
        return self._join(df, "left", salt_col).withColumn(salt_col, F.explode(salts))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str, slices: str = _SLICES) -> DataFrame:
        hot_key_col = unique_column_name(df, _HOT_KEY)
        condition = F.col(self.key).eqNullSafe(F.col(hot_key_col))
        hot_keys = F.broadcast(self._slices.toDF(hot_key_col, slices))
        return df.join(hot_keys, condition, how).drop(hot_key_col)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    measured_on: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a lookup table with few rows per key.

    `how` is left, inner, left_semi or left_anti. Skew detection rescans its input, so if `df` is
    expensive to compute, pass the materialized source of its keys as `measured_on`.
    `strategy` is a join hint, such as shuffle_hash, used when `lookup` is too large to broadcast.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a copied key"
        )
    if is_broadcastable(lookup):
        # Without an explicit hint, AQE may fall back to a shuffle join on the skewed key.
        return df.join(F.broadcast(lookup), key, how)
    salt_cols = []
    if hot_keys := HotKeys.measure(df if measured_on is None else measured_on, key):
        salt_cols = [unique_column_name(df, "_salt")]
        df = hot_keys.scatter(df, *salt_cols)
        lookup = hot_keys.replicate(lookup, *salt_cols)
    return df.join(
        lookup.hint(strategy) if strategy else lookup, [key, *salt_cols], how
    ).drop(*salt_cols)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    measured_on: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, either or both of which may be skewed on `key`."""
    detect_hot_keys = partial(HotKeys.measure, key=key)
    left_hot, right_hot = run_concurrently(
        left.sparkSession, detect_hot_keys, measured_on or (left, right)
    )
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_salt")
        left = left_hot.scatter(left, salt_cols[-1])
        right = left_hot.replicate(right, salt_cols[-1])
    if right_hot:
        salt_cols.append("_right_salt")
        left = right_hot.replicate(left, salt_cols[-1])
        right = right_hot.scatter(right, salt_cols[-1])
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)
