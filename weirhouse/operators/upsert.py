"""Upsert keyed changes into stored tables, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from weirhouse.functions.calendar import month_number
from weirhouse.operators.frames import (
    as_schema,
    estimated_bytes,
    repartition_for_write,
    task_count,
)
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.tables import Table, Tags

# Each bucket is a directory that merges list, open and rewrite, so small ones add too much overhead.
BUCKET_BYTES = 128 << 20

_BUCKET = "key_bucket"
_BUCKET_COUNT_TAG = "bucket_count"
_MONTH_TAG = "buckets_by_month_of"


def first_per_key(rows: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def latest_per_key(rows: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, comparing `version_cols` from left to right."""
    return first_per_key(rows, key, [F.desc(name) for name in version_cols])


def merge_latest(
    existing: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Merge `changes` into `existing`, keeping only the latest row for each changed key.

    Existing rows without a version are replaced by any change to their key, and are otherwise all
    retained. The merge is idempotent and independent of the order in which changes are applied.
    """
    has_version = F.col(version_cols[0]).isNotNull()
    unchanged = lookup_join(
        existing.filter(~has_version), changes.select(key).distinct(), key, "left_anti"
    )
    candidates = existing.filter(has_version).unionByName(changes)
    return unchanged.unionByName(latest_per_key(candidates, key, version_cols))


def _collect_partition_values(partitions: DataFrame) -> list:
    """Collect distinct partition values to the driver, at most one per partition directory."""
    return [value for (value,) in partitions.distinct().collect()]


def in_partitions(column: str, values: Sequence) -> Column:
    """Build a predicate that matches the given partition values, which may include null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values


def _find_partitions_for_keys(
    table: Table, partition_by: str, keys: DataFrame
) -> DataFrame:
    """Find the partitions that contain the distinct `keys`, scanning only the key column."""
    [key] = keys.columns
    matched = lookup_join(
        table.read().select(key, partition_by), keys, key, "left_semi"
    )
    return matched.select(partition_by)


def replace_keys(
    table: Table,
    partition_by: str,
    keys: DataFrame,
    rows: DataFrame,
    *,
    may_leave: bool = True,
) -> list:
    """Atomically delete the rows matching `keys` (one column, distinct) and insert `rows`.

    Only partitions containing one of the keys before or after the change are rewritten, and their
    values are returned. Partitions left empty are dropped. Both inputs are read twice, so
    materialize them first. Pass `may_leave=False` to skip the key lookup if no key can leave its
    partition.
    """
    affected = rows.select(partition_by)
    if may_leave:
        affected = affected.union(_find_partitions_for_keys(table, partition_by, keys))
    affected = _collect_partition_values(affected)
    retained = lookup_join(
        table.read_partitions(affected), keys, *keys.columns, "left_anti"
    )
    merged = repartition_for_write(rows.unionByName(retained), partition_by)
    table.replace_partitions(merged, partition_by, affected)
    return affected


def _estimate_bucket_count(rows: DataFrame, by_month_of: str | None) -> int:
    """Estimate the bucket count for `rows`, or for their largest month if they have `by_month_of`."""
    size_bytes = estimated_bytes(rows)
    if size_bytes >= BUCKET_BYTES and by_month_of in rows.columns:
        monthly_counts = rows.groupBy(month_number(by_month_of)).count()
        max_month_rows, total_rows = monthly_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        size_bytes = size_bytes * max_month_rows // total_rows if total_rows else 0
    return min(task_count(rows.sparkSession), size_bytes // BUCKET_BYTES + 1)


class KeyedTable:
    """A table that supports upserts by key and rewrites only the affected buckets.

    Rows are hash-partitioned into buckets by key. Most changes affect recent rows, which hashing
    alone would spread across the whole table. Setting `by_month_of` to a timestamp column that
    rarely changes gives each month its own buckets. The bucket count is fixed on the first write:
    the session's task count, or fewer if the `sized_for` DataFrame would not fill that many.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        sized_for: DataFrame | None = None,
        by_month_of: str | None = None,
    ) -> None:
        self.table = table
        self.key = key
        if tags := table.tags():
            bucket_count = tags.get(_BUCKET_COUNT_TAG, "")
            by_month_of = tags.get(_MONTH_TAG)
        elif sized_for is None:
            bucket_count = task_count(table.spark)
        else:
            bucket_count = _estimate_bucket_count(sized_for, by_month_of)
        self._layout = {
            _BUCKET_COUNT_TAG: str(bucket_count),
            _MONTH_TAG: by_month_of or "",
        }

    def read(self) -> DataFrame:
        return self.table.read().drop(_BUCKET)

    def replace(self, rows: DataFrame) -> None:
        self.table.replace(self._arranged(rows), _BUCKET, self._layout)

    def create_if_missing(self, schema: StructType | str) -> None:
        table_schema = StructType(list(as_schema(schema))).add(_BUCKET, LongType())
        self.table.create_if_missing(table_schema, _BUCKET, self._layout)

    def rewrite(
        self,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tags: Tags | None = None,
    ) -> None:
        """Rewrite the buckets affected by `changes` by applying `transform` to their rows."""
        self._rewrite(changes.select(self.key).distinct(), changes, transform, tags)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, tags: Tags | None = None
    ) -> None:
        """Delete rows matching the distinct `keys` and insert `rows`, whose keys must be among them."""
        keys = keys.select(self.key)

        def delete_and_insert(existing: DataFrame) -> DataFrame:
            return rows.unionByName(lookup_join(existing, keys, self.key, "left_anti"))

        self._rewrite(keys, rows, delete_and_insert, tags)

    def _rewrite(
        self,
        keys: DataFrame,
        new_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tags: Tags | None,
    ) -> None:
        if self._layout[_MONTH_TAG]:
            old_buckets = _find_partitions_for_keys(self.table, _BUCKET, keys)
            affected = _collect_partition_values(
                old_buckets.union(new_rows.select(self._bucket()))
            )
        else:
            affected = _collect_partition_values(keys.select(self._bucket()))
        updated = self._arranged(
            transform(self.table.read_partitions(affected).drop(_BUCKET))
        )
        self.table.replace_partitions(updated, _BUCKET, affected, tags)

    def _bucket(self) -> Column:
        bucket_count = int(self._layout[_BUCKET_COUNT_TAG])
        bucket = F.pmod(F.xxhash64(self.key), F.lit(bucket_count))
        if time_col := self._layout[_MONTH_TAG]:
            return (
                F.coalesce(month_number(time_col), F.lit(0)).cast("long") * bucket_count
                + bucket
            )
        return bucket

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return repartition_for_write(rows.withColumn(_BUCKET, self._bucket()), _BUCKET)
