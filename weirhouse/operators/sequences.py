"""Running aggregates over ordered rows, without shuffling a whole group to one task.

A window function sorts each group in a single task. `across_ranges` produces the same result for
groups of any size, and `scan_per_key` applies it to hot keys only.

Sums, minimums and maximums over preceding rows can express the common window functions. A row
number is a sum of ones, and a lag is the maximum of a struct that starts with the sort columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName, as_column
from weirhouse.operators.frames import task_count, union_all
from weirhouse.operators.skew import HotKeys
from weirhouse.sources.workspace import materialize

_RANGE = "_range"


class Preceding(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of a value over all preceding rows; null for the first row."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName


SortOrder = Sequence[ColumnOrName]
Scan = Callable[
    [DataFrame, Sequence[str], SortOrder, Mapping[str, Preceding]], DataFrame
]


def in_window(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Preceding],
) -> DataFrame:
    """Add one column per measure using a standard window, for groups that fit in one task."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: agg_fn(value).over(window) for name, (agg_fn, value) in measures.items()}
    )


def across_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Preceding],
) -> DataFrame:
    """Add one column per measure, for groups of any size or the whole table if `group` is empty.

    Rows are range-partitioned evenly. Each partition runs its own window, seeded with an offset
    row that aggregates all preceding partitions, so only partition totals go through a single task.
    The partitioned data is materialized first because it is read twice, and Spark would otherwise
    sample different range boundaries for each read.
    """
    range_partitioned = rows.repartitionByRange(*group, *order)
    with_range_id = materialize(
        range_partitioned.withColumn(_RANGE, F.spark_partition_id())
    )
    with_values = with_range_id.withColumns(
        {name: as_column(value) for name, (_, value) in measures.items()}
    )
    aggregates = {
        name: Preceding(agg_fn, name) for name, (agg_fn, _) in measures.items()
    }

    partition_cols = [*group, _RANGE]
    totals = with_values.groupBy(*partition_cols).agg(
        *(agg_fn(n).alias(n) for agg_fn, n in aggregates.values())
    )
    offsets = in_window(totals, group, [_RANGE], aggregates)
    with_offsets = union_all([offsets, with_values.withColumn("_is_row", F.lit(True))])
    # Hash partitioning would assign several ranges to some tasks and leave others empty.
    repartitioned = with_offsets.repartitionById(task_count(rows.sparkSession), _RANGE)
    scanned = in_window(
        repartitioned,
        partition_cols,
        [F.asc_nulls_first("_is_row"), *order],
        aggregates,
    )
    return scanned.filter("_is_row").select(*rows.columns, *measures)


def scan_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Apply a transformation that scans each key's rows in order.

    `transform(rows, scan)` receives `in_window` for regular keys and `across_ranges` for hot keys.
    """
    hot_keys = HotKeys.measure(rows if measured_on is None else measured_on, key)
    if hot_keys is None:
        return transform(rows, in_window)
    regular_rows, hot_rows = hot_keys.split(rows)
    return transform(regular_rows, in_window).unionByName(
        transform(hot_rows, across_ranges)
    )
