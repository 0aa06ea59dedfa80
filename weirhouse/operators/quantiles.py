"""Exact order statistics for groups of any size.

Spark's `percentile` and `median` collect all of a group's distinct values in one task. This module
buckets values into fixed-width blocks instead. The first pass counts values per block to locate
the block containing each target rank. The second pass counts and sorts values in those blocks
only. A task processes one group's block totals or one block's distinct values, never a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.columns import integer_divide
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import materialize

Rank = Callable[[Column], Column]


def nearest_rank(numerator: int, denominator: int) -> Rank:
    """Return a rank function that computes ceil(count * numerator / denominator)."""
    return lambda count: integer_divide(
        count * numerator + (denominator - 1), denominator
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    block_width: float,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's `value_count` and the value at each rank (null for all-null groups).

    Ranks are 1-based, ascending, and computed from the non-null count. `totals` are additional
    sums or counts to compute per group. `block_width` only affects load balancing; the best width
    is about the square root of the value range, measured in the values' smallest increment.
    `df` is scanned twice, so materialize it first if it is expensive to compute.
    """
    totals = totals or {}
    # A struct join key makes the join null-safe for the grouping columns.
    block_key = F.struct(
        *group_cols, F.floor(F.col(value_col) / block_width).alias("_block")
    ).alias("_cell")
    running_window = Window.partitionBy(*group_cols).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_size = F.col("_size")
    offset = F.col("_below")
    count = F.col("value_count")
    contains_rank = (
        (rank(count) - offset).between(1, block_size) for rank in ranks.values()
    )
    target_blocks = materialize(
        df.groupBy(*group_cols, block_key["_block"].alias("_block"))
        .agg(
            F.count(value_col).alias("_size"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select(
            F.struct(*group_cols, "_block").alias("_cell"),
            block_size,
            (F.sum(block_size).over(running_window) - block_size).alias("_below"),
            F.sum(block_size).over(group_window).alias("value_count"),
            *(F.sum(name).over(group_window).alias(name) for name in totals),
        )
        .filter(reduce(or_, contains_rank, count == 0))
    )
    cumulative_count = offset + F.sum("_copies").over(
        Window.partitionBy("_cell").orderBy("_value")
    )
    rank_values = (
        F.min(F.when(F.col("_reached") >= rank(count), F.col("_value"))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        lookup_join(
            df.select(block_key, F.col(value_col).alias("_value")),
            target_blocks,
            "_cell",
            "inner",
        )
        .groupBy(*target_blocks.columns, "_value")
        .agg(F.count("*").alias("_copies"))
        .select("*", "_cell.*", cumulative_count.alias("_reached"))
        .groupBy(*group_cols, "value_count", *totals)
        .agg(*rank_values)
    )


def _neighbour_rank(percent: int, upper: bool) -> Rank:
    return (
        lambda count: integer_divide((count - 1) * percent + (99 if upper else 0), 100)
        + 1
    )


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    block_width: float,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact percentiles per group with linear interpolation. See `values_at_ranks`.

    The 50th percentile is the median, and the 100th is the maximum.
    """
    ranks, interpolated = {}, {}
    for name, percent in percents.items():
        low, high = f"_{name}_low", f"_{name}_high"
        ranks[low], ranks[high] = _neighbour_rank(percent, False), _neighbour_rank(
            percent, True
        )
        fraction = (F.col("value_count") - 1) * percent % 100 / 100
        interpolated[name] = F.col(low) + fraction * (F.col(high) - F.col(low))
    bounds = values_at_ranks(df, group_cols, value_col, ranks, block_width, totals)
    return bounds.withColumns(interpolated).drop(*ranks)
