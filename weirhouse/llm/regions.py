"""Distributed pivot-based partitioning of shingle sets into regions that each fit in one task.

A member is a narrow row (region, set_id, weight, guest_levels); its shingles are joined in only to
compute distances. Bit `n` of `guest_levels` marks a member replicated from its home region by the
split at level `n`. Members that share such a bit are compared in another region, not in this one.

A core is a ball of half the radius. By the triangle inequality all its sets are pairwise linked, so
a large group of near-duplicates needs one distance computation per set instead of one per pair.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from weirhouse.llm.voronoi import NUM_PIVOTS, PROGRESS, ShingleSets, assign, in_core
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import Store, materialize

# Approximate shingle limit per task. The minimum weight also bounds the number of sets per task.
MAX_SHINGLES_PER_TASK = 1 << 19
MIN_SET_WEIGHT = 1 << 9

# Loads shrink geometrically from level to level, so no split ever reaches these bits.
_ROW_BLOCK, _COLUMN_BLOCK = 1 << 61, 1 << 62


class RegionLayout(NamedTuple):
    """The `members` (region, set_id, guest_levels, core) to compare, and `cores` (set_id, core)."""

    members: DataFrame
    cores: DataFrame


def weight(capacity: int) -> Column:
    """Compute a set's contribution to the task load from its `size`."""
    # Cap the weight so that even very large sets can share a task and be compared.
    return F.least(
        F.greatest("size", F.lit(MIN_SET_WEIGHT)), F.lit(capacity // 4)
    ).alias("weight")


def _child_region_id(*parts: Column | str) -> Column:
    return F.concat_ws("/", "region", *parts)


def _with_region_load(members: DataFrame) -> DataFrame:
    """Add each region's total weight as `load`, and drop regions with fewer than two members."""
    loads = members.groupBy("region").agg(
        F.sum("weight").alias("load"), F.count("*").alias("sets")
    )
    return lookup_join(
        members, loads.where(F.col("sets") > 1).drop("sets"), "region", "inner"
    )


def _with_shingles(members: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """Join each member to its shingles.

    Materializing the members gives Spark their size, so it can avoid shuffling the sets when there
    are few enough members to broadcast.
    """
    return store(members).join(sets.select("set_id", "shingles"), "set_id")


def _cogroup_with_pivots(members: DataFrame, capacity: int) -> PandasCogroupedOps:
    """Split members with shingles into task-sized slices and cogroup each with its region's pivots."""
    num_slices = F.ceil(F.col("load") / capacity)
    sampling_window = Window.partitionBy("region").orderBy(
        F.xxhash64("region", "set_id"), "set_id"
    )
    pivots = (
        members.withColumn("rank", F.row_number().over(sampling_window))
        .where(F.col("rank") <= NUM_PIVOTS)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .selectExpr("region AS pivot_region", "slice", "rank", "shingles AS pivot")
    )
    sliced = members.withColumn("slice", F.pmod(F.xxhash64("set_id"), num_slices))
    return sliced.groupBy("region", "slice").cogroup(
        pivots.groupBy("pivot_region", "slice")
    )


def _split_by_pivots(
    members: DataFrame, radius: Fraction, level: int, capacity: int
) -> DataFrame:
    """Assign members with shingles to the Voronoi cells of their region's pivots."""

    def assign_cells(members: pa.Table, pivots: pa.Table) -> pa.Table:
        row_indices = cells = home_cells = np.empty(0, np.int64)
        if len(members):
            shingles = (
                members["shingles"].chunks + pivots.sort_by("rank")["pivot"].chunks
            )
            set_indices = np.split(
                np.arange(len(members) + len(pivots)), [len(members)]
            )
            home_cells, in_cell = assign(
                ShingleSets(pa.concat_arrays(shingles)).distances(*set_indices), radius
            )
            row_indices, cells = np.nonzero(in_cell)
        assigned = members.drop_columns(["shingles", "slice"]).take(row_indices)
        return assigned.append_column("cell", [cells]).append_column(
            "home", [home_cells[row_indices]]
        )

    schema = f"{members.drop('shingles').schema.toDDL()}, cell long, home long"
    assigned = _cogroup_with_pivots(members, capacity).applyInArrow(
        assign_cells, schema
    )
    replica_bit = F.when(F.col("cell") != F.col("home"), 1 << level).otherwise(0)
    return assigned.select(
        _child_region_id("cell").alias("region"),
        "set_id",
        "weight",
        F.col("guest_levels").bitwiseOR(replica_bit).alias("guest_levels"),
        F.col("region").alias("parent"),
        F.col("load").alias("parent_load"),
    )


def _cores(members: DataFrame, radius: Fraction, capacity: int) -> DataFrame:
    """Assign a `core` to each set near a region's center, using the lowest region id if several match."""

    def filter_to_core(members: pa.Table, pivots: pa.Table) -> pa.Table:
        if len(members):
            ranked_pivots = pivots.sort_by("rank")["pivot"].combine_chunks()
            members = members.filter(
                in_core(members["shingles"].combine_chunks(), ranked_pivots, radius)
            )
        return members.select(["region", "set_id"])

    core_members = _cogroup_with_pivots(members, capacity).applyInArrow(
        filter_to_core, "region string, set_id long"
    )
    return core_members.groupBy("set_id").agg(F.min("region").alias("core"))


def _with_largest_core(
    members: DataFrame, cores: DataFrame, capacity: int
) -> DataFrame:
    """Add each member's `core` and, for regions over capacity, the `largest` core as (load, core)."""
    labelled = members.join(cores, "set_id", "left")
    largest_cores = (
        labelled.where((F.col("load") > capacity) & F.col("core").isNotNull())
        .groupBy("region", "core")
        .agg(F.sum("weight").alias("load"))
        .groupBy("region")
        .agg(F.max(F.struct("load", "core")).alias("largest"))
    )
    return lookup_join(
        labelled, materialize(largest_cores), "region", measured_on=members
    )


def _tile_oversized_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Split regions that are still over capacity into blocks, with one subregion per block pair.

    The largest core gets its own blocks, which are paired with the outer blocks but not each other.
    """
    in_largest_core = F.col("core") == F.col("largest.core")
    core_load = F.coalesce("largest.load", F.lit(0))
    num_core_blocks = F.ceil(2 * core_load / capacity)
    num_outer_blocks = F.ceil(2 * (F.col("load") - core_load) / capacity)
    num_outer_blocks = F.when(F.col("load") > capacity, num_outer_blocks).otherwise(1)
    num_buckets = F.when(in_largest_core, num_core_blocks).otherwise(num_outer_blocks)
    block = F.when(in_largest_core, num_outer_blocks).otherwise(0) + F.pmod(
        F.xxhash64("set_id"), num_buckets
    )
    num_paired_blocks = num_outer_blocks + F.when(in_largest_core, 0).otherwise(
        num_core_blocks
    )
    other_block = F.col("other_block")
    side_bit = (
        F.when(block < other_block, _ROW_BLOCK)
        .when(block > other_block, _COLUMN_BLOCK)
        .otherwise(0)
    )
    return (
        members.where(num_paired_blocks > 0)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
        )
        .select(
            _child_region_id(
                F.least(block, other_block), F.greatest(block, other_block)
            ).alias("region"),
            "set_id",
            F.col("guest_levels").bitwiseOR(side_bit).alias("guest_levels"),
            "core",
        )
    )


def partition_into_regions(
    components: DataFrame,
    sets: DataFrame,
    radius: Fraction,
    capacity: int,
    store: Store,
    find_cores: bool = False,
) -> RegionLayout:
    """Partition the sets so that every linked pair is compared exactly once or shares a core.

    Regions over `capacity` are split around pivots while that reduces the comparison cost enough.
    It does not when the replication windows cover almost every set, as with thousands of variants of
    one text. With `find_cores`, comparisons within the core of such a region are skipped. All other
    pairs are tiled, which distributes their comparisons evenly without missing any.
    """
    roots = components.join(sets, "set_id").select(
        F.col("island").cast("string").alias("region"),
        "set_id",
        weight(capacity),
        F.lit(0).cast("long").alias("guest_levels"),
    )
    members = store(_with_region_load(store(roots)))
    leaves = []
    for level in count():
        oversized = members.where(F.col("load") > capacity)
        if oversized.isEmpty():
            break
        oversized = _with_shingles(oversized, sets, store)
        children = store(
            _with_region_load(
                store(_split_by_pivots(oversized, radius, level, capacity))
            )
        )
        # A region's comparison cost is the square of its load.
        cost_share = (
            F.col("weight")
            / F.col("parent_load")
            * F.col("load")
            / F.col("parent_load")
        )
        cost_ratios = children.groupBy("parent").agg(F.sum(cost_share).alias("share"))
        accepted_splits = store(
            cost_ratios.where(F.col("share") <= PROGRESS).select("parent")
        )
        leaves.append(
            lookup_join(members, accepted_splits.toDF("region"), "region", "left_anti")
        )
        members = lookup_join(children, accepted_splits, "parent", "left_semi").drop(
            "parent", "parent_load"
        )

    members = union_all([*leaves, members])
    cores = inline_table(sets.sparkSession, [], "set_id long, core string")
    if find_cores and leaves:
        members = store(members)
        oversized = members.where(F.col("load") > capacity)
        oversized = _with_shingles(oversized, sets, store)
        cores = store(_cores(oversized, radius, capacity))
    return RegionLayout(
        store(
            _tile_oversized_regions(
                _with_largest_core(members, cores, capacity), capacity
            )
        ),
        cores,
    )
