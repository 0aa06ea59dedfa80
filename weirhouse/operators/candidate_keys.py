"""Discover all candidate keys: minimal column sets that uniquely identify a row.

Testing all subsets would shuffle the table hundreds of times. Instead, each pass tests only the
minimal remaining candidates and uses their collisions to prune the search. The columns on which
two distinct rows match form an agree set, and no subset of it can be a key. The search converges
in a few passes.

Column sets are represented as bitmasks, where bit i corresponds to column i.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The number of candidates can grow exponentially with the number of columns.
MAX_COLUMNS = 12
# One collision is enough to reject a candidate. Collecting more only reduces the number of passes.
COLLISIONS_PER_CANDIDATE = 16


class KeyDiscoveryResult(NamedTuple):
    keys: list[tuple[str, ...]]
    distinct_rows: int


def _is_subset(subset: int, superset: int) -> bool:
    return subset & superset == subset


def _get_minimal_candidates(num_columns: int, agree_sets: Collection[int]) -> set[int]:
    """Return the minimal non-empty column sets that are not a subset of any agree set."""
    column_masks = [1 << bit for bit in range(num_columns)]
    candidates = set(column_masks)
    for agree_set in sorted(agree_sets, key=int.bit_count, reverse=True):
        rejected = {
            candidate for candidate in candidates if _is_subset(candidate, agree_set)
        }
        extended = {
            base | mask
            for base in rejected
            for mask in column_masks
            if not mask & agree_set
        }
        pool = (candidates - rejected) | extended
        candidates = {
            mask
            for mask in pool
            if not any(_is_subset(other, mask) for other in pool - {mask})
        }
    return candidates


def _fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit row hash. Null indicators are included because Spark's hash skips nulls."""
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns))


def _evaluate_candidates(df: DataFrame, candidates: Sequence[int]) -> list[Row]:
    """Group by every candidate in a single pass and find groups with multiple distinct rows.

    Returns one row per candidate with its group count (`groups`) and a sample of fingerprint pairs
    for colliding rows (`clashes`). The sample is non-empty if the candidate has any collision.
    """
    candidate = F.col("candidate")
    fingerprint = F.col("fingerprint")
    masked_columns = (
        F.when(F.getbit(candidate, F.lit(bit)) == 1, F.col(name))
        for bit, name in enumerate(df.columns)
    )
    collision = F.when(F.col("one") != F.col("other"), F.struct("one", "other"))
    return (
        df.withColumn("fingerprint", _fingerprint(df))
        .withColumn("candidate", F.explode(F.lit(list(candidates))))
        .groupBy(candidate, *masked_columns)
        .agg(F.min(fingerprint).alias("one"), F.max(fingerprint).alias("other"))
        .groupBy(candidate, F.pmod("one", COLLISIONS_PER_CANDIDATE))
        .agg(
            F.count("*").alias("groups"),
            F.min(collision.one).alias("one"),
            F.min_by("other", collision.one).alias("other"),
        )
        .groupBy(candidate)
        .agg(
            F.sum("groups").alias("groups"), F.collect_list(collision).alias("clashes")
        )
        .collect()
    )


def _find_agree_sets(
    df: DataFrame, collisions: Collection[tuple[int, int]]
) -> set[int]:
    """Collect the colliding rows and return the agree set of each pair."""
    fingerprints = list({fingerprint for pair in collisions for fingerprint in pair})
    fingerprinted = df.select(_fingerprint(df).alias("fingerprint"), "*")
    colliding_rows = (
        fingerprinted.filter(F.col("fingerprint").isin(fingerprints))
        .distinct()
        .collect()
    )
    row_values = {fingerprint: row for fingerprint, *row in colliding_rows}
    return {
        sum(
            (x == y) << bit
            for bit, (x, y) in enumerate(zip(row_values[left], row_values[right]))
        )
        for left, right in collisions
    }


def find_minimal_keys(df: DataFrame) -> KeyDiscoveryResult:
    """Find all minimal keys of a table's distinct rows, checking every row. Nulls compare equal."""
    names, num_columns = df.columns, len(df.columns)
    if num_columns > MAX_COLUMNS:
        raise ValueError(f"choose at most {MAX_COLUMNS} columns to search for keys")
    renamed = df.toDF(*(f"c{bit}" for bit in range(num_columns)))
    agree_sets: set[int] = set()
    group_counts: dict[int, int] = {}
    candidates = _get_minimal_candidates(num_columns, agree_sets)
    while untested := sorted(candidates - group_counts.keys()):
        results = _evaluate_candidates(renamed, untested)
        group_counts |= dict.fromkeys(untested, 0)
        group_counts |= {result.candidate: result.groups for result in results}
        agree_sets |= {result.candidate for result in results if result.clashes}
        if collisions := [pair for result in results for pair in result.clashes]:
            agree_sets |= _find_agree_sets(renamed, collisions)
        candidates = _get_minimal_candidates(num_columns, agree_sets)
    keys = [
        tuple(n for bit, n in enumerate(names) if key >> bit & 1)
        for key in sorted(candidates)
    ]
    return KeyDiscoveryResult(keys, distinct_rows=group_counts[min(candidates)])
