"""Count co-occurrences for all item pairs that appear together in at least two baskets.

Pair generation is quadratic in basket size, so a single wholesale order could dominate the cost,
even though nearly all of its pairs occur only once. Baskets are therefore split by size:

- Narrow baskets are exploded into pairs, which are partially aggregated before the shuffle.
- Wide baskets are never exploded. An inverted index maps each item to the short list of wide
  baskets containing it, and a pair's count is the overlap of its two lists. A qualifying pair that
  is in no narrow basket must be in two wide ones, so it is found by intersecting those baskets.
  Every pair in such an intersection qualifies.

No basket or pair is skipped, and all counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.skew import skew_join, lookup_join
from weirhouse.sources.workspace import materialize

# Baskets up to this size are always treated as narrow.
SMALL_BASKET_SIZE = 64


def _find_wide_baskets(members: DataFrame, small_basket_size: int) -> DataFrame | None:
    """Return the baskets that are cheaper to intersect than to explode, or None if there are none.

    Per item, exploding is linear in basket size and intersecting is linear in the number of wide
    baskets. A basket is therefore wide only if its size is at least the number of wide baskets.
    This bounds both the item lists and the basket lists by the square root of the row count. The
    same bound applies to the number of distinct sizes collected to the driver.
    """
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    size_counts = (
        sizes.filter(F.col("size") > small_basket_size)
        .groupBy("size")
        .count()
        .collect()
    )
    wide_count, min_wide_size = 0, None
    for size, count in sorted(size_counts, reverse=True):
        wide_count += count
        if wide_count > size:
            break
        min_wide_size = size
    if min_wide_size is None:
        return None
    return materialize(sizes.filter(F.col("size") >= min_wide_size).select("basket"))


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a sorted array into one row per pair, expanding one element at a time."""
    remaining = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    exploded = df.select("*", F.posexplode(array_col).alias("_index", first_col))
    return exploded.withColumn(second_col, F.explode(remaining)).drop("_index")


def _join_item_baskets(
    pairs: DataFrame, item_baskets: DataFrame, how: str
) -> DataFrame:
    """Join (item, baskets) to both items of materialized pairs, as `baskets_a` and `baskets_b`."""
    joined = lookup_join(pairs, item_baskets.toDF("item_a", "baskets_a"), "item_a", how)
    return lookup_join(
        joined,
        item_baskets.toDF("item_b", "baskets_b"),
        "item_b",
        how,
        measured_on=pairs,
    )


def _count_narrow_pairs(members: DataFrame) -> DataFrame:
    baskets = members.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    pairs = _explode_pairs(baskets, "items", "item_a", "item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))


def _add_wide_pair_counts(
    narrow_counts: DataFrame, wide_members: DataFrame
) -> DataFrame:
    item_baskets = materialize(
        wide_members.groupBy("item").agg(
            F.sort_array(F.collect_list("basket")).alias("baskets")
        )
    )
    intersections = _explode_pairs(item_baskets, "baskets", "one", "other").select(
        "item", "baskets", F.xxhash64("one", "other").alias("intersection")
    )
    shared_baskets = F.array_intersect("baskets_a", "baskets_b")
    # Deduplicate item pairs by keeping only the intersection of their first two shared baskets.
    is_first = F.col("intersection") == F.xxhash64(
        F.get(shared_baskets, 0), F.get(shared_baskets, 1)
    )
    wide_pairs = (
        skew_join(
            intersections.toDF("item_a", "baskets_a", "intersection"),
            intersections.toDF("item_b", "baskets_b", "intersection"),
            "intersection",
        )
        .filter((F.col("item_a") < F.col("item_b")) & is_first)
        .select("item_a", "item_b", F.lit(0).alias("shared"))
    )
    candidates = materialize(
        narrow_counts.union(wide_pairs)
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
    )
    shared_count = F.col("shared") + F.coalesce(F.array_size(shared_baskets), F.lit(0))
    pairs_with_baskets = _join_item_baskets(candidates, item_baskets, "left")
    return pairs_with_baskets.select("item_a", "item_b", shared_count.alias("shared"))


def count_cooccurrences(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    small_basket_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return one row per item pair (`item_a` < `item_b`) that co-occurs in at least two baskets.

    `shared` counts the baskets containing both items, `baskets_a` and `baskets_b` count those
    containing each item, and `basket_count` is the total. Nulls and duplicate rows are ignored.
    """
    members = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    frequent_items = materialize(
        members.groupBy("item").count().filter(F.col("count") >= 2)
    )
    # Prune items that appear in only one basket, since they cannot be part of a qualifying pair.
    pruned_members = materialize(
        lookup_join(members, frequent_items, "item", "left_semi")
    )
    wide_baskets = _find_wide_baskets(pruned_members, small_basket_size)
    if wide_baskets is None:
        counts = _count_narrow_pairs(pruned_members)
    else:
        narrow_counts = _count_narrow_pairs(
            lookup_join(pruned_members, wide_baskets, "basket", "left_anti")
        )
        counts = _add_wide_pair_counts(
            narrow_counts,
            lookup_join(pruned_members, wide_baskets, "basket", "left_semi"),
        )
    pairs = materialize(counts.filter(F.col("shared") >= 2))
    basket_count = (
        members.agg(F.count_distinct("basket")).scalar().alias("basket_count")
    )
    return _join_item_baskets(pairs, frequent_items, "inner").select(
        "item_a", "item_b", "shared", "baskets_a", "baskets_b", basket_count
    )
