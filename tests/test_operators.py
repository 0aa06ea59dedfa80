"""Check generic operators against brute-force results, using large-table query plans."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, plan_of, collect_sorted_rows
from weirhouse.operators.candidate_keys import find_minimal_keys
from weirhouse.operators.components import connected_components
from weirhouse.operators.cooccurrence import count_cooccurrences
from weirhouse.operators.frames import inline_table
from weirhouse.operators.quantiles import percentiles
from weirhouse.operators.sequences import Preceding, across_ranges, in_window
from weirhouse.operators.skew import HotKeys, skew_join, lookup_join
from weirhouse.operators.upsert import first_per_key
from weirhouse.session import temporary_settings

pytestmark = pytest.mark.usefixtures("at_scale")


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame where a third of rows are duplicates with key 0 and a third have null keys."""
    number = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    key = F.when(F.col("id") % 3 != 1, number)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), number.alias("number")
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_spreads_duplicates_and_null_keys_across_partitions(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(30_000).toDF("key")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(df, lookup_df, "key")) < 1 / 4


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    df = make_skewed_df(spark, 3000)
    hot_keys = HotKeys.measure(df, "key")
    reordered = df.sortWithinPartitions(F.desc("number"))
    assert collect_sorted_rows(hot_keys.scatter(df, "salt")) == collect_sorted_rows(
        hot_keys.scatter(reordered, "salt")
    )


def test_hot_keys_are_detected_despite_inflated_size_estimate(spark):
    joined = make_skewed_df(spark).join(spark.range(30_000).toDF("number"), "number")
    _, hot_df = HotKeys.measure(joined, "key").split(joined)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(0,), (None,)]


def test_uniform_keys_are_not_salted(spark):
    df = spark.range(30_000).toDF("key")
    assert HotKeys.measure(df, "key") is None
    assert "_salt" not in plan_of(lookup_join(df, df, "key"))


def test_lookup_join_respects_broadcast_threshold(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        small, large = (spark.range(size).toDF("key") for size in (100, 100_000))
        assert "Exchange hashpartitioning" not in plan_of(
            lookup_join(make_skewed_df(spark), small, "key")
        )
        assert "_salt" in plan_of(lookup_join(make_skewed_df(spark), large, "key"))


def test_skew_join_handles_hot_keys_on_both_sides(spark):
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 450).toDF("key", "other")
    assert collect_sorted_rows(skew_join(left, right, "key")) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert max_partition_fraction(skew_join(left, right, "key")) < 1 / 3


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = plan_of(first_per_key(make_skewed_df(spark, 300), "key", [F.desc("number")]))
    assert (
        "Partial"
        in plan.split("Exchange")[-1].split("WindowGroupLimit")[1].splitlines()[0]
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_range_partitioned_aggregates_match_single_window(spark, group):
    rng = random.Random(1)
    teams = ["a", "a", "b", None]
    data = [(rng.choice(teams), n, rng.choice([None, -3, 8, n])) for n in range(900)]
    df = inline_table(spark, data, "team string, n int, value long")
    aggregates = {
        agg.__name__: Preceding(agg, "value") for agg in (F.sum, F.min, F.max)
    }
    args = df, group, [F.desc("n")], aggregates
    assert collect_sorted_rows(across_ranges(*args)) == collect_sorted_rows(
        in_window(*args)
    )


@pytest.mark.parametrize("block_width", [0.01, 7, 10**6])
def test_percentiles_are_exact_at_any_block_width(spark, block_width):
    rng = random.Random(2)
    groups = {
        "ties": [5.0] * 400 + [rng.uniform(-50, 50) for _ in range(301)],
        None: [1.0, 2.0],
        "one": [-3.0, None],
        "none": [None],
    }
    df = inline_table(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    percents = {f"p{percent}": percent for percent in (0, 1, 25, 50, 99, 100)}
    expected = [("none", 0, *[None] * len(percents))]
    for name in groups.keys() - {"none"}:
        non_null = [value for value in groups[name] if value is not None]
        expected.append(
            (
                name,
                len(non_null),
                *np.percentile(non_null, [*percents.values()]).tolist(),
            )
        )
    assert_same_rows(percentiles(df, ["g"], "v", percents, block_width), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 1100)
    chain = nodes[:600]
    star = nodes[600:1097]
    ring = nodes[1097:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    rng.shuffle(edges)
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    actual = connected_components(
        inline_table(spark, edges * 2, "a long, b long").repartition(8)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("small_basket", [3, 1000])
def test_cooccurrence_counts_are_independent_of_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(4)
    sizes = [60, 50, 50, 30, 9, 9, 9, 9, 9, 9] + [rng.randint(1, 4) for _ in range(80)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    data = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = inline_table(spark, [*data, *data[:9], (999, None)], "cart int, good int")
    assert collect_sorted_rows(
        count_cooccurrences(df, "cart", "good", small_basket)
    ) == collect_sorted_rows(expected)


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS cart", "id AS good")
    df = large_basket.union(
        inline_table(spark, [(1, 5), (1, 7), (1, -1)], large_basket.schema)
    )
    assert collect_sorted_rows(count_cooccurrences(df, "cart", "good")) == [
        (5, 7, 2, 2, 2, 2)
    ]


def brute_force_keys(columns, rows):
    distinct, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for subset in combinations(range(len(columns)), size):
            is_unique = len({tuple(row[i] for i in subset) for row in distinct}) == len(
                distinct
            )
            if is_unique and not any(set(key) <= set(subset) for key in keys):
                keys.append(subset)
    return {tuple(columns[i] for i in key) for key in keys}, len(distinct)


@pytest.mark.parametrize("size", [0, 1, 6, 40, 400])
def test_minimal_keys_match_brute_force(spark, size):
    rng = random.Random(size)
    columns = ["a", "b.c", "d", "e", "f"]
    data = [
        tuple(rng.choice([None, *range(n)]) for n in (1, 2, 4, 9, 40))
        for _ in range(size)
    ] * 2
    actual = find_minimal_keys(
        inline_table(spark, data, ", ".join(f"`{name}` int" for name in columns))
    )
    assert (set(actual.keys), actual.distinct_rows) == brute_force_keys(columns, data)
