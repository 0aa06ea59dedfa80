"""Compare profiling and cleaning jobs that have no reference SQL with exact results computed in Python."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from tests.support import read_dicts, collect_sorted_rows, run_sql
from tests.test_operators import brute_force_keys
from weirhouse.operators.checks import (
    DistinctInSet,
    MinBetween,
    RowCountBetween,
    Unique,
)
from weirhouse.plans.dimensions import standardize_city_names
from weirhouse.plans.drills import compact_appended_table
from weirhouse.quality import screens
from weirhouse.quality.discovery import (
    discover_candidate_keys,
    discover_foreign_keys,
    infer_checks,
    infer_foreign_keys,
    suggest_checks,
)
from weirhouse.quality.suites import run_defined_checks
from weirhouse.shop import AUDITED_TABLES, SCHEMAS, ShopDataset, get_full_table_name


def values(data_dir, table, column_name):
    return [
        row[column_name]
        for row in read_dicts(data_dir, table)
        if row[column_name] is not None
    ]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_cardinality_is_within_tolerance_for_every_column(spark, any_shop):
    actual = collect_sorted_rows(screens.approx_column_cardinality(spark, any_shop))
    assert len(actual) == 18
    for table, column_name, non_null_rows, estimate in actual:
        non_null_values = values(any_shop, table, column_name)
        assert estimate <= non_null_rows == len(non_null_values) and (
            estimate == 0
        ) == (not non_null_values)
        assert is_close_count(estimate, len(set(non_null_values)))


def test_quantile_rank_error_is_within_half_a_percent(spark, any_shop):
    amounts_by_type = defaultdict(list)
    for row in read_dicts(any_shop, "shop_payments"):
        if row["payment_value"] is not None:
            amounts_by_type[row["payment_type"]].append(row["payment_value"])
    actual = collect_sorted_rows(screens.approx_payment_quantiles(spark, any_shop))
    assert [row[:2] for row in actual] == collect_sorted_rows(
        product(amounts_by_type, (1, 25, 50, 75, 99))
    )
    for payment_type, percentile, count, value in actual:
        sorted_amounts = sorted(amounts_by_type[payment_type])
        assert count == len(sorted_amounts) and value in sorted_amounts
        assert (
            bisect_left(sorted_amounts, value) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_amounts, value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_hot_keys_include_heavy_hitters_and_exclude_rare_values(spark, any_shop):
    hot_keys = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(screens.approx_hot_keys(spark, any_shop))
    }
    for table, join_keys in screens.JOIN_KEYS.items():
        for join_key in join_keys:
            counts = Counter(values(any_shop, get_full_table_name(table), join_key))
            total = counts.total()
            for value, count in counts.items():
                if reported := hot_keys.pop(
                    (get_full_table_name(table), join_key, value), None
                ):
                    assert (
                        reported[0] == total
                        and abs(reported[1] - count) <= total / 100 <= count
                    )
                else:
                    assert count < total / 50
    assert not hot_keys


def test_candidate_keys_match_brute_force(spark, any_shop):
    expected = []
    for table in AUDITED_TABLES:
        rows = [
            tuple(row.values())
            for row in read_dicts(any_shop, get_full_table_name(table))
        ]
        keys, distinct_rows = brute_force_keys(SCHEMAS[table].names, rows)
        expected += [
            (get_full_table_name(table), ",".join(key), len(key), distinct_rows)
            for key in keys
        ]
    assert collect_sorted_rows(
        discover_candidate_keys(spark, any_shop)
    ) == collect_sorted_rows(expected)


def test_suggested_checks_pass_on_source_tables(spark, any_shop):
    tables = {
        get_full_table_name(name): ShopDataset(spark, any_shop)[name]
        for name in SCHEMAS
    }
    results = run_defined_checks(suggest_checks(spark, any_shop), tables).collect()
    assert len({row.suite for row in results}) == 6
    assert {row.outcome for row in results} == {"passed"}


def test_inferred_checks_match_column_profiles(spark):
    columns = "id", "id % 50 - 1 AS signed", "if(id < 60, 'b', 'a') AS code"
    assert list(infer_checks(spark.range(100).selectExpr(*columns))) == [
        RowCountBetween(90),
        Unique("id"),
        MinBetween("id", 0),
        DistinctInSet("code", ["a", "b"]),
    ]


def test_infers_no_value_set_for_id_free_text_or_high_cardinality_columns(spark):
    columns = "'s1' AS seller_id", "'good' AS review_title", "string(id % 50) AS colour"
    assert list(infer_checks(spark.range(100).selectExpr(*columns))) == [
        RowCountBetween(90)
    ]


def test_infers_foreign_key_from_small_child_to_large_parent(spark):
    child_tables = {
        "nine of ten": spark.range(-1, 9),
        "eight of ten": spark.range(992, 1002),
    }
    actual = infer_foreign_keys({"parent": spark.range(1000), **child_tables})
    assert collect_sorted_rows(actual) == [
        ("nine of ten", "id", "parent", "id", 10, 0.9, 0.009)
    ]


def test_discovers_foreign_keys_in_small_dataset(spark, small_shop):
    assert {
        row[:3] for row in collect_sorted_rows(discover_foreign_keys(spark, small_shop))
    } >= {
        ("shop_order_items", "seller_id", "shop_sellers"),
        ("shop_products", "product_category_name", "shop_category_names"),
    }


def test_weekly_appends_are_compacted_into_one_file_per_month(spark, any_shop):
    counts_sql = """
        SELECT strftime(updated_at, '%Y-%m'), count(*), count(DISTINCT update_id),
            count(DISTINCT order_id), count(DISTINCT date_trunc('week', received_at))
        FROM order_updates GROUP BY ALL"""
    actual = compact_appended_table(spark, any_shop).collect()
    assert collect_sorted_rows([row[:5] for row in actual]) == collect_sorted_rows(
        run_sql(counts_sql, any_shop)
    )
    assert all(
        row.files_before >= row.week_count and row.files_after == 1 for row in actual
    )
    assert all(0 < row.largest_file_bytes == row.bytes_after for row in actual)


def test_city_names_map_to_most_frequent_spelling(spark, any_shop):
    def normalize(city):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", city)
            if unicodedata.category(c) != "Mn"
        )
        return re.sub("[ \t\r\n]+", " ", "".join(base_chars).lower()).strip(" ")

    customers = read_dicts(any_shop, "shop_customers")
    pairs = ((row["customer_state"], row["customer_city"]) for row in customers)
    counts = Counter(pair for pair in pairs if pair[1] is not None)
    variants = defaultdict(list)
    for (state, city), count in counts.items():
        variants[state, normalize(city)].append((-count, city))
    expected = [
        (s, c, n, normalize(c), min(variants[s, normalize(c)])[1])
        for (s, c), n in counts.items()
    ]
    assert collect_sorted_rows(
        standardize_city_names(spark, any_shop)
    ) == collect_sorted_rows(expected)
