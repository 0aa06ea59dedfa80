import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import column, plan_of, collect_sorted_rows
from weirhouse.functions.calendar import timestamp_ntz_lit
from weirhouse.operators.checks import (
    DistinctInSet,
    InvalidCheckError,
    MatchesPattern,
    MinBetween,
    NotNull,
    RowCountBetween,
    Suite,
    Unique,
    ValuesBetween,
)
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.operators.validation import evaluate_checks, validate
from weirhouse.quality.history import append_new_runs, summarize_runs
from weirhouse.quality.suites import read_suite, suite_from_dict
from weirhouse.shop import ShopDataset, build_default_suites


def result(df, check):
    [row] = validate(df, Suite("suite", [check])).collect()
    return row


def test_row_count_bounds_are_inclusive(spark):
    outcomes = [
        result(spark.range(size), RowCountBetween(2, 3)).success for size in range(5)
    ]
    assert outcomes == [False, False, True, True, False]


@pytest.mark.parametrize(
    ("check", "values", "expected"),
    [
        (Unique("value"), ["a", "a", "b", "c", None, None], (False, 6, 2, 2, 50.0)),
        (Unique("value"), ["a", "A", None, None], (True, 4, 2, 0, 0.0)),
        (Unique("value"), [], (True, 0, 0, 0, None)),
        (DistinctInSet("value", ["a", "b"]), ["a", None], (True, 2, 1, 0, 0.0)),
        (
            DistinctInSet("value", ["a", None]),
            ["a", "a", "A", "", None],
            (False, 5, 1, 2, 50.0),
        ),
        (DistinctInSet("value", []), ["a", None], (False, 2, 1, 1, 100.0)),
        (DistinctInSet("value", []), [None], (True, 1, 1, 0, None)),
        (NotNull("value"), ["", None], (False, 2, 0, 1, 50.0)),
        (
            MatchesPattern("value", "a|b"),
            ["a", "b", "ab", "a\n", None],
            (False, 5, 1, 2, 50.0),
        ),
    ],
)
def test_row_level_checks_count_violations(spark, check, values, expected):
    actual = result(column(spark, values), check)
    assert (actual.success, *actual[-4:]) == expected and actual.observed_value is None


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 5.0, None], (True, 0.0)),
        ([0.01, 5.0], (False, 0.01)),
        ([-1.0, 0.0], (False, -1.0)),
        ([None], (False, None)),
        ([], (False, None)),
    ],
)
def test_min_between_requires_non_null_minimum_in_range(spark, values, expected):
    actual = result(column(spark, values, "double"), MinBetween("value", 0, 0))
    assert (actual.success, actual.observed_value) == expected


@pytest.mark.parametrize(("size", "passes"), [(500, True), (499, False)])
def test_tolerance_boundary_is_exact(spark, size, passes):
    assert (
        result(spark.range(size), ValuesBetween("id", 1, tolerance=0.002)).success
        is passes
    )


@pytest.mark.parametrize(
    "check", [Unique("VALUE"), MinBetween("value"), NotNull("other")]
)
def test_rejects_check_incompatible_with_schema(spark, check):
    with pytest.raises(InvalidCheckError):
        result(column(spark, ["a"]), check)


def test_batched_checks_match_individual_results(spark, awkward_shop):
    orders = ShopDataset(spark, awkward_shop)["orders"]
    checks = dict(
        enumerate([*build_default_suites()["orders"].checks, Unique("customer_id")])
    )
    individual_df = union_all(
        evaluate_checks(orders.repartition(5), {n: check})
        for n, check in checks.items()
    )
    assert collect_sorted_rows(evaluate_checks(orders, checks)) == collect_sorted_rows(
        individual_df
    )


def test_suite_uses_single_scan_with_column_pruning(spark, sample_shop):
    plan = plan_of(
        validate(
            ShopDataset(spark, sample_shop)["payments"],
            build_default_suites()["payments"],
        )
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<payment_type:string,payment_value:double>" in plan


def test_validates_each_slice_independently_including_empty_slices(spark):
    df = inline_table(
        spark, [(1, "a"), (2, "a"), (None, "b"), (None, "b")], "day int, id string"
    )
    suite = Suite("suite", [RowCountBetween(1), Unique("id")])
    results = validate(
        df, suite, by=["day"], slices=column(spark, [1, 3], "int", "day")
    )
    failures = results.filter(~F.col("success")).select("day", "check_id")
    assert results.count() == 8 and collect_sorted_rows(failures) == [(3, 1), (None, 2)]


def test_parses_native_and_great_expectations_suite_formats(spark, tmp_path):
    bounds = {"column": "price", "min_value": 0}
    native_config = {"name": "prices", "checks": [{"type": "min_between", **bounds}]}
    expectations = [
        {"expectation_type": "expect_column_min_to_be_between", "kwargs": bounds}
    ]
    (tmp_path / "suite.json").write_text(json.dumps(native_config))
    assert (
        read_suite(spark, str(tmp_path / "suite.json"))
        == suite_from_dict(
            {"expectation_suite_name": "prices", "expectations": expectations}
        )
        == Suite("prices", [MinBetween("price", 0)])
    )


def test_converts_mostly_to_tolerance():
    expectation_type = "expect_column_values_to_not_be_null"
    kwargs = {"column": "name", "mostly": 0.95}
    expectations = [{"expectation_type": expectation_type, "kwargs": kwargs}]
    suite = suite_from_dict(
        {"expectation_suite_name": "names", "expectations": expectations}
    )
    assert suite.checks == [NotNull("name", tolerance=0.05)]


@pytest.mark.parametrize(
    "checks", [[], [{"type": "tidy"}], [{"type": "values_unique", "on": "a"}]]
)
def test_suite_from_dict_rejects_invalid_config(checks):
    with pytest.raises(InvalidCheckError):
        suite_from_dict({"name": "faulty", "checks": checks})


def test_history_deduplicates_runs_and_tracks_last_success(spark, table):
    suite = Suite("suite", [RowCountBetween(1), Unique("value")])
    for day, values in [
        (1, ["a", "a"]),
        (2, ["a"]),
        (3, []),
        (2, ["recorded", "again", "again"]),
    ]:
        results = validate(column(spark, values), suite)
        append_new_runs(
            table,
            results.withColumn("run_time", timestamp_ntz_lit(datetime(2018, 1, day))),
        )
    assert collect_sorted_rows(summarize_runs(table.read())) == [
        ("20180101-000000", "suite", 2, 1, 1, 1, False, None),
        ("20180102-000000", "suite", 2, 1, 2, 0, True, "20180102-000000"),
        ("20180103-000000", "suite", 2, 1, 1, 1, False, "20180102-000000"),
    ]
