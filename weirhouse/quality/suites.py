"""Validate the raw tables with preset suites, row-level rules and config-driven checks."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.checks import (
    Check,
    DistinctInSet,
    InvalidCheckError,
    MatchesPattern,
    MinBetween,
    NotNull,
    RowCountBetween,
    Suite,
    Unique,
    ValuesBetween,
    build_check,
)
from weirhouse.operators.frames import inline_table, union_all, union_labelled
from weirhouse.operators.validation import RESULT_SCHEMA, evaluate_checks, validate
from weirhouse.shop import (
    AUDITED_TABLES,
    SCHEMAS,
    ShopDataset,
    get_full_table_name,
    build_default_suites,
)
from weirhouse.sources.declared import count_required_nulls
from weirhouse.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

# Row-level rules by table and rule id. Each tolerates one invalid row in 500.
RULE_TOLERANCE = 1 / 500
COLUMN_RULES = {
    "orders": {
        1: NotNull("customer_id", tolerance=RULE_TOLERANCE),
        2: MatchesPattern("order_id", "[0-9a-f]{32}", tolerance=RULE_TOLERANCE),
    },
    "customers": {
        3: MatchesPattern("customer_state", "[A-Z]{2}", tolerance=RULE_TOLERANCE)
    },
    "payments": {
        4: ValuesBetween("payment_installments", 1, 24, tolerance=RULE_TOLERANCE)
    },
    "reviews": {5: ValuesBetween("review_score", 1, 5, tolerance=RULE_TOLERANCE)},
    "order_items": {6: ValuesBetween("freight_value", 0, tolerance=RULE_TOLERANCE)},
}

# Maps Great Expectations expectation types to the equivalent check types.
EXPECTATION_TYPES = {
    "expect_table_row_count_to_be_between": "row_count_between",
    "expect_column_values_to_be_unique": "values_unique",
    "expect_column_distinct_values_to_be_in_set": "distinct_in_set",
    "expect_column_min_to_be_between": "min_between",
    "expect_column_values_to_not_be_null": "values_not_null",
    "expect_column_values_to_be_between": "values_between",
}


def _check_from_expectation(expectation: Mapping[str, Any]) -> Check:
    expectation_type = expectation["expectation_type"]
    kwargs = dict(expectation["kwargs"])
    if "mostly" in kwargs:
        kwargs["tolerance"] = round(1 - kwargs.pop("mostly"), 12)
    return build_check(
        EXPECTATION_TYPES.get(expectation_type, expectation_type), kwargs
    )


def suite_from_dict(config: Mapping[str, Any]) -> Suite:
    """Build a suite from `{"name": ..., "checks": [{"type": ..., ARGUMENT: ...}, ...]}`.

    Also accepts suites that list `expectations` from `EXPECTATION_TYPES`, where `mostly` is the
    fraction of rows that must pass. Unsupported types and arguments raise instead of being ignored.
    """
    if "expectations" in config:
        checks = [_check_from_expectation(entry) for entry in config["expectations"]]
        return Suite(config["expectation_suite_name"], checks)
    entries = map(dict, config["checks"])
    return Suite(
        config["name"], [build_check(entry.pop("type"), entry) for entry in entries]
    )


def read_suite(spark: SparkSession, path: str) -> Suite:
    """Read a suite from a JSON file; see `suite_from_dict`."""
    return suite_from_dict(json.loads(StoragePath(spark, path).read_text()))


def _check_from_definition(definition: Row, tables: Mapping[str, DataFrame]) -> Check:
    if definition.target_table not in tables:
        raise InvalidCheckError(f"unknown table {definition.target_table}")
    column = definition.target_column
    bounds = (definition.min_value, definition.max_value)
    match definition.check_type:
        case RowCountBetween.check_type:
            check = RowCountBetween(*bounds)
        case MinBetween.check_type:
            check = MinBetween(column, *bounds)
        case Unique.check_type:
            check = Unique(column)
        case DistinctInSet.check_type:
            check = DistinctInSet(column, definition.value_set or ())
        case unknown:
            raise InvalidCheckError(f"unknown check type {unknown}")
    check.require_applicable(tables[definition.target_table].schema)
    return check


def run_defined_checks(
    definitions: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one outcome per definition: `passed`, `failed`, or `error` if the definition is invalid.

    Definitions are hand-written configuration, collected to the driver to build the query plan. All
    checks on a table share one scan, regardless of suite.
    """
    checks: dict[str, dict[int, Check]] = defaultdict(dict)
    definition_rows = definitions.collect()
    for definition in definition_rows:
        try:
            check = _check_from_definition(definition, tables)
        except InvalidCheckError as error:
            log.warning("check %s is faulty: %s", definition.check_id, error)
        else:
            checks[definition.target_table][definition.check_id] = check

    labels = [(definition.check_id, definition.suite) for definition in definition_rows]
    spark = definitions.sparkSession
    success = F.col("success")
    empty_results = inline_table(spark, [], RESULT_SCHEMA).drop("suite")
    results = union_all(
        [
            empty_results,
            *(evaluate_checks(tables[name], checks[name]) for name in checks),
        ]
    )
    return (
        inline_table(spark, labels, "check_id bigint, suite string")
        .join(results, "check_id", "left")
        .select(
            "check_id",
            "suite",
            F.when(success, "passed")
            .when(~success, "failed")
            .otherwise("error")
            .alias("outcome"),
            F.coalesce("observed_value", "unexpected_count").alias("observed_value"),
        )
    )


def preset_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and metrics of each preset check on orders, customers and payments."""
    shop = ShopDataset(spark, data_dir)
    return union_all(
        validate(shop[name], suite) for name, suite in build_default_suites().items()
    )


def configured_suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks that analysts have configured in the check_definitions table."""
    shop = ShopDataset(spark, data_dir)
    tables = {get_full_table_name(name): shop[name] for name in AUDITED_TABLES}
    return run_defined_checks(shop.check_definitions, tables)


def column_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `COLUMN_RULES`, which, unlike the presets, tolerate a small fraction of invalid rows."""
    shop = ShopDataset(spark, data_dir)
    return union_all(
        evaluate_checks(shop[name], rules) for name, rules in COLUMN_RULES.items()
    ).select(
        F.col("check_id").cast("int").alias("rule_id"),
        (F.col("element_count") - F.col("missing_count")).alias("checked_rows"),
        F.col("unexpected_count").alias("unexpected_rows"),
        "unexpected_percent",
        "success",
    )


def required_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column to show what a schema-enforced load would reject and why."""
    shop = ShopDataset(spark, data_dir)
    null_counts = {
        get_full_table_name(t): count_required_nulls(shop[t], SCHEMAS[t])
        for t in AUDITED_TABLES
    }
    return union_labelled("table_name", null_counts)
