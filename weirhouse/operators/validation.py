"""Evaluate data quality checks as distributed aggregations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.columns import quoted
from weirhouse.operators.checks import WEIGHT, Check, Suite, Unique
from weirhouse.operators.frames import union_all

# Metrics a check can report. Those that do not apply are null; `success` is never null.
METRIC_TYPES = {
    "success": "boolean",
    "observed_value": "double",
    "element_count": "bigint",
    "missing_count": "bigint",
    "unexpected_count": "bigint",
    "unexpected_percent": "double",
}
_METRICS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()
)
RESULT_SCHEMA = (
    f"suite string, check_id int, check_type string, column_name string, {_METRICS_DDL}"
)


def _build_result_struct(check_id: int, check: Check) -> Column:
    metrics, null = check.measures(), F.lit(None)
    labels = (F.lit(label) for label in (check_id, check.check_type, check.column_name))
    return F.struct(*labels, *(metrics.get(name, null) for name in METRIC_TYPES)).cast(
        f"struct<check_id bigint, check_type string, column_name string, {_METRICS_DDL}>"
    )


def evaluate_checks(
    df: DataFrame,
    checks: Mapping[int, Check],
    by: Sequence[str] = (),
    slices: DataFrame | None = None,
) -> DataFrame:
    """Return one result row per check, identified by its key in `checks`.

    All checks share one scan that shuffles a single row per task, except that each column checked
    for uniqueness needs a count per value.

    With `by`, each group is validated independently in the same pass. `slices` lists groups to
    evaluate even if they have no rows.
    """
    results_by_unique_column = defaultdict(list)
    for check_id, check in checks.items():
        check.require_applicable(df.schema)
        column = check.column if isinstance(check, Unique) else None
        results_by_unique_column[column].append(_build_result_struct(check_id, check))

    weighted = df.withColumn(WEIGHT, F.lit(1))
    if slices is not None:
        weighted = union_all([weighted, slices.select(*by, F.lit(0).alias(WEIGHT))])

    def pre_aggregate(column: str | None) -> DataFrame:
        if column is None:
            return weighted
        group_keys = map(quoted, dict.fromkeys([*by, column]))
        return weighted.groupBy(*group_keys).agg(F.sum(WEIGHT).alias(WEIGHT))

    return union_all(
        pre_aggregate(column).groupBy(*by).agg(F.array(*results).alias("_results"))
        for column, results in results_by_unique_column.items()
    ).select(*by, F.inline("_results"))


def validate(
    df: DataFrame, suite: Suite, by: Sequence[str] = (), slices: DataFrame | None = None
) -> DataFrame:
    """Run a suite and return the `by` and `RESULT_SCHEMA` columns. See `evaluate_checks`."""
    results = evaluate_checks(df, dict(enumerate(suite.checks, start=1)), by, slices)
    return results.select(
        *by,
        F.lit(suite.name).alias("suite"),
        F.col("check_id").cast("int"),
        "check_type",
        "column_name",
        *METRIC_TYPES,
    )
