"""Record each validation run's check results in a history table, and build a report from it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import day_of, run_name
from weirhouse.operators.checks import RowCountBetween, Suite, Unique
from weirhouse.operators.frames import as_schema, tasks_for, union_all
from weirhouse.operators.validation import RESULT_SCHEMA, validate
from weirhouse.shop import (
    NON_EMPTY_CHECK,
    AUDITED_TABLES,
    SCHEMAS,
    ORDER_STATUS_CHECK,
    ShopDataset,
    build_default_suites,
)
from weirhouse.sources.archives import (
    build_csv_member_map,
    field_named,
    is_well_formed,
    read_records,
)
from weirhouse.sources.compaction import compact_if_needed
from weirhouse.sources.inference import cast_columns
from weirhouse.sources.tables import Table, Tags
from weirhouse.sources.workspace import materialize, materialized
from weirhouse.sources.zones import Zone, create_temp_table, create_temp_zone

HISTORY_TABLE = "validation_results"
REPORT_TABLE = "quality_report"

DAILY_FEED_SUITE = Suite(
    "order_updates", [RowCountBetween(20), Unique("update_id"), ORDER_STATUS_CHECK]
)
BACKFILLED_UNTIL = date(2019, 3, 1)


def append_runs(history: Table, results: DataFrame, tags: Tags | None = None) -> None:
    """Append results to the history table, deriving `run_name` from their `run_time`."""
    runs = results.select(run_name("run_time").alias("run_name"), "*")
    if history.exists() and set(runs.columns) - set(history.published().schema.names):
        # Queries by name need the same schema in all files, so rewrite old runs with the new columns.
        history.replace(
            union_all([runs, history.read()]), tags={**history.tags(), **(tags or {})}
        )
    else:
        history.append(runs, tags=tags)
        compact_if_needed(history)


def append_new_runs(history: Table, results: DataFrame) -> None:
    """Append results like `append_runs`, skipping (run_time, suite) pairs already recorded."""
    if history.exists():
        existing_runs = history.read().select("run_time", "suite")
        results = results.join(
            existing_runs, existing_runs.columns, "left_anti"
        ).select(*results.columns)
    append_runs(history, results)


def summarize_runs(history: DataFrame) -> DataFrame:
    """Return check, column, pass and fail counts and the last successful run, per run and suite.

    Run metadata columns, such as an audit's table and verdict, are preserved. A run that ended
    before executing its checks has a check count of zero and is marked unsuccessful.
    """
    result_columns = {"run_time", "run_name", *as_schema(RESULT_SCHEMA).names}
    metadata_columns = [name for name in history.columns if name not in result_columns]
    runs = history.groupBy("run_time", "run_name", "suite", *metadata_columns).agg(
        F.count("check_id").cast("int").alias("check_count"),
        F.count_distinct("column_name").cast("int").alias("column_count"),
        F.count_if("success").cast("int").alias("passed_checks"),
        F.count_if(~F.col("success")).cast("int").alias("failed_checks"),
        F.coalesce(F.bool_and("success"), F.lit(False)).alias("success"),
    )
    suite_window = Window.partitionBy("suite").orderBy("run_time")
    last_good_run = F.max(F.when(F.col("success"), F.col("run_name"))).over(
        suite_window
    )
    return runs.withColumn("last_good_run", last_good_run).drop("run_time")


def publish_report(quality_zone: Zone) -> Table:
    """Summarize a zone's validation history and write the report to the same zone."""
    history = quality_zone.table(HISTORY_TABLE).read()
    report = quality_zone.table(REPORT_TABLE)
    report.replace(summarize_runs(history.coalesce(tasks_for(history))))
    return report


def _daily_run_time(time_column: str) -> Column:
    return day_of(time_column).cast("timestamp_ntz").alias("run_time")


def validate_daily(df: DataFrame, suite: Suite, time_column: str) -> DataFrame:
    """Run the suite for each calendar day that has rows, in a single pass."""
    return validate(
        df.select("*", _daily_run_time(time_column)), suite, by=["run_time"]
    )


def validate_exports(records: DataFrame, suites: Mapping[str, Suite]) -> DataFrame:
    """Run each table's suite once per export on the well-formed records from `read_records`.

    Schemas are not enforced here: missing columns and values of the wrong type count as null. Only
    the checked columns are selected, and all exports are validated in a single pass.
    """
    checked_columns = {
        check.column_name for suite in suites.values() for check in suite.checks
    } - {None}
    source_table = F.when(is_well_formed(), F.col("table_name")).alias("table_name")
    untyped_df = materialize(
        records.select(
            _daily_run_time("export_date"),
            source_table,
            *map(field_named, checked_columns),
        )
    )
    run_times = untyped_df.filter(F.col("table_name").isNull()).select("run_time")

    def validate_table(name: str, suite: Suite) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        typed_df = cast_columns(
            untyped_df.filter(F.col("table_name") == name), column_types
        )
        return validate(typed_df, suite, by=["run_time"], slices=run_times)

    return union_all(validate_table(name, suite) for name, suite in suites.items())


def validation_history(
    spark: SparkSession, data_dir: str, backfilled_until: date = BACKFILLED_UNTIL
) -> DataFrame:
    """Validate each day of the order feed and return the run history.

    Days before `backfilled_until` are backfilled first, then the remaining days are appended.
    """
    history = create_temp_table(spark, HISTORY_TABLE)
    daily_results = validate_daily(
        ShopDataset(spark, data_dir).updates, DAILY_FEED_SUITE, "received_at"
    )
    with materialized(daily_results) as results:
        is_backfill = day_of("run_time") < backfilled_until
        append_new_runs(history, results.filter(is_backfill))
        append_new_runs(history, results.filter(~is_backfill))
    observed_count = F.coalesce(
        "unexpected_count", F.col("observed_value").cast("bigint")
    )
    return history.read().select(
        "run_name",
        "run_time",
        "check_id",
        observed_count.alias("observed_count"),
        "success",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every export, record the results, then publish and return the per-run summary."""
    quality_zone = create_temp_zone(spark, "quality")
    records = read_records(
        ShopDataset(spark, data_dir).archives, build_csv_member_map(AUDITED_TABLES)
    )
    append_new_runs(
        quality_zone.table(HISTORY_TABLE),
        validate_exports(records, build_default_suites(NON_EMPTY_CHECK)),
    )
    return publish_report(quality_zone).read()
