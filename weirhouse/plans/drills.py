"""Storage smoke tests: exercise copies, overwrites, compaction and crash recovery on real tables.

Run them when migrating to a new cluster or file system. Each uses its own tables and reports the
state visible to readers after every step.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.calendar import day_of, timestamp_ntz_lit
from weirhouse.functions.money import money_sum
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.plans.audit import Gate, shop_requirements
from weirhouse.plans.landing import held_export
from weirhouse.plans.mart import (
    MART_TABLE,
    register_shop_as_staging,
    consolidate,
    mart_rows,
)
from weirhouse.quality.history import HISTORY_TABLE, REPORT_TABLE
from weirhouse.session import run_concurrently
from weirhouse.shop import (
    NON_EMPTY_CHECK,
    AUDITED_TABLES,
    BY_PURCHASE_YEAR,
    PURCHASED_AT,
    ShopDataset,
)
from weirhouse.sources.archives import build_csv_member_map
from weirhouse.sources.compaction import compact, get_partition_stats
from weirhouse.sources.exports import unpacked
from weirhouse.sources.tables import CopyPreconditionError, WriteDisposition, copy_table
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.zones import (
    Zone,
    work_namespace,
    create_temp_table,
    create_temp_zone,
)

BY_UPDATE_MONTH = TimePartitioning("updated_at", "update_month", "month")
AUDIT_TRAIL_SCHEMA = (
    "export_date date, phase string, table_name string, verdict string, recorded_checks bigint, "
    "failed_checks bigint, staged_export_date date, staged_rows bigint"
)
COMPACTION_SCHEMA = (
    "update_month string, files_before bigint, files_after bigint, bytes_after bigint, "
    "largest_file_bytes bigint"
)
CUTOVER_YEAR = 2018


def _snapshot(summary: DataFrame) -> DataFrame:
    """Materialize a small summary (at most one row per year) before its source table changes."""
    return inline_table(summary.sparkSession, summary.collect(), summary.schema)


def _total_value(amount_col: str) -> Column:
    return F.coalesce(money_sum(amount_col), F.lit(0.0)).alias("total_value")


def copy_table_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy payments to one table with each write disposition and return one row per attempt."""
    payments = ShopDataset(spark, data_dir)["payments"]
    vouchers = payments.filter(F.col("payment_type") == "voucher")
    copy_steps = [
        partial(copy_table, payments, create=False),
        partial(copy_table, payments, disposition=WriteDisposition.IF_EMPTY),
        partial(copy_table, payments, disposition=WriteDisposition.IF_EMPTY),
        partial(copy_table, payments, disposition=WriteDisposition.APPEND),
        partial(copy_table, vouchers),
    ]
    report = []
    with work_namespace(spark, "copies") as namespace:
        destination = namespace.table("payments")
        for copy_number, run_copy in enumerate(copy_steps, start=1):
            outcome, stats = "copied", (None, None)
            try:
                run_copy(destination)
            except CopyPreconditionError:
                outcome = "refused"
            if destination.exists():
                stored = namespace.read("payments")
                [stats] = stored.agg(
                    F.count("*"), _total_value("payment_value")
                ).collect()
            report.append((copy_number, outcome, *stats))
    schema = "copy_number int, outcome string, table_rows bigint, total_value double"
    return inline_table(spark, report, schema)


def replace_year_partitioned_table(
    spark: SparkSession, data_dir: str, first_kept_year: int = CUTOVER_YEAR
) -> DataFrame:
    """Write all orders by year, overwrite with recent ones, and return a row per write and year."""
    orders = ShopDataset(spark, data_dir)["orders"]
    table = create_temp_table(spark, "orders")
    recent = orders.filter(
        F.col(PURCHASED_AT).isNull() | (F.year(PURCHASED_AT) >= first_kept_year)
    )

    def overwrite_and_summarize(write_number: int, df: DataFrame) -> DataFrame:
        BY_PURCHASE_YEAR.replace(table, df)
        by_year = table.read().groupBy(BY_PURCHASE_YEAR.column)
        summary = by_year.agg(
            F.count("*").alias("row_count"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        return _snapshot(summary).select(F.lit(write_number).alias("write_number"), "*")

    return union_all(
        [overwrite_and_summarize(1, orders), overwrite_and_summarize(2, recent)]
    )


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, first_new_year: int = CUTOVER_YEAR
) -> DataFrame:
    """Interrupt and restart a mart refresh, returning one row per phase and published year.

    The phases are `before` the refresh, `stopped` (which must match `before`) and `resumed`.
    """
    shop = ShopDataset(spark, data_dir)
    warehouse = create_temp_zone(spark, "warehouse")
    run_id = "drill"
    orders = shop["orders"]
    customers = shop["customers"]
    payments = shop["payments"]
    mart = warehouse.table(MART_TABLE)

    def summarize_mart(phase: str) -> DataFrame:
        by_year = mart.read().groupBy(BY_PURCHASE_YEAR.column)
        summary = by_year.agg(
            F.count("*").alias("mart_rows"), _total_value("total_order_value")
        )
        return _snapshot(summary).select(F.lit(phase).alias("phase"), "*")

    earlier_orders = orders.filter(F.year(PURCHASED_AT) < first_new_year)
    BY_PURCHASE_YEAR.replace(mart, mart_rows(earlier_orders, customers, payments))
    summaries = [summarize_mart("before")]

    # Simulate a job killed mid-write by staging some of the new files without publishing them.
    partial_orders = orders.filter(F.year(PURCHASED_AT) >= first_new_year)
    BY_PURCHASE_YEAR.stage(
        mart, mart_rows(partial_orders, customers, payments), run_id=run_id
    )
    summaries.append(summarize_mart("stopped"))

    with work_namespace(spark, "staging") as staging:
        register_shop_as_staging(staging, shop)
        consolidate(staging, Zone(spark, warehouse.path.uri), run_id)
    return union_all([*summaries, summarize_mart("resumed")])


def _collect_audit_trail(gate: Gate) -> list[tuple]:
    """Collect each table's latest reported verdict, recorded check counts and staging state."""

    def summarize_table(name: str) -> tuple:
        table_filter = F.col("table_name") == name
        staged = gate.staging.table(name)
        verdict = (
            gate.quality.read(REPORT_TABLE)
            .filter(table_filter)
            .agg(F.max_by("verdict", "export_date"))
        )
        results = gate.quality.read(HISTORY_TABLE).filter(table_filter)
        check_counts = results.agg(F.count("check_id"), F.count_if(~F.col("success")))
        return (
            name,
            *verdict.first(),
            *check_counts.first(),
            held_export(staged),
            staged.row_count(),
        )

    return run_concurrently(gate.staging.spark, summarize_table, gate.table_names)


def promotion_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt each export's audit just before promotion, then restart it.

    Returns one row per export, phase and table. The history and report are already complete in the
    `stopped` phase. In the `resumed` phase they are unchanged, and staging is consistent with them.
    """
    zone_uris = [
        create_temp_zone(spark, name).path.uri for name in ("staging", "quality")
    ]
    trail = []

    def reopen_gate() -> Gate:
        return Gate(
            shop_requirements(NON_EMPTY_CHECK), *(Zone(spark, uri) for uri in zone_uris)
        )

    def audit_with_restart(export_date: date) -> None:
        audit_args = partial(exports.read, export_date), lambda name: export_date
        with reopen_gate().examined(*audit_args):
            trail.extend(
                (export_date, "stopped", *row)
                for row in _collect_audit_trail(reopen_gate())
            )
        reopen_gate().audit(*audit_args)
        trail.extend(
            (export_date, "resumed", *row)
            for row in _collect_audit_trail(reopen_gate())
        )

    with unpacked(
        ShopDataset(spark, data_dir).archives, build_csv_member_map(AUDITED_TABLES)
    ) as exports:
        for export_date in exports.dates:
            audit_with_restart(export_date)
    return inline_table(spark, trail, AUDIT_TRAIL_SCHEMA)


def compact_appended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order updates in weekly batches, compact, and report row and file stats per month."""
    updates = ShopDataset(spark, data_dir).updates
    table = create_temp_table(spark, "updates")
    week = F.trunc(day_of("received_at"), "week")
    month_col = BY_UPDATE_MONTH.column
    BY_UPDATE_MONTH.create_if_missing(table, updates.schema)
    for (week_start,) in sorted(updates.select(week).distinct().collect()):
        start, end = (
            timestamp_ntz_lit(datetime.combine(week_start + timedelta(d), time()))
            for d in (0, 7)
        )
        batch = updates.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        table.append(BY_UPDATE_MONTH.label(batch))
    before = get_partition_stats(table)
    compact(table)
    file_stats = [
        (name, before[name].files, *after)
        for name, after in get_partition_stats(table).items()
    ]

    report = inline_table(spark, file_stats, COMPACTION_SCHEMA)
    by_month = table.read().groupBy(month_col)
    counts = {
        "row_count": F.count("*"),
        "update_count": F.count_distinct("update_id"),
        "order_count": F.count_distinct("order_id"),
        "week_count": F.count_distinct(week),
    }
    # Aggregate separately: in a single agg, Spark would expand every row once per distinct count.
    for name in reversed(counts):
        report = by_month.agg(counts[name].alias(name)).join(report, month_col)
    return report
