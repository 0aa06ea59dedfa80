"""Streaming jobs on the order change feed.

Updates can arrive weeks late and none may be dropped, so these jobs set no watermark. Per-order
and per-update state is stored in their tables, not in executor memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.calendar import timestamp_ntz_lit
from weirhouse.operators.checks import WEIGHT
from weirhouse.operators.frames import union_all, union_labelled
from weirhouse.operators.upsert import KeyedTable, replace_keys
from weirhouse.plans.changes import (
    BY_ARRIVAL_MONTH,
    TRACKED_ORDER_SCHEMA,
    merge_updates,
)
from weirhouse.quality.partial_gates import order_rejection_reasons, with_known_customer
from weirhouse.session import run_concurrently
from weirhouse.shop import (
    PURCHASED_AT,
    TEXT,
    UPDATE_SCHEMA,
    ORDER_STATUS_CHECK,
    ShopDataset,
)
from weirhouse.sources.compaction import compact_if_needed
from weirhouse.sources.tables import Table
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.workspace import materialized
from weirhouse.sources.zones import create_temp_table
from weirhouse.streaming.replay import replay
from weirhouse.streaming.runner import MicroBatch, StreamRunner

WINDOW_MEASURES = ("element_count", "missing_count", "unexpected_count", "success")
BY_WINDOW_YEAR = TimePartitioning("window_start", "window_year", "year")


def maintain_current_orders(
    updates: DataFrame, *, current: KeyedTable, runner: StreamRunner
) -> None:
    """Upsert the latest update for each order into `current`, regardless of arrival order."""
    current.create_if_missing(TRACKED_ORDER_SCHEMA)
    runner.run(updates, lambda batch: merge_updates(current, batch.rows))


def route_batch(
    batch: MicroBatch, customers: DataFrame, staged: Table, quarantine: Table
) -> None:
    """Deduplicate updates against both tables, then append each to `staged` or `quarantine`.

    A redelivered update keeps its original arrival time, so only the batch's `received_at` range
    is scanned for duplicates. The same check makes reprocessing a batch idempotent.
    """
    [(min_received_at, max_received_at)] = batch.rows.agg(
        F.min("received_at"), F.max("received_at")
    ).collect()
    if min_received_at is None:
        return
    stored = union_all(
        BY_ARRIVAL_MONTH.read_since(table, min_received_at)
        for table in (staged, quarantine)
    )
    existing_updates = stored.filter(
        F.col("received_at") <= timestamp_ntz_lit(max_received_at)
    )
    new_updates = batch.rows.distinct().join(existing_updates, "update_id", "left_anti")
    validated = with_known_customer(
        new_updates, customers, measured_on=batch.rows
    ).select(
        *UPDATE_SCHEMA.names, F.coalesce(*order_rejection_reasons()).alias("reason")
    )
    with materialized(validated) as routed:
        is_valid = F.col("reason").isNull()
        writes = {
            staged: routed.filter(is_valid).drop("reason"),
            quarantine: routed.filter(~is_valid),
        }

        def append(table: Table) -> None:
            table.append(BY_ARRIVAL_MONTH.label(writes[table]), BY_ARRIVAL_MONTH.column)
            compact_if_needed(table)

        run_concurrently(staged.spark, append, writes)


def validate_and_route(
    updates: DataFrame,
    *,
    customers: DataFrame,
    staged: Table,
    quarantine: Table,
    runner: StreamRunner,
) -> None:
    """Write each update once: to `staged` if valid, otherwise to `quarantine` with the reason."""
    quarantine_schema = StructType(list(UPDATE_SCHEMA)).add("reason", TEXT)
    BY_ARRIVAL_MONTH.create_if_missing(staged, UPDATE_SCHEMA)
    BY_ARRIVAL_MONTH.create_if_missing(quarantine, quarantine_schema)
    process_batch = partial(
        route_batch, customers=customers, staged=staged, quarantine=quarantine
    )
    runner.run(updates, process_batch)


def monitor_statuses(
    updates: DataFrame,
    *,
    results: Table,
    runner: StreamRunner,
    length: str = "24 hours",
    step: str = "6 hours",
) -> None:
    """Maintain status check results over sliding windows of `updated_at`, including late rows.

    The state is one row per window, so it grows with the time range rather than the data volume.
    """
    measures = ORDER_STATUS_CHECK.measures()
    windows = (
        updates.withColumn(WEIGHT, F.lit(1))
        .groupBy(F.window("updated_at", length, step))
        .agg(*(measures[name].alias(name) for name in WINDOW_MEASURES))
        .select(F.col("window.start").alias("window_start"), *WINDOW_MEASURES)
    )
    BY_WINDOW_YEAR.create_if_missing(results, windows.schema)

    def upsert(batch: MicroBatch) -> None:
        with materialized(BY_WINDOW_YEAR.label(batch.rows)) as changed:
            replace_keys(
                results, BY_WINDOW_YEAR.column, changed.select("window_start"), changed
            )

    runner.run(windows, upsert)


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates in `data_dir` and return the current state of every order in them."""
    updates = ShopDataset(spark, data_dir).updates
    table = create_temp_table(spark, "current_orders")
    current = KeyedTable(table, "order_id", sized_for=updates, by_month_of=PURCHASED_AT)
    replay([updates], partial(maintain_current_orders, current=current))
    return current.read()


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates in `data_dir` to staging or quarantine and return their destinations."""
    shop = ShopDataset(spark, data_dir)
    staged = create_temp_table(spark, "updates")
    quarantine = create_temp_table(spark, "quarantined_updates")
    tables = {
        "customers": shop["customers"],
        "staged": staged,
        "quarantine": quarantine,
    }
    replay([shop.updates], partial(validate_and_route, **tables))
    outputs = {"accepted": staged.read(), "quarantined": quarantine.read()}
    return union_labelled("destination", outputs).select(
        "update_id", "order_id", "updated_at", "destination", "reason"
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates in `data_dir` and return status check results per 24-hour window."""
    updates = ShopDataset(spark, data_dir).updates.select("order_status", "updated_at")
    results = create_temp_table(spark, "quality_windows")
    replay([updates], partial(monitor_statuses, results=results))
    return results.read().drop(BY_WINDOW_YEAR.column)
