"""Alert on new orders that make no progress within a day, and retract alerts that prove wrong.

Deadlines are evaluated against the feed clock: the maximum event time (`updated_at`) seen so far.
Spark's state store holds when each order was created and when it first had another status, so a
batch evaluates only the orders it changes. Orders without timely progress whose deadline has not
passed are kept in the `waiting` table, which therefore never holds more than one day of orders.

Occasionally a step (an update to any other status) predates the order's creation and does not count
as progress. The step log is scanned only for those orders, and only from their creation onward.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.calendar import timestamp_ntz_lit
from weirhouse.operators.frames import union_all
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.upsert import KeyedTable
from weirhouse.shop import ShopDataset
from weirhouse.sources.compaction import compact_if_needed
from weirhouse.sources.tables import Table
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.workspace import materialized
from weirhouse.sources.zones import create_temp_table
from weirhouse.streaming.replay import replay
from weirhouse.streaming.runner import MicroBatch, StreamRunner

STALL_THRESHOLD_HOURS = 24
BY_STEP_MONTH = TimePartitioning("updated_at", "step_month", "month")
STEP_SCHEMA = "order_id string, updated_at timestamp_ntz"
ALERT_SCHEMA = "order_id string, created_at timestamp_ntz, deadline timestamp_ntz, progressed_at timestamp_ntz"
CLOCK_TAG = "feed_clock"


def _stream_order_states_and_steps(updates: DataFrame) -> DataFrame:
    """Return a stream of each changed order's state, unioned with the new steps for the log."""
    updated_at = F.col("updated_at")
    is_creation = F.col("order_status") == "created"
    order_states = updates.groupBy("order_id").agg(
        F.min(F.when(is_creation, updated_at)).alias("created_at"),
        F.min(F.when(~is_creation, updated_at)).alias("first_step"),
        F.max(updated_at).alias("last_update"),
    )
    return union_all(
        [order_states, updates.filter(~is_creation).select("order_id", updated_at)]
    )


def _build_alert_candidates(orders: DataFrame, log: Table) -> DataFrame:
    """Convert created orders to the alert schema, whether or not they are stalled."""
    created_at = F.col("created_at")
    first_step = F.col("first_step")
    progressed_at = F.when(first_step >= created_at, first_step)
    misdated = orders.filter(first_step < created_at).select("order_id", created_at)
    [(min_created_at,)] = misdated.agg(F.min(created_at)).collect()
    if min_created_at:
        steps = lookup_join(
            BY_STEP_MONTH.read_since(log, min_created_at), misdated, "order_id", "inner"
        )
        later_steps = steps.filter(F.col("updated_at") >= created_at).groupBy(
            "order_id"
        )
        orders = orders.join(
            later_steps.agg(F.min("updated_at").alias("later_step")), "order_id", "left"
        )
        progressed_at = F.coalesce(progressed_at, "later_step")
    deadline = created_at + F.make_dt_interval(hours=F.lit(STALL_THRESHOLD_HOURS))
    return orders.select(
        "order_id",
        created_at,
        deadline.alias("deadline"),
        progressed_at.alias("progressed_at"),
    )


def _emit_alerts(
    orders: DataFrame, feed_clock: datetime, waiting: Table, alerts: KeyedTable
) -> None:
    is_stalled = F.coalesce(F.col("progressed_at") > F.col("deadline"), F.lit(True))
    is_due = F.col("deadline") < timestamp_ntz_lit(feed_clock)
    stalled = (
        waiting.read()
        .join(orders, "order_id", "left_anti")
        .unionByName(orders.filter(is_stalled))
    )
    # A deadline can only move earlier, so an order that is not due cannot have an alert.
    due_keys = (
        orders.unionByName(waiting.read()).filter(is_due).select("order_id").distinct()
    )
    # Write alerts first: if the job stops between the writes, the orders are still in `waiting`.
    alerts.replace_keys(
        due_keys, stalled.filter(is_due), {CLOCK_TAG: feed_clock.isoformat()}
    )
    waiting.replace(stalled.filter(~is_due))


def update_alerts(
    batch: MicroBatch, log: Table, waiting: Table, alerts: KeyedTable
) -> None:
    """Re-evaluate the batch's orders and any waiting orders whose deadline has just passed."""
    with materialized(batch.rows) as batch_df:
        [(max_updated_at,)] = batch_df.agg(F.max("last_update")).collect()
        if max_updated_at is None:
            return
        previous_clock = datetime.fromisoformat(
            alerts.table.tags().get(CLOCK_TAG, max_updated_at.isoformat())
        )
        steps = BY_STEP_MONTH.label(batch_df.select("order_id", "updated_at").dropna())
        batch.once(log, lambda tags: log.append(steps, tags=tags))
        compact_if_needed(log)
        with materialized(
            _build_alert_candidates(batch_df.dropna(subset="created_at"), log)
        ) as orders:
            _emit_alerts(orders, max(previous_clock, max_updated_at), waiting, alerts)


def alert_on_stalled_orders(
    updates: DataFrame,
    *,
    log: Table,
    waiting: Table,
    alerts: KeyedTable,
    runner: StreamRunner,
) -> None:
    """Keep `alerts` in sync with the stalled orders across all updates received so far."""
    BY_STEP_MONTH.create_if_missing(log, STEP_SCHEMA)
    waiting.create_if_missing(ALERT_SCHEMA)
    alerts.create_if_missing(ALERT_SCHEMA)
    process_batch = partial(update_alerts, log=log, waiting=waiting, alerts=alerts)
    runner.run(_stream_order_states_and_steps(updates), process_batch)


def stream_stalled_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates in `data_dir` and return the alerts still active at the end."""
    updates = ShopDataset(spark, data_dir).updates.select(
        "order_id", "order_status", "updated_at"
    )
    log, waiting, table = (
        create_temp_table(spark, name) for name in ("steps", "waiting", "alerts")
    )
    alerts = KeyedTable(table, "order_id", sized_for=updates, by_month_of="created_at")
    replay(
        [updates],
        partial(alert_on_stalled_orders, log=log, waiting=waiting, alerts=alerts),
    )
    return alerts.read()
