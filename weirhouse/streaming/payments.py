"""Streaming jobs on payments: keep the mart current, and match payments with their orders.

Both keep a running total per order in Spark's state store. Payments can arrive arbitrarily late, so
there is no watermark; use the RocksDB store, which keeps that state on disk. Each batch emits the
new totals of the orders it changed, and writing those totals is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.money import money_sum
from weirhouse.operators.frames import inline_table, union_all
from weirhouse.operators.upsert import KeyedTable, replace_keys
from weirhouse.plans.mart import (
    MART_SCHEMA,
    MART_TABLE,
    to_mart_schema,
    order_totals,
    filter_orders_by_status,
    with_customers,
    with_totals,
)
from weirhouse.shop import BY_PURCHASE_MONTH, BY_PURCHASE_YEAR, ShopDataset
from weirhouse.sources.tables import Table
from weirhouse.sources.workspace import materialize, materialized
from weirhouse.sources.zones import create_temp_table
from weirhouse.streaming.replay import replay
from weirhouse.streaming.runner import MicroBatch, StreamRunner

UNMATCHED_SCHEMA = (
    "order_id string, problem string, row_count bigint, paid_value double"
)


def get_payable_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Materialize the orders that qualify for the mart once paid, joined with their customers."""
    return materialize(with_customers(filter_orders_by_status(orders), customers))


def _add_partition_columns(df: DataFrame) -> DataFrame:
    return BY_PURCHASE_MONTH.label(BY_PURCHASE_YEAR.label(df))


def maintain_mart(
    payments: DataFrame, *, orders: DataFrame, mart: Table, runner: StreamRunner
) -> None:
    """Upsert the orders affected by a payment stream into the year-partitioned mart.

    `orders` comes from `get_payable_orders`, which joins customers up front instead of per batch.
    Each year is subpartitioned by month, and a batch reads and rewrites only the affected months.
    """
    partition_columns = BY_PURCHASE_YEAR.column, BY_PURCHASE_MONTH.column
    mart.create_if_missing(
        _add_partition_columns(inline_table(mart.spark, [], MART_SCHEMA)).schema,
        partition_columns,
    )

    def upsert(batch: MicroBatch) -> None:
        with materialized(batch.rows) as totals:
            with materialized(
                _add_partition_columns(to_mart_schema(with_totals(orders, totals)))
            ) as mart_df:
                replace_keys(
                    mart,
                    partition_columns[-1],
                    totals.select("order_id"),
                    mart_df,
                    may_leave=False,
                )

    runner.run(order_totals(payments), upsert)


def track_unmatched(
    orders: DataFrame,
    payments: DataFrame,
    *,
    unmatched: KeyedTable,
    runner: StreamRunner,
) -> None:
    """Maintain a table of the order ids seen in only one of the two streams so far.

    Aggregating both streams by id keeps one row of state per order. A stream-stream join would
    buffer every row, and could not report an id as unmatched without evicting its state.
    """
    unmatched.create_if_missing(UNMATCHED_SCHEMA)
    streams = [
        orders.select("order_id", F.lit(True).alias("is_order")),
        payments.select("order_id", F.lit(False).alias("is_order"), "payment_value"),
    ]
    problem = F.when(F.bool_and("is_order"), "no_payment").when(
        ~F.bool_or("is_order"), "no_order"
    )
    match_status = (
        union_all(streams)
        .groupBy("order_id")
        .agg(
            problem.alias("problem"),
            F.count("*").alias("row_count"),
            money_sum("payment_value").alias("paid_value"),
        )
    )

    def update_unmatched(batch: MicroBatch) -> None:
        with materialized(batch.rows) as changed:
            unmatched.replace_keys(changed, changed.dropna(subset="problem"))

    runner.run(match_status, update_unmatched)


def stream_order_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments in `data_dir` into a new mart and return it."""
    shop = ShopDataset(spark, data_dir)
    mart = create_temp_table(spark, MART_TABLE)
    orders = get_payable_orders(shop["orders"], shop["customers"])
    replay([shop["payments"]], partial(maintain_mart, orders=orders, mart=mart))
    return mart.read().select(*MART_SCHEMA.names)


def stream_match_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders and payments in `data_dir` and return the unmatched order ids."""
    shop = ShopDataset(spark, data_dir)
    orders = shop["orders"].select("order_id")
    payments = shop["payments"].select("order_id", "payment_value")
    unmatched = KeyedTable(
        create_temp_table(spark, "unmatched"), "order_id", sized_for=payments
    )
    replay([orders, payments], partial(track_unmatched, unmatched=unmatched))
    return unmatched.read()
