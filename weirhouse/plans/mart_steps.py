"""Intermediate mart tables, for tracing which step drops or duplicates an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.calendar import year_month
from weirhouse.plans.mart import (
    order_totals,
    filter_orders_by_status,
    with_customers,
    with_totals,
)
from weirhouse.shop import BUYER_ID, BY_PURCHASE_YEAR, PURCHASED_AT, ShopDataset


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that pass the mart's status filter, with their month and partition year."""
    delivered = filter_orders_by_status(ShopDataset(spark, data_dir)["orders"])
    with_month = delivered.withColumn("order_year_month", year_month(PURCHASED_AT))
    return BY_PURCHASE_YEAR.label(with_month)


def delivered_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join delivered orders, paid or not, with customers. Duplicate customers fan out."""
    shop = ShopDataset(spark, data_dir)
    joined = with_customers(filter_orders_by_status(shop["orders"]), shop["customers"])
    return joined.select(
        "order_id", "customer_id", PURCHASED_AT, BUYER_ID, "customer_state"
    )


def delivered_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join delivered orders with payment totals, without requiring a matching customer."""
    shop = ShopDataset(spark, data_dir)
    return with_totals(
        filter_orders_by_status(shop["orders"]), order_totals(shop["payments"])
    )
