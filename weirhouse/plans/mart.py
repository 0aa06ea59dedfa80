"""Build the order value mart: delivered orders joined with customers and payment totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.calendar import year_month
from weirhouse.functions.money import money_sum
from weirhouse.operators.skew import skew_join, lookup_join
from weirhouse.operators.upsert import first_per_key
from weirhouse.shop import (
    AUDITED_TABLES,
    BY_PURCHASE_YEAR,
    DELIVERED,
    NUMBER,
    PURCHASED_AT,
    SCHEMAS,
    TEXT,
    TIME,
    ShopDataset,
    get_full_table_name,
)
from weirhouse.sources.zones import Namespace, Zone, work_namespace, create_temp_table

MART_TABLE = "order_customer_value_data"
MART_SCHEMA = (
    StructType()
    .add("order_id", TEXT)
    .add("customer_id", TEXT)
    .add(PURCHASED_AT, TIME)
    .add("order_year_month", TEXT)
    .add("customer_unique_id", TEXT)
    .add("customer_state", TEXT)
    .add("total_order_value", NUMBER)
)
MART_COLUMNS = tuple(MART_SCHEMA.names)
PEAK_SEASON = (datetime(2017, 11, 15), datetime(2018, 2, 15))


def order_totals(payments: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Aggregate payments into payment_count and total_order_value per order_id.

    The total is null if every amount is null. payment_value is already the full amount, so it is
    not multiplied by the number of installments.
    """
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        money_sum("payment_value", decimals).alias("total_order_value"),
    )


def filter_orders_by_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return the order ID, customer ID and purchase time of rows that exactly match `status`."""
    filtered_orders = orders.filter(F.col("order_status") == status)
    return filtered_orders.select("order_id", "customer_id", PURCHASED_AT)


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Join total_order_value onto orders, dropping orders without a payment."""
    return lookup_join(
        orders, totals.select("order_id", "total_order_value"), "order_id", "inner"
    )


def with_customers(
    orders: DataFrame, customers: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """Join customer_unique_id and customer_state onto orders.

    Orders without a matching customer are dropped, and duplicate customer rows fan out.
    """
    customer_dim = customers.select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    skew_inputs = orders if measured_on is None else measured_on, customer_dim
    return skew_join(orders, customer_dim, "customer_id", measured_on=skew_inputs)


def to_mart_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("order_year_month", year_month(PURCHASED_AT)).select(
        *MART_COLUMNS
    )


def mart_rows(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Inner join orders that have the given status with their payment totals and customers.

    Inputs are not deduplicated: duplicate orders or customers fan out, and duplicate payments are
    summed. See `deduplicated_mart_rows` for one row per order.
    """
    filtered_orders = filter_orders_by_status(orders, status)
    # Join the totals first: they are already partitioned by order_id, which avoids a shuffle.
    paid_orders = with_totals(filtered_orders, order_totals(payments))
    return to_mart_schema(
        with_customers(paid_orders, customers, measured_on=filtered_orders)
    )


def deduplicated_mart_rows(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the mart from deduplicated inputs, with exactly one row per order.

    Each customer keeps its first row ordered by customer_unique_id, then customer_state. Each order
    keeps its earliest delivered row with a matching customer. Exact duplicate payments count once.
    """
    customer_dim = first_per_key(
        customers.select("customer_id", "customer_unique_id", "customer_state"),
        "customer_id",
        [F.asc_nulls_last("customer_unique_id"), F.asc_nulls_last("customer_state")],
    )
    matched = lookup_join(
        filter_orders_by_status(orders), customer_dim, "customer_id", "inner"
    )
    deduplicated = first_per_key(
        matched, "order_id", [F.asc_nulls_last(PURCHASED_AT), F.asc("customer_id")]
    )
    return to_mart_schema(
        deduplicated.join(order_totals(payments.distinct()), "order_id")
    )


def consolidate(staging: Zone, warehouse: Zone, run_id: str | None = None) -> None:
    """Rebuild the warehouse mart from staging, partitioned by purchase year.

    The previous version stays readable until the new one is complete. Retrying with the same
    `run_id` cleans up the interrupted attempt's output and rebuilds from the current staging data.
    """
    mart_df = mart_rows(*(staging.read(name) for name in AUDITED_TABLES))
    BY_PURCHASE_YEAR.replace(warehouse.table(MART_TABLE), mart_df, run_id=run_id)


def shop_mart(shop: ShopDataset) -> DataFrame:
    """Compute the mart for a dataset without writing it to storage."""
    return mart_rows(shop["orders"], shop["customers"], shop["payments"])


def register_shop_as_staging(staging: Namespace, shop: ShopDataset) -> None:
    """Register a dataset's orders, customers and payments as staging tables without copying."""
    for name in AUDITED_TABLES:
        staging.attach(name, shop.path(get_full_table_name(name)), SCHEMAS[name])


def order_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart using `data_dir` as staging, and read back the stored table."""
    with work_namespace(spark, "staging") as staging, work_namespace(
        spark, "mart"
    ) as warehouse:
        register_shop_as_staging(staging, ShopDataset(spark, data_dir))
        consolidate(staging, warehouse)
        return warehouse.table(MART_TABLE).read().select(*MART_COLUMNS)


def mart_date_range_read(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[datetime, datetime] = PEAK_SEASON,
) -> DataFrame:
    """Write the mart, then read a purchase date range using partition pruning on the year."""
    table = create_temp_table(spark, MART_TABLE)
    BY_PURCHASE_YEAR.replace(table, shop_mart(ShopDataset(spark, data_dir)))
    return BY_PURCHASE_YEAR.read_range(table.read(), *date_range)


def deduplicated_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart with one row per order, partitioned by year, and return it."""
    shop = ShopDataset(spark, data_dir)
    table = create_temp_table(spark, "deduplicated_orders")
    mart_df = deduplicated_mart_rows(
        shop["orders"], shop["customers"], shop["payments"]
    )
    BY_PURCHASE_YEAR.replace(table, mart_df)
    return table.read().select(*MART_COLUMNS)


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total per order, regardless of order status."""
    return order_totals(ShopDataset(spark, data_dir)["payments"])
