"""Incrementally update orders, their status history and the mart from an order change feed.

Each update is a full snapshot of the order after the change. Updates can be late, out of order or
duplicated, so the latest is determined by `updated_at`, then `update_id`, never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.calendar import year_month
from weirhouse.functions.money import cents
from weirhouse.operators.sequences import Preceding, Scan, scan_per_key
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.upsert import (
    KeyedTable,
    latest_per_key,
    merge_latest,
    replace_keys,
)
from weirhouse.plans.mart import (
    MART_COLUMNS,
    MART_TABLE,
    mart_rows,
    order_totals,
    filter_orders_by_status,
    shop_mart,
    with_customers,
    with_totals,
)
from weirhouse.shop import (
    BY_PURCHASE_YEAR,
    PURCHASED_AT,
    SCHEMAS,
    UPDATE_SCHEMA,
    ShopDataset,
)
from weirhouse.sources.tables import Table, partition_of
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.workspace import materialize, materialized, temporary_folder
from weirhouse.sources.zones import create_temp_table

VERSION_COLUMNS = ("updated_at", "update_id")
TRACKED_ORDER_COLUMNS = (*SCHEMAS["orders"].names, "update_id", "updated_at")
TRACKED_ORDER_SCHEMA = StructType(
    [UPDATE_SCHEMA[name] for name in TRACKED_ORDER_COLUMNS]
)
BY_ARRIVAL_MONTH = TimePartitioning("received_at", "received_month", "month")


def open_tracked_orders(table: Table, orders: DataFrame) -> KeyedTable:
    """Open the merge target table, initializing it from `orders` if it does not exist."""
    null_version_columns = {
        name: F.lit(None).cast(UPDATE_SCHEMA[name].dataType) for name in VERSION_COLUMNS
    }
    target = KeyedTable(table, "order_id", sized_for=orders, by_month_of=PURCHASED_AT)
    if not table.exists():
        target.replace(
            orders.withColumns(null_version_columns).select(*TRACKED_ORDER_COLUMNS)
        )
    return target


def merge_updates(target: KeyedTable, updates: DataFrame) -> None:
    """Upsert one batch idempotently. A late-arriving update never overwrites a newer one."""
    changes = updates.select(*TRACKED_ORDER_COLUMNS)
    target.rewrite(
        changes, lambda df: merge_latest(df, changes, "order_id", VERSION_COLUMNS)
    )


def merge_by_month(target: KeyedTable, updates: DataFrame) -> None:
    """Merge a backlog of updates in one batch per arrival month, oldest first."""
    with temporary_folder(updates.sparkSession, "backlog") as staging_dir:
        # Partition the backlog once to avoid a full scan for each batch.
        backlog = Table(staging_dir)
        backlog.replace(BY_ARRIVAL_MONTH.label(updates), BY_ARRIVAL_MONTH.column)
        staged_updates = backlog.read()
        for month in sorted(map(partition_of, backlog.version().folders)):
            merge_updates(
                target, staged_updates.filter(F.col(BY_ARRIVAL_MONTH.column) == month)
            )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, with only the columns the mart needs."""
    latest = latest_per_key(updates, "order_id", VERSION_COLUMNS)
    return latest.select("order_id", "customer_id", "order_status", PURCHASED_AT)


def refresh_mart(
    mart: Table, updates: DataFrame, customers: DataFrame, payments: DataFrame
) -> list[int | None]:
    """Incrementally refresh a stored mart and return the purchase years that were rewritten.

    Orders are inserted, deleted or moved to another year partition based on their latest update,
    so `updates` must include the latest known update for every order it contains.
    """
    with materialized(_get_latest_updates(updates)) as latest_updates:
        keys = latest_updates.select("order_id")
        matched_payments = lookup_join(payments, keys, "order_id", "left_semi")
        rows = BY_PURCHASE_YEAR.label(
            mart_rows(latest_updates, customers, matched_payments)
        )
        with materialized(rows) as new_rows:
            return replace_keys(mart, BY_PURCHASE_YEAR.column, keys, new_rows)


def compute_restatements(
    orders: DataFrame, updates: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the mart's row count and order value deltas per purchase month from `updates`.

    Only the updated orders are joined, in both their pre-update and post-update states.
    """
    latest_updates = materialize(_get_latest_updates(updates))
    keys = latest_updates.select("order_id")
    before = lookup_join(filter_orders_by_status(orders), keys, "order_id", "left_semi")
    after = filter_orders_by_status(latest_updates).withColumn("sign", F.lit(1))
    deltas = materialize(after.unionByName(before.withColumn("sign", F.lit(-1))))
    deltas_with_totals = with_totals(
        deltas, order_totals(lookup_join(payments, keys, "order_id", "left_semi"))
    )
    return (
        with_customers(deltas_with_totals, customers, measured_on=deltas)
        .groupBy(year_month(PURCHASED_AT).alias("order_year_month"))
        .agg(
            F.sum("sign").alias("row_change"),
            F.sum(F.col("sign") * cents("total_order_value")).alias("cents_change"),
        )
        .filter((F.col("row_change") != 0) | (F.col("cents_change") != 0))
    )


def _versions(steps: DataFrame, scan: Scan) -> DataFrame:
    partition_keys = ["order_id"]
    ascending = list(VERSION_COLUMNS)
    previous = Preceding(F.max, F.struct(*VERSION_COLUMNS, "order_status"))
    changes = (
        scan(steps, partition_keys, ascending, {"previous": previous})
        .filter(~F.col("order_status").eqNullSafe(F.col("previous.order_status")))
        .drop("previous")
    )
    numbered = scan(
        changes, partition_keys, ascending, {"earlier": Preceding(F.sum, F.lit(1))}
    )
    descending = [F.desc(name) for name in VERSION_COLUMNS]
    return scan(
        numbered,
        partition_keys,
        descending,
        {"valid_to": Preceding(F.min, "updated_at")},
    ).select(
        "order_id",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version_number"),
        "order_status",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order status period, without gaps or overlaps.

    Returning to an earlier status starts a new version. Updates with a null status are ignored.
    """
    status_updates = updates.filter(F.col("order_status").isNotNull()).select(
        "order_id", *VERSION_COLUMNS, "order_status"
    )
    return scan_per_key(
        status_updates.distinct(), "order_id", _versions, measured_on=status_updates
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates in `data_dir` into its orders in monthly batches and return the result."""
    shop = ShopDataset(spark, data_dir)
    target = open_tracked_orders(create_temp_table(spark, "orders"), shop["orders"])
    merge_by_month(target, shop.updates)
    return target.read()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart for `data_dir`, refresh it from the order updates, and return it."""
    shop = ShopDataset(spark, data_dir)
    mart = create_temp_table(spark, MART_TABLE)
    BY_PURCHASE_YEAR.replace(mart, shop_mart(shop))
    refresh_mart(mart, shop.updates, shop["customers"], shop["payments"])
    return mart.read().select(*MART_COLUMNS)


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deltas for each month whose published figures the order updates would change."""
    shop = ShopDataset(spark, data_dir)
    return compute_restatements(
        shop["orders"], shop.updates, shop["customers"], shop["payments"]
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each order's status history with validity intervals."""
    history = create_temp_table(spark, "order_status_history")
    history.replace(build_status_history(ShopDataset(spark, data_dir).updates))
    return history.read()
