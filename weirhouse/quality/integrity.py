"""Cross-row and cross-table checks for orphan keys, payment discrepancies and invalid timelines.

Tables are compared by key with a union and aggregation instead of a join. This needs one shuffle,
and map-side partial aggregation reduces skewed keys before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.calendar import seconds_between
from weirhouse.functions.columns import sum_or_zero
from weirhouse.functions.money import cents
from weirhouse.operators.frames import union_all
from weirhouse.operators.skew import lookup_join
from weirhouse.shop import (
    DELIVERED,
    MILESTONE_COLUMNS,
    ShopDataset,
    get_full_table_name,
)

# Maps each (parent table, key) to the (child table, column) pairs that reference it.
FOREIGN_KEYS = {
    ("customers", "customer_id"): [("orders", "customer_id")],
    ("orders", "order_id"): [
        ("payments", "order_id"),
        ("order_items", "order_id"),
        ("reviews", "order_id"),
    ],
    ("products", "product_id"): [("order_items", "product_id")],
    ("sellers", "seller_id"): [("order_items", "seller_id")],
    ("category_names", "product_category_name"): [
        ("products", "product_category_name")
    ],
    ("geolocation", "zip_code_prefix"): [
        ("customers", "customer_zip_code_prefix"),
        ("sellers", "seller_zip_code_prefix"),
    ],
}
ROUNDING_TOLERANCE_CENTS = 1


def find_orphan_keys(
    parent_keys: DataFrame, child_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphan foreign keys per child table. Each input must have a single column."""
    tagged_keys = (
        keys.toDF("key").withColumn("source", F.lit(source_id))
        for source_id, keys in enumerate([parent_keys, *child_keys.values()])
    )
    source_ids = range(len(child_keys) + 1)
    key_counts = (
        union_all(tagged_keys)
        .groupBy("key")
        .agg(
            *(
                F.count_if(F.col("source") == source_id).alias(f"rows_{source_id}")
                for source_id in source_ids
            )
        )
    )
    is_orphan = F.col("key").isNotNull() & (F.col("rows_0") == 0)

    def summarize_child(source_id: int, table: str) -> Column:
        row_count = F.col(f"rows_{source_id}")
        return F.struct(
            F.lit(table).alias("child_table"),
            F.lit(child_keys[table].columns[0]).alias("child_column"),
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(F.when(F.col("key").isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_keys"),
        )

    summaries = F.array(
        *(
            summarize_child(source_id, table)
            for source_id, table in enumerate(child_keys, start=1)
        )
    )
    return key_counts.agg(summaries.alias("links")).select(F.inline("links"))


def reconcile_payments_to_mart(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile total payments to the mart total, grouping orders by how the mart treats them.

    Row counts are derived without building the mart: each delivered order row contributes one mart
    row per matching customer row.
    """
    is_delivered = F.col("order_status").eqNullSafe(DELIVERED)
    delivered_orders = lookup_join(
        orders.filter(is_delivered).select("order_id", "customer_id"),
        customers.groupBy("customer_id").agg(F.count("*").alias("mart_rows")),
        "customer_id",
    )
    order_facts = [
        delivered_orders.select(
            "order_id", F.lit(True).alias("delivered"), "mart_rows"
        ),
        orders.filter(~is_delivered).select(
            "order_id", F.lit(False).alias("delivered")
        ),
        payments.select("order_id", cents("payment_value").alias("paid_cents")),
    ]
    order_summary = (
        union_all(order_facts)
        .groupBy("order_id")
        .agg(
            F.bool_or("delivered").alias("delivered"),
            sum_or_zero("mart_rows").alias("copies"),
            F.sum("paid_cents").alias("paid"),
        )
    )
    paid, fan_out = F.col("paid"), F.col("copies")
    reason = (
        F.when(F.col("delivered").isNull(), "no_order")
        .when(~F.col("delivered"), "not_delivered")
        .when(fan_out == 0, "no_customer")
        .when(paid.isNull(), "no_payment")
        .when(fan_out > 1, "counted_repeatedly")
        .otherwise("counted_once")
    )
    return order_summary.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("order_count"),
        sum_or_zero(paid).alias("paid_cents"),
        sum_or_zero(F.when(paid.isNotNull(), fan_out)).alias("mart_rows"),
        sum_or_zero(paid * fan_out).alias("mart_cents"),
    )


def find_payment_mismatches(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose payments differ from price plus freight beyond the rounding tolerance.

    An order present in only one table is always included, with null for the missing side.
    """
    amounts = [
        payments.select("order_id", cents("payment_value").alias("paid")),
        items.select(
            "order_id", (cents("price") + cents("freight_value")).alias("due")
        ),
    ]
    paid = F.col("paid_cents")
    due = F.col("due_cents")
    difference = F.col("difference_cents")
    outcome = (
        F.when(due.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(difference > ROUNDING_TOLERANCE_CENTS, "overpaid")
        .when(difference < -ROUNDING_TOLERANCE_CENTS, "underpaid")
    )
    return (
        union_all(amounts)
        .groupBy("order_id")
        .agg(
            F.sum("paid").alias("paid_cents"),
            F.sum("due").alias("due_cents"),
            (sum_or_zero("paid") - sum_or_zero("due")).alias("difference_cents"),
        )
        .withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
    )


def find_invalid_payment_sequences(payments: DataFrame) -> DataFrame:
    """Return orders whose n payment rows are not numbered 1 to n, indicating gaps or duplicates.

    Rows with a sequence number that is null or below 1 count as `invalid_rows` and are excluded
    from the sequence metrics.
    """
    sequence_number = F.col("payment_sequential")
    row_count = F.col("count")
    is_valid = F.coalesce(sequence_number >= 1, F.lit(False))
    max_sequence = F.coalesce(F.max(F.when(is_valid, sequence_number)), F.lit(0))
    return (
        payments.groupBy("order_id", sequence_number)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(row_count).alias("payment_rows"),
            sum_or_zero(F.when(~is_valid, row_count)).alias("invalid_rows"),
            max_sequence.alias("highest_number"),
            (max_sequence - F.count_if(is_valid)).alias("missing_numbers"),
            F.count_if(is_valid & (row_count > 1)).alias("repeated_numbers"),
        )
        .filter(F.greatest("invalid_rows", "missing_numbers", "repeated_numbers") > 0)
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return milestones that are out of chronological order or missing from a delivered order.

    Rows are checked independently, and the largest gap is reported per order and milestone. Equal
    timestamps are valid.
    """
    milestone_checks = []
    running_max = F.lit(None).cast("timestamp_ntz")
    for milestone, column in MILESTONE_COLUMNS.items():
        timestamp = F.col(column)
        is_too_early = timestamp < running_max
        is_missing = timestamp.isNull() & (F.col("order_status") == DELIVERED)
        gap_seconds = F.floor(seconds_between(timestamp, running_max)).cast("bigint")
        milestone_checks.append(
            F.struct(
                F.lit(milestone).alias("milestone"),
                F.when(is_too_early, "too_early")
                .when(is_missing, "missing")
                .alias("problem"),
                F.when(is_too_early, gap_seconds).alias("seconds_early"),
            )
        )
        running_max = F.greatest(running_max, timestamp)
    return (
        orders.select("order_id", F.inline(F.array(*milestone_checks)))
        .filter(F.col("problem").isNotNull())
        .groupBy("order_id", "milestone", "problem")
        .agg(F.max("seconds_early").alias("seconds_early"))
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or orphan foreign keys, which inner joins would silently drop."""
    shop = ShopDataset(spark, data_dir)
    return union_all(
        find_orphan_keys(
            shop[parent].select(key),
            {
                get_full_table_name(child): shop[child].select(column)
                for child, column in children
            },
        )
        for (parent, key), children in FOREIGN_KEYS.items()
    )


def mart_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment value dropped by the mart's filter and joins, or overcounted by duplicates."""
    shop = ShopDataset(spark, data_dir)
    return reconcile_payments_to_mart(
        shop["orders"], shop["customers"], shop["payments"]
    )


def payment_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are overpaid or underpaid relative to their item totals."""
    shop = ShopDataset(spark, data_dir)
    return find_payment_mismatches(shop["payments"], shop["order_items"])


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose totals are distorted by missing or duplicate payment rows."""
    return find_invalid_payment_sequences(ShopDataset(spark, data_dir)["payments"])


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with out-of-order or missing milestone timestamps."""
    return find_timeline_violations(ShopDataset(spark, data_dir)["orders"])
