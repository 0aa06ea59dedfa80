"""Quality gates that accept or reject orders per monthly partition or per row, not per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.checks import Suite, Unique
from weirhouse.operators.frames import inline_table, null_safe_join, union_labelled
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.upsert import in_partitions
from weirhouse.operators.validation import validate
from weirhouse.session import run_concurrently
from weirhouse.shop import (
    BY_PURCHASE_MONTH,
    PURCHASED_AT,
    ORDER_STATUS_CHECK,
    ShopDataset,
)
from weirhouse.sources.tables import Table
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.workspace import materialized
from weirhouse.sources.zones import create_temp_table

PARTITION_SUITE = Suite("orders", [Unique("order_id"), ORDER_STATUS_CHECK])


def promote_valid_partitions(
    df: DataFrame, suite: Suite, partitioning: TimePartitioning, staged: Table
) -> DataFrame:
    """Validate each time partition independently and overwrite only the passing ones in `staged`.

    Rejected partitions keep their existing staged rows. Returns one result per partition and check.
    The results are bounded by the date range and collected once, so they match the promotion decision.
    """
    labelled_df = partitioning.label(df)
    results = validate(labelled_df, suite, by=[partitioning.column])
    result_rows = results.collect()
    failed = {row[partitioning.column] for row in result_rows if not row.success}
    passed = list({row[partitioning.column] for row in result_rows} - failed)
    promoted_df = partitioning.arrange(
        labelled_df.filter(in_partitions(partitioning.column, passed))
    )
    staged.replace_partitions(promoted_df, partitioning.column, passed)
    return inline_table(df.sparkSession, result_rows, results.schema)


def with_known_customer(
    orders: DataFrame, customers: DataFrame, measured_on: DataFrame
) -> DataFrame:
    """Add `known_customer` for `order_rejection_reasons`: true if the customer exists, else null."""
    customer_ids = (
        customers.select("customer_id")
        .distinct()
        .withColumn("known_customer", F.lit(True))
    )
    return lookup_join(orders, customer_ids, "customer_id", measured_on=measured_on)


def order_rejection_reasons() -> list[Column]:
    """Return one expression per rule, most severe first: its reason code if violated, else null."""
    return [
        F.when(ORDER_STATUS_CHECK.broken(), "invalid_status"),
        F.when(F.col("known_customer").isNull(), "unknown_customer"),
        F.when(F.col(PURCHASED_AT).isNull(), "no_purchase_time"),
    ]


def stage_or_quarantine_orders(
    orders: DataFrame, customers: DataFrame, staged: Table, quarantine: Table
) -> None:
    """Write valid rows to `staged` and invalid rows, with their `reasons`, to `quarantine`."""
    duplicate_ids = orders.groupBy("order_id").count().filter(F.col("count") > 1)
    flagged_df = with_known_customer(
        lookup_join(orders, duplicate_ids, "order_id"), customers, orders
    )
    reasons = F.concat_ws(
        ",", F.when(F.col("count") > 1, "repeated_id"), *order_rejection_reasons()
    )
    with materialized(
        flagged_df.select(*orders.columns, reasons.alias("reasons"))
    ) as checked_df:
        is_valid = F.col("reasons") == ""
        outputs = {
            staged: checked_df.filter(is_valid).drop("reasons"),
            quarantine: checked_df.filter(~is_valid),
        }
        run_concurrently(
            orders.sparkSession, lambda table: table.replace(outputs[table]), outputs
        )


def monthly_slice_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage orders by purchase month, so one failing month does not block the rest."""
    orders = ShopDataset(spark, data_dir)["orders"]
    staged = create_temp_table(spark, "orders")
    results = promote_valid_partitions(
        orders, PARTITION_SUITE, BY_PURCHASE_MONTH, staged
    )

    def unexpected_count(check_type: str) -> Column:
        return F.max(
            F.when(F.col("check_type") == check_type, F.col("unexpected_count"))
        )

    month_col = BY_PURCHASE_MONTH.column
    summary = results.groupBy(month_col).agg(
        F.max("element_count").alias("source_rows"),
        unexpected_count(Unique.check_type).alias("duplicate_rows"),
        unexpected_count(ORDER_STATUS_CHECK.check_type).alias("invalid_status_rows"),
        F.when(F.bool_and("success"), "promoted")
        .otherwise("rejected")
        .alias("outcome"),
    )
    report = null_safe_join(
        summary, staged.read().groupBy(month_col).count(), [month_col], "left"
    )
    return report.select(
        *summary.columns, F.coalesce("count", F.lit(0)).alias("staged_rows")
    )


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each order row and report its destination and rejection reasons."""
    shop = ShopDataset(spark, data_dir)
    staged = create_temp_table(spark, "orders")
    quarantine = create_temp_table(spark, "quarantined_orders")
    stage_or_quarantine_orders(shop["orders"], shop["customers"], staged, quarantine)
    outputs = {
        "accepted": staged.read().withColumn("reasons", F.lit("")),
        "quarantined": quarantine.read(),
    }
    return union_labelled("destination", outputs).select(
        "order_id", "customer_id", "order_status", "destination", "reasons"
    )
