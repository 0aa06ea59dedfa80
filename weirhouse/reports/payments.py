"""Payment reports: payment method mix and installment schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import month_label, month_number, year_month
from weirhouse.functions.columns import integer_divide
from weirhouse.functions.money import cents
from weirhouse.operators.frames import min_per_key
from weirhouse.operators.skew import lookup_join
from weirhouse.plans.mart import filter_orders_by_status
from weirhouse.shop import PURCHASED_AT, ShopDataset

MAX_INSTALLMENTS = 24


def method_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments by purchase month and payment type.

    The month is null for payments with no matching order or no purchase timestamp.
    """
    purchases = min_per_key(orders, "order_id", PURCHASED_AT)
    paid_cents = F.sum(cents("payment_value"))
    month_total = F.sum(paid_cents).over(Window.partitionBy("purchase_month"))
    return (
        lookup_join(payments.drop("payment_sequential"), purchases, "order_id")
        .withColumn("purchase_month", year_month(PURCHASED_AT))
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            paid_cents.alias("paid_cents"),
            F.try_divide(paid_cents, month_total).alias("value_share"),
            F.avg("payment_installments").alias("mean_installments"),
        )
    )


def installments_due(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate payments for delivered orders to the months in which their installments are due.

    Remainder cents go to the first installment so totals are preserved. Payments are pre-aggregated
    by purchase month and plan length to avoid exploding each payment individually.
    """
    raw_length = F.col("payment_installments")
    valid_length = (
        F.when(raw_length.between(1, MAX_INSTALLMENTS), raw_length)
        .otherwise(1)
        .cast("int")
    )
    plans = payments.filter(F.col("payment_value") > 0).select(
        "order_id", valid_length.alias("length"), cents("payment_value").alias("cents")
    )
    delivered = filter_orders_by_status(orders).dropna(subset=PURCHASED_AT)
    plan_length = F.col("length")
    month_offset = F.col("step")
    return (
        lookup_join(
            plans, min_per_key(delivered, "order_id", PURCHASED_AT), "order_id", "inner"
        )
        .groupBy(month_number(PURCHASED_AT).alias("month"), plan_length)
        .agg(
            F.count("*").alias("plans"),
            F.sum(integer_divide(F.col("cents"), plan_length)).alias("each"),
            F.sum(F.col("cents") % plan_length).alias("remainder"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), plan_length - 1)))
        .withColumn(
            "due",
            F.col("each") + F.when(month_offset == 0, F.col("remainder")).otherwise(0),
        )
        .groupBy(
            month_label("month").alias("purchase_month"),
            month_label(F.col("month") + month_offset).alias("due_month"),
        )
        .agg(F.sum("plans").alias("installment_count"), F.sum("due").alias("due_cents"))
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment amounts, shares and installments by purchase month and payment type."""
    shop = ShopDataset(spark, data_dir)
    return method_mix(shop["orders"], shop["payments"])


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installment amounts for delivered orders by purchase month and due month."""
    shop = ShopDataset(spark, data_dir)
    return installments_due(shop["orders"], shop["payments"])
