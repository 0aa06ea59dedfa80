"""Data quality monitors for drift, anomalies and lateness that static checks cannot detect.

The window functions here run over daily or monthly aggregates, so partition size is bounded by the
date range rather than the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    year_month,
)
from weirhouse.functions.columns import sum_or_zero
from weirhouse.functions.money import cents
from weirhouse.operators.checks import Unique
from weirhouse.operators.frames import min_per_key
from weirhouse.operators.quantiles import nearest_rank, percentiles, values_at_ranks
from weirhouse.operators.sequences import Preceding, Scan, scan_per_key
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.validation import evaluate_checks
from weirhouse.shop import PAYMENT_TYPES, PURCHASED_AT, ORDER_STATUS_CHECK, ShopDataset
from weirhouse.sources.workspace import materialize

INCIDENT_CHECKS = {
    "repeated_update": Unique("update_id"),
    "invalid_status": ORDER_STATUS_CHECK,
}
BASELINE_DAYS = 28
SPIKE_FACTOR = 2
DROP_FACTOR = 0.25
IQR_MULTIPLIER = 3
LATE_AFTER_SECONDS = SECONDS_PER_HOUR
LAG_BLOCK_SECONDS = 100


def detect_feed_incidents(updates: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive days on which a check in `INCIDENT_CHECKS` fails.

    A day with no rows ends an incident. An incident is `ongoing` if it includes the feed's latest day.
    """
    checks = dict(enumerate(INCIDENT_CHECKS.values()))
    daily_results = evaluate_checks(
        updates.withColumn("day", day_of("received_at")), checks, by=["day"]
    )
    check_window = Window.partitionBy("check_id")
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.date_sub("day", F.row_number().over(check_window.orderBy("day")))
    return (
        daily_results.withColumn(
            "is_latest", F.col("day") == F.max("day").over(check_window)
        )
        .filter(~F.col("success"))
        .withColumn("run", streak_id)
        .groupBy("check_id", "run")
        .agg(
            F.lit(list(INCIDENT_CHECKS))[F.col("check_id")].alias("check_name"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("unexpected_count").alias("unexpected_rows"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .drop("check_id", "run")
    )


def compute_payment_mix_drift(
    orders: DataFrame,
    payments: DataFrame,
    first_month: str = "2018-01",
    threshold: float = 0.1,
) -> DataFrame:
    """Measure monthly payment type drift against a baseline of all months before `first_month`.

    Drift is the Kullback-Leibler divergence over the valid types plus one class for all other values.
    Add-one (Laplace) smoothing keeps the divergence finite when a class is absent.
    """
    valid_counts = [F.count_if(F.col("payment_type") == name) for name in PAYMENT_TYPES]
    class_counts = {
        f"class_{i}": n
        for i, n in enumerate([*valid_counts, F.count("*") - sum(valid_counts)])
    }
    purchases = min_per_key(
        orders.dropna(subset=PURCHASED_AT), "order_id", PURCHASED_AT
    )
    monthly_counts = (
        lookup_join(
            payments.select("order_id", "payment_type"), purchases, "order_id", "inner"
        )
        .groupBy(year_month(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count("*").alias("payment_count"),
            *(n.alias(name) for name, n in class_counts.items()),
        )
    )
    in_baseline = F.col("purchase_month") < first_month

    def baseline_total(count_col: str) -> Column:
        return F.sum(F.when(in_baseline, F.col(count_col)).otherwise(0)).over(
            Window.partitionBy()
        )

    def kl_term(class_col: str) -> Column:
        share = (F.col(class_col) + 1) / (F.col("payment_count") + len(class_counts))
        baseline_share = (baseline_total(class_col) + 1) / (
            baseline_total("payment_count") + len(class_counts)
        )
        return share * F.ln(share / baseline_share)

    divergence = sum(map(kl_term, class_counts)).alias("divergence")
    return (
        monthly_counts.select("purchase_month", "payment_count", divergence)
        .filter(~in_baseline)
        .withColumn("drifted", F.col("divergence") > threshold)
    )


def classify_daily_volume(orders: DataFrame) -> DataFrame:
    """Classify each day's order count against the median of the preceding four weeks.

    Days without orders count as 0 and are also classified, since a missing day is the most severe
    drop. Days whose baseline median is 0 are labelled `no_baseline`.
    """
    purchases = orders.dropna(subset=PURCHASED_AT).withColumn(
        "day", day_of(PURCHASED_AT)
    )
    daily_counts = purchases.groupBy("day").agg(
        F.count_distinct("order_id").alias("orders")
    )
    day_offset = F.col("ahead")
    order_count = F.col("order_count")
    prior_counts = F.collect_list(F.when(day_offset > 0, F.col("orders")))
    zero_padding = F.array_repeat(F.lit(0), BASELINE_DAYS - F.size(prior_counts))
    sorted_counts = F.sort_array(F.concat(prior_counts, zero_padding))
    median = (
        sorted_counts[(BASELINE_DAYS - 1) // 2] + sorted_counts[BASELINE_DAYS // 2]
    ) / 2
    classification = (
        F.when(F.col("baseline") == 0, "no_baseline")
        .when(order_count > F.col("baseline") * SPIKE_FACTOR, "spike")
        .when(order_count < F.col("baseline") * DROP_FACTOR, "drop")
        .otherwise("normal")
    )
    # Explode each day's count to every date whose lookback includes it. This also fills date gaps.
    return (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
        )
        .groupBy(F.date_add("day", day_offset).alias("purchase_date"))
        .agg(
            sum_or_zero(F.when(day_offset == 0, F.col("orders"))).alias("order_count"),
            median.alias("baseline"),
        )
        .filter(F.col("purchase_date") <= purchases.agg(F.max("day")).scalar())
        .withColumn("verdict", classification)
    )


def find_payment_outliers(payments: DataFrame) -> DataFrame:
    """Return payments more than `IQR_MULTIPLIER` interquartile ranges outside their type's quartiles."""
    amounts = payments.dropna(subset="payment_value").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        cents("payment_value").alias("value_cents"),
        # The struct makes the join key null-safe, so a null payment type is treated as its own group.
        F.struct("payment_type").alias("type_key"),
    )
    ranks = {"q1": nearest_rank(1, 4), "q3": nearest_rank(3, 4)}
    quartiles = values_at_ranks(
        amounts, ["type_key"], "value_cents", ranks, block_width=1000
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    # Materialize the bounds so Spark knows their size and can broadcast them, avoiding a payments shuffle.
    bounds = materialize(
        quartiles.select(
            "type_key",
            (F.col("q1") - margin).alias("low_fence_cents"),
            (F.col("q3") + margin).alias("high_fence_cents"),
        )
    )
    in_bounds = F.col("value_cents").between(
        F.col("low_fence_cents"), F.col("high_fence_cents")
    )
    return (
        lookup_join(amounts, bounds, "type_key", "inner")
        .filter(~in_bounds)
        .drop("type_key")
    )


def _compute_arrival_lags(updates: DataFrame, scan: Scan) -> DataFrame:
    # Ties on updated_at sort later arrivals first, so they never mark each other as out of order.
    newest_first = [F.desc("updated_at"), F.desc("received_at")]
    scanned = scan(
        updates, ["order_id"], newest_first, {"first": Preceding(F.min, "received_at")}
    )
    return scanned.select(
        day_of("received_at").alias("received_date"),
        F.floor(seconds_between("updated_at", "received_at"))
        .cast("bigint")
        .alias("lag"),
        (F.col("first") < F.col("received_at")).alias("overtaken"),
    )


def lateness_by_day(updates: DataFrame) -> DataFrame:
    """Return lag statistics and counts of late and out-of-order updates per arrival date.

    Duplicate deliveries of an update count once. An update is out of order (`overtaken`) if a newer
    update to the same order arrived before it.
    """
    events = updates.select("update_id", "order_id", "updated_at", "received_at")
    lags = materialize(
        scan_per_key(
            events.distinct(), "order_id", _compute_arrival_lags, measured_on=events
        )
    )
    count_aggs = {
        "late_updates": F.count_if(F.col("lag") > LATE_AFTER_SECONDS),
        "overtaken_updates": F.count_if("overtaken"),
    }
    percent_points = {"median": 50, "greatest": 100}
    return percentiles(
        lags, ["received_date"], "lag", percent_points, LAG_BLOCK_SECONDS, count_aggs
    ).select(
        "received_date",
        F.col("value_count").alias("update_count"),
        "late_updates",
        F.col("median").alias("median_lag_seconds"),
        F.col("greatest").cast("bigint").alias("max_lag_seconds"),
        "overtaken_updates",
    )


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the order feed's daily check failures into incidents with date ranges and row counts."""
    return detect_feed_incidents(ShopDataset(spark, data_dir).updates)


def payment_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the payment type distribution has drifted for each month from 2018 onward."""
    shop = ShopDataset(spark, data_dir)
    return compute_payment_mix_drift(shop["orders"], shop["payments"])


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily orders without snapshot-specific row count thresholds."""
    return classify_daily_volume(ShopDataset(spark, data_dir)["orders"])


def payment_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier amounts per payment type, which a minimum value check would miss."""
    return find_payment_outliers(ShopDataset(spark, data_dir)["payments"])


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order feed updates to help determine when a day's data is complete."""
    return lateness_by_day(ShopDataset(spark, data_dir).updates)
