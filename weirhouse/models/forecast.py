"""Forecast daily revenue per state using a linear trend with day-of-week seasonality."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.calendar import day_of
from weirhouse.functions.columns import sum_or_zero
from weirhouse.functions.money import cents
from weirhouse.plans.mart import shop_mart
from weirhouse.shop import PURCHASED_AT, ShopDataset

DAYS_PER_WEEK = 7


def forecast_by_state(
    mart: DataFrame,
    start_date: date = date(2016, 1, 1),
    end_date: date = date(2018, 12, 31),
    horizon_days: int = 28,
) -> DataFrame:
    """Fit each state's daily revenue by least squares and forecast `horizon_days` ahead.

    Days without orders count as 0. All states share the same date range, so the fit has a closed
    form based on eight sums per state and never needs to collect a state's full history.
    """
    history_days = (end_date - start_date).days + 1
    if history_days <= DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of history")
    days_by_weekday = [
        range(weekday, history_days, DAYS_PER_WEEK) for weekday in range(DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_squares = sum(
        (day - mean_days[day % DAYS_PER_WEEK]) ** 2 for day in range(history_days)
    )

    day, revenue = F.col("day"), F.col("revenue")
    centered_day = day - F.lit(mean_days)[day % DAYS_PER_WEEK]
    slope = F.sum(centered_day * revenue) / sum_squares
    levels = (
        sum_or_zero(F.when(day % DAYS_PER_WEEK == weekday, revenue)) / len(days)
        for weekday, days in enumerate(days_by_weekday)
    )
    forecast_days = F.sequence(
        F.lit(history_days), F.lit(history_days + horizon_days - 1)
    )
    return (
        mart.dropna(subset="customer_state")
        .filter(day_of(PURCHASED_AT).between(start_date, end_date))
        .groupBy(
            "customer_state",
            F.date_diff(day_of(PURCHASED_AT), F.lit(start_date)).alias("day"),
        )
        .agg((F.sum(cents("total_order_value")) / 100).alias("revenue"))
        .groupBy("customer_state")
        .agg(slope.alias("slope"), F.array(*levels).alias("levels"))
        .withColumn("day", F.explode(forecast_days))
        .select(
            "customer_state",
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            (
                F.col("levels")[day % DAYS_PER_WEEK] + F.col("slope") * centered_day
            ).alias("forecast_revenue"),
        )
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily revenue from delivered orders for the first four weeks of 2019."""
    return forecast_by_state(shop_mart(ShopDataset(spark, data_dir)))
