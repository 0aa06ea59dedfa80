"""Buyer reports. A buyer is a person with one or more customer accounts.

Each report aggregates the order value mart by buyer before sorting, so a buyer with a large share
of all orders does not skew later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import day_of, month_label, month_number
from weirhouse.functions.money import cents
from weirhouse.functions.sketches import distinct_sketch
from weirhouse.operators.frames import union_all
from weirhouse.operators.quantiles import nearest_rank, values_at_ranks
from weirhouse.operators.sequences import Preceding, across_ranges
from weirhouse.plans.mart import shop_mart
from weirhouse.shop import BUYER_ID, BY_PURCHASE_YEAR, PURCHASED_AT, ShopDataset
from weirhouse.sources.workspace import materialize
from weirhouse.sources.zones import create_temp_table

MAX_RFM_SCORE = 5
# A buyer gets the first class whose threshold exceeds the revenue percentage of higher-ranked buyers.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _drop_undated_orders(mart: DataFrame) -> DataFrame:
    return mart.dropna(subset=PURCHASED_AT)


def _spend_cents() -> Column:
    return F.sum(cents("total_order_value")).alias("spend_cents")


def _order_count() -> Column:
    return F.count_distinct("order_id").alias("order_count")


def _buyer_months(mart: DataFrame) -> DataFrame:
    """Aggregate by buyer and active month, so per-buyer windows are bounded by the number of months."""
    grouped = _drop_undated_orders(mart).groupBy(
        BUYER_ID, month_number(PURCHASED_AT).alias("month")
    )
    return grouped.agg(F.count("*").alias("mart_rows"), _spend_cents())


def retention_by_cohort(mart: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase cohort."""
    cohort = F.min("month").over(Window.partitionBy(BUYER_ID))
    # Every buyer is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return (
        _buyer_months(mart)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_buyers"),
            F.sum("spend_cents").alias("spend_cents"),
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "active_buyers",
            cohort_size.alias("cohort_size"),
            (F.col("active_buyers") / cohort_size).alias("retention"),
            (F.col("spend_cents") / 100).alias("revenue"),
        )
    )


def revenue_by_buyer_type(mart: DataFrame) -> DataFrame:
    """Compute monthly buyer counts and revenue for new, retained and reactivated buyers.

    A buyer is new in their first month, retained if they also bought in the previous month, and
    reactivated after any longer gap.
    """
    month_gap = F.col("month") - F.lag("month").over(
        Window.partitionBy(BUYER_ID).orderBy("month")
    )
    buyer_type = (
        F.when(month_gap.isNull(), "new")
        .when(month_gap == 1, "retained")
        .otherwise("reactivated")
    )
    return (
        _buyer_months(mart)
        .withColumn("buyer_type", buyer_type)
        .groupBy(F.col("month").alias("order_year_month"), "buyer_type")
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("mart_rows").alias("mart_rows"),
            (F.sum("spend_cents") / 100).alias("revenue"),
        )
        .withColumn("order_year_month", month_label("order_year_month"))
    )


def _median_gap_days(dates: Column) -> Column:
    """Return the median gap in days between consecutive sorted dates, or null if fewer than two."""
    gap_count = F.size(dates) - 1
    gaps = F.sort_array(
        F.zip_with(
            F.slice(dates, 2, gap_count), F.slice(dates, 1, gap_count), F.date_diff
        )
    )
    middle_gaps = (
        F.get(gaps, (index / 2).cast("int")) for index in (gap_count - 1, gap_count)
    )
    return F.when(gap_count > 0, sum(middle_gaps) / 2)


def buyer_lifetime_metrics(mart: DataFrame) -> DataFrame:
    """Return each buyer's order count, spend, purchase interval and latest state across all accounts.

    The purchase interval is the median gap between distinct purchase dates. The state comes from the
    latest purchase with a non-null state; undated purchases count as the oldest. Pass a materialized
    mart, since it is scanned three times, a few columns each.
    """
    last_purchase = F.col("last_purchase")
    state = F.col("customer_state")
    negated_time = F.lit("1970-01-01").cast("timestamp_ntz") - last_purchase
    latest_first_key = F.when(
        state.isNotNull(), F.struct(last_purchase.isNull(), negated_time, state)
    )
    daily_metrics = mart.groupBy(
        BUYER_ID, state, day_of(PURCHASED_AT).alias("day")
    ).agg(
        _spend_cents(),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )
    # Aggregate separately; otherwise Spark expands every mart row once per distinct count.
    order_counts = mart.groupBy(BUYER_ID).agg(_order_count())
    account_counts = mart.groupBy(BUYER_ID).agg(
        F.count_distinct("customer_id").alias("account_count")
    )
    return (
        union_all([daily_metrics, order_counts, account_counts])
        .groupBy(BUYER_ID)
        .agg(
            *(F.sum(name).alias(name) for name in ("order_count", "account_count")),
            (F.sum("spend_cents") / 100).alias("lifetime_value"),
            F.min("first_purchase").alias("first_purchase"),
            F.max(last_purchase).alias("last_purchase"),
            # The collected set is bounded by the date range, regardless of the buyer's order count.
            _median_gap_days(F.sort_array(F.collect_set("day"))).alias(
                "median_gap_days"
            ),
            F.min(latest_first_key)["customer_state"].alias("latest_state"),
        )
    )


def recency_frequency_spend(mart: DataFrame) -> DataFrame:
    """Compute RFM metrics per buyer, with recency in days before the mart's latest purchase."""
    last_day = F.max(day_of(PURCHASED_AT)).alias("last_day")
    buyers = materialize(
        _drop_undated_orders(mart)
        .groupBy(BUYER_ID)
        .agg(last_day, _order_count(), _spend_cents())
    )
    [(as_of_date,)] = buyers.agg(F.max("last_day")).collect()
    recency = F.date_diff(F.lit(as_of_date), "last_day").alias("recency_days")
    return buyers.select(BUYER_ID, recency, "order_count", "spend_cents")


def score_buyers(buyers: DataFrame) -> DataFrame:
    """Assign a quintile score from 1 (worst) to 5 (best) to each `recency_frequency_spend` metric.

    A score is one plus the number of quintile cutoffs exceeded, which avoids ranking all buyers.
    """
    metrics = {
        "recency_score": -F.col("recency_days").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_cents"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "measure"
    )
    ranks = {
        f"cut_{i}": nearest_rank(i, MAX_RFM_SCORE) for i in range(1, MAX_RFM_SCORE)
    }
    quintiles = values_at_ranks(
        unpivoted, ["score"], "measure", ranks, block_width=1000
    )
    cutoffs = {row.score: [row[name] for name in ranks] for row in quintiles.collect()}
    return buyers.withColumns(
        {
            score_col: sum(
                (
                    (metric > cutoff).cast("int")
                    for cutoff in cutoffs.get(score_col, [])
                ),
                F.lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )


def top_buyers(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-spending buyers per year and state.

    Spark applies the per-group limit in every task, so a large state is not sorted in a single task.
    """
    group_cols = [BY_PURCHASE_YEAR.column, "customer_state"]
    spend_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("spend_cents"), BUYER_ID
    )
    return (
        BY_PURCHASE_YEAR.label(_drop_undated_orders(mart))
        .groupBy(*group_cols, BUYER_ID)
        .agg(_spend_cents(), _order_count())
        .withColumn("buyer_rank", F.row_number().over(spend_window))
        .filter(F.col("buyer_rank") <= top_n)
        .select(*group_cols, "buyer_rank", BUYER_ID, "spend_cents", "order_count")
    )


def rank_by_spend(mart: DataFrame) -> DataFrame:
    """Rank all paying buyers by spend, with cumulative revenue and an ABC class."""
    spend = F.col("spend_cents")
    buyers = mart.groupBy(BUYER_ID).agg(_spend_cents()).filter(spend > 0)
    preceding_aggs = {
        "buyers_above": Preceding(F.sum, F.lit(1)),
        "cents_above": Preceding(F.sum, spend),
    }
    ranked = across_ranges(buyers, [], [spend.desc(), BUYER_ID], preceding_aggs).fillna(
        0, list(preceding_aggs)
    )
    total = F.col("total")
    cumulative = F.col("cents_above") + spend
    decimal_type = "decimal(30,0)"
    class_exprs = (
        F.when(
            F.col("cents_above").cast(decimal_type) * 100
            < total.cast(decimal_type) * threshold,
            name,
        )
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn("total", ranked.agg(F.sum(spend)).scalar()).select(
        BUYER_ID,
        spend,
        (F.col("buyers_above") + 1).alias("buyer_rank"),
        cumulative.alias("cumulative_cents"),
        (cumulative / total).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def monthly_buyer_sketches(mart: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each month's active buyers."""
    return (
        _drop_undated_orders(mart)
        .groupBy("order_year_month")
        .agg(distinct_sketch(BUYER_ID).alias("buyers"))
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers from monthly sketches."""
    month = F.col("order_year_month")
    labels = {"month": month, "year": F.substring(month, 1, 4), "total": F.lit("all")}
    return (
        sketches.withColumns(labels)
        .unpivot("buyers", list(labels), "grain", "period_label")
        .groupBy("grain", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention over time for each monthly cohort of first-time buyers."""
    return retention_by_cohort(shop_mart(ShopDataset(spark, data_dir)))


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from new, retained and reactivated buyers."""
    return revenue_by_buyer_type(shop_mart(ShopDataset(spark, data_dir)))


def buyer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's lifetime orders and spend across all their accounts."""
    return buyer_lifetime_metrics(materialize(shop_mart(ShopDataset(spark, data_dir))))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and spend, relative to all other buyers."""
    return score_buyers(
        recency_frequency_spend(shop_mart(ShopDataset(spark, data_dir)))
    )


def top_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-spending buyers per state and year."""
    return top_buyers(shop_mart(ShopDataset(spark, data_dir)))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration across buyers (Pareto analysis)."""
    return rank_by_spend(shop_mart(ShopDataset(spark, data_dir)))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate buyers per period without rescanning the mart."""
    sketches = create_temp_table(spark, "buyer_sketches")
    sketches.replace(monthly_buyer_sketches(shop_mart(ShopDataset(spark, data_dir))))
    return estimate_buyers_per_period(sketches.read())
