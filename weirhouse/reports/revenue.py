"""Revenue reports by period and state, built from the stored or computed order value mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import month_label, month_number
from weirhouse.functions.columns import sum_or_zero
from weirhouse.functions.money import cents
from weirhouse.operators.frames import union_all
from weirhouse.operators.quantiles import percentiles
from weirhouse.plans.mart import shop_mart
from weirhouse.shop import BUYER_ID, BY_PURCHASE_YEAR, PURCHASED_AT, ShopDataset
from weirhouse.sources.workspace import materialize

MONTH = "order_year_month"
STATE = "customer_state"
GRAINS = {
    "month_state": (MONTH, STATE),
    "month": (MONTH,),
    "state": (STATE,),
    "total": (),
}
VALUE_PERCENTILES = {"p25": 25, "p50": 50, "p90": 90, "p99": 99, "max_value": 100}


def _rollup_groups(cell: Column) -> Column:
    """Return an array of grouping keys for a (month, state) cell, one per grain."""

    def build_grouping_key(grain: str) -> Column:
        key_cols = (
            F.when(F.lit(key in GRAINS[grain]), cell[key]).alias(key)
            for key in (MONTH, STATE)
        )
        return F.struct(F.lit(grain).alias("grain"), *key_cols)

    return F.array(*map(build_grouping_key, GRAINS))


def _count_ids_by_cell_set(mart: DataFrame, id_col: str, count_col: str) -> DataFrame:
    """Count distinct IDs, grouped by the set of (month, state) cells each ID occurs in.

    Set size is bounded by the number of month and state combinations.
    """
    cells = F.sort_array(F.collect_set(F.struct(MONTH, STATE))).alias("cells")
    cells_per_id = mart.dropna(subset=id_col).groupBy(id_col).agg(cells)
    return cells_per_id.groupBy("cells").agg(F.count("*").alias(count_col))


def revenue_cube(mart: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and buyers by month and state, with subtotals and a grand total.

    `grain` distinguishes subtotals from groups with a null month or state. Pass a materialized
    mart, as it is scanned three times (a few columns each). Each measure is pre-aggregated, so only
    the few aggregated rows are expanded across the grouping sets.
    """
    cell_totals = mart.groupBy(MONTH, STATE).agg(
        F.count("*").alias("mart_rows"),
        F.count("total_order_value").alias("values"),
        F.sum(cents("total_order_value")).alias("cents"),
    )
    partial_aggs = [
        cell_totals.withColumn("cells", F.array(F.struct(MONTH, STATE))).drop(
            MONTH, STATE
        ),
        _count_ids_by_cell_set(mart, "order_id", "order_count"),
        _count_ids_by_cell_set(mart, BUYER_ID, "buyer_count"),
    ]
    revenue = F.when(F.sum("values") > 0, F.sum("cents") / 100)
    return (
        union_all(partial_aggs)
        .select(
            "*",
            F.inline(F.array_distinct(F.flatten(F.transform("cells", _rollup_groups)))),
        )
        .groupBy("grain", MONTH, STATE)
        .agg(
            *(
                sum_or_zero(c).alias(c)
                for c in ("mart_rows", "order_count", "buyer_count")
            ),
            revenue.alias("revenue"),
            F.try_divide(revenue, F.sum("values")).alias("average_value"),
        )
    )


def growth_by_state(mart: DataFrame) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue metrics per state.

    A comparison month with no orders counts as 0, and the corresponding ratio is null.
    """
    monthly = (
        mart.dropna(subset=PURCHASED_AT)
        .groupBy("customer_state", month_number(PURCHASED_AT).alias("month"))
        .agg(F.sum(cents("total_order_value")).alias("revenue_cents"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("month")
    ytd_window = Window.partitionBy(
        "customer_state", F.floor(F.col("month") / 12)
    ).orderBy("month")

    def lag_revenue(months: int) -> Column:
        lag_window = state_window.rangeBetween(-months, -months)
        return F.coalesce(F.sum("revenue_cents").over(lag_window), F.lit(0))

    return monthly.select(
        "customer_state",
        month_label("month").alias("order_year_month"),
        "revenue_cents",
        lag_revenue(1).alias("previous_month_cents"),
        lag_revenue(12).alias("year_ago_cents"),
        F.try_divide("revenue_cents", lag_revenue(1)).alias("month_ratio"),
        F.try_divide("revenue_cents", lag_revenue(12)).alias("year_ratio"),
        F.sum("revenue_cents").over(ytd_window).alias("year_to_date_cents"),
    )


def value_distribution(mart: DataFrame) -> DataFrame:
    """Compute exact percentiles of non-null order values by purchase year and state."""
    group_cols = [BY_PURCHASE_YEAR.column, "customer_state"]
    orders_with_value = BY_PURCHASE_YEAR.label(mart.dropna(subset="total_order_value"))
    values = materialize(orders_with_value.select(*group_cols, "total_order_value"))
    return percentiles(
        values, group_cols, "total_order_value", VALUE_PERCENTILES, block_width=10
    )


def monthly_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered revenue by month and customer state, with subtotals and a grand total."""
    mart = shop_mart(ShopDataset(spark, data_dir)).drop("customer_id", PURCHASED_AT)
    return revenue_cube(materialize(mart))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in delivered revenue per state."""
    return growth_by_state(shop_mart(ShopDataset(spark, data_dir)))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of delivered order values by year and state."""
    return value_distribution(shop_mart(ShopDataset(spark, data_dir)))
