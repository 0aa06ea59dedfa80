"""Catalog reports: category revenue, seller metrics and market basket analysis."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.money import cents
from weirhouse.operators.cooccurrence import count_cooccurrences
from weirhouse.operators.frames import inline_table, min_per_key, task_count, union_all
from weirhouse.operators.skew import lookup_join
from weirhouse.plans.dimensions import english_categories, product_categories
from weirhouse.plans.mart import filter_orders_by_status
from weirhouse.shop import BY_PURCHASE_YEAR, SHIPPED_AT, PURCHASED_AT, ShopDataset
from weirhouse.sources.workspace import materialize

CATEGORY_SET_SCHEMA = (
    "categories string, set_size int, order_count bigint, support double"
)


def rank_categories(
    items: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank categories by delivered revenue within each purchase year.

    `categories` is the output of `english_categories`. Revenue is the item price excluding freight,
    and ties share a rank. Uncategorized items are labeled `unknown` so each year's shares sum to 1.
    """
    year = BY_PURCHASE_YEAR.column
    delivered = BY_PURCHASE_YEAR.label(
        filter_orders_by_status(orders).dropna(subset=PURCHASED_AT)
    )
    item_prices = items.select("order_id", "product_id", cents("price").alias("cents"))
    sales = lookup_join(
        item_prices, min_per_key(delivered, "order_id", year), "order_id", "inner"
    )
    revenue = F.col("revenue_cents")
    year_window = Window.partitionBy(year)
    return (
        lookup_join(sales, categories, "product_id", measured_on=item_prices)
        .fillna({"category": "unknown"})
        .groupBy(year, "category")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("cents").alias("revenue_cents"),
        )
        .withColumn(
            "revenue_share", F.try_divide(revenue, F.sum(revenue).over(year_window))
        )
        .withColumn("revenue_rank", F.rank().over(year_window.orderBy(revenue.desc())))
    )


def compute_seller_metrics(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, cancellation, late handover and review metrics per seller.

    Orders of any status are included, and an order counts once for each of its sellers. A carrier
    handover is late if it is after the earliest shipping limit of the seller's items in that order.
    The mean review score weights orders equally, regardless of their item or review counts.
    """
    seller_items = items.dropna(subset="seller_id")
    seller_orders = seller_items.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("items"),
        F.sum(cents("price")).alias("cents"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    order_facts = (
        union_all([orders, reviews.filter(F.col("review_score").between(1, 5))])
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("order_status") == "canceled").alias("canceled"),
            F.min(SHIPPED_AT).alias("handover"),
            F.avg("review_score").alias("score"),
        )
    )
    return (
        lookup_join(seller_orders, order_facts, "order_id", measured_on=seller_items)
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            (F.sum("cents") / 100).alias("revenue"),
            F.count("*").alias("order_count"),
            F.count_if("canceled").alias("canceled_orders"),
            F.count_if(F.col("handover") > F.col("deadline")).alias(
                "late_handover_orders"
            ),
            F.avg("score").alias("mean_review_score"),
        )
    )


def find_frequent_product_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    marginal_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return count_cooccurrences(items, "order_id", "product_id").select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("shared").cast("double") * F.col("basket_count") / marginal_product
        ).alias("lift"),
    )


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent category itemsets with FP-growth.

    An itemset must occur in at least `min_orders` orders and have a support of at least
    1 / `support_denominator`. FP-growth only extends frequent itemsets, so it does not enumerate
    every subset of a basket. Baskets contain distinct categories, which bounds their size even for
    very large orders.
    """
    categories = product_categories(products.dropna(subset="product_category_name"))
    baskets = materialize(
        lookup_join(
            items.select("order_id", "product_id"), categories, "product_id", "inner"
        )
        .groupBy("order_id")
        .agg(F.collect_set("product_category_name").alias("items"))
        .select("items")
    )
    spark = items.sparkSession
    basket_count = baskets.count()
    min_count = max(min_orders, -(-basket_count // support_denominator))
    if basket_count < min_count:
        return inline_table(spark, [], CATEGORY_SET_SCHEMA)
    # FPGrowth converts minSupport back to a count; subtract 0.5 to avoid float rounding errors.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count, numPartitions=task_count(spark)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / basket_count).alias("support"),
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by delivered revenue per year, using English category names."""
    shop = ShopDataset(spark, data_dir)
    categories = english_categories(shop["products"], shop["category_names"])
    return rank_categories(shop["order_items"], shop["orders"], categories)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, late handovers, cancellations and review scores per seller."""
    shop = ShopDataset(spark, data_dir)
    return compute_seller_metrics(shop["order_items"], shop["orders"], shop["reviews"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that are ordered together, with their lift."""
    return find_frequent_product_pairs(ShopDataset(spark, data_dir)["order_items"])


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sets of product categories that frequently occur in the same order."""
    shop = ShopDataset(spark, data_dir)
    return find_frequent_category_sets(shop["order_items"], shop["products"])
