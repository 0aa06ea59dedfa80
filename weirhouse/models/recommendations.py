"""Recommend the products that each buyer is most likely to purchase next.

Buyers tend to return to categories they have purchased from and choose popular products there. The
model is a mixture of popularity distributions over scopes (the `shelf` column): one per category,
plus a global scope for the whole catalog. A category is weighted by the buyer's purchases in it,
and the global scope has a fixed weight. Within a scope, a product is weighted by its buyer count.

The ranking within a scope is the same for all buyers. For a buyer who has purchased n products in
a scope, the top k recommendations are therefore among its top k + n products, and only those are
scored. The result is identical to scoring the whole catalog for every buyer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.operators.frames import min_per_key, union_all
from weirhouse.operators.sequences import Preceding, across_ranges
from weirhouse.operators.skew import lookup_join
from weirhouse.plans.dimensions import product_categories
from weirhouse.shop import BUYER_ID, ShopDataset
from weirhouse.sources.workspace import materialize

CATEGORY = "product_category_name"
# Weight of the global scope, expressed as an equivalent number of purchases in a category.
CATALOG_WEIGHT = 1.0
GLOBAL_SCOPE = "catalog"
FIRST_PAGE_SIZE = 12


def build_purchase_histories(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct catalog products each buyer has ordered, with their categories.

    Conflicting rows resolve to the minimum customer ID per order and minimum buyer ID per customer.
    """
    customer_buyers = min_per_key(customers, "customer_id", BUYER_ID)
    order_customers = min_per_key(orders, "order_id", "customer_id")
    order_buyers = lookup_join(
        order_customers, customer_buyers, "customer_id", "inner", measured_on=orders
    )
    items = order_items.select("order_id", "product_id")
    purchases = lookup_join(items, order_buyers, "order_id", "inner").select(
        BUYER_ID, "product_id"
    )
    histories = lookup_join(
        purchases,
        product_categories(products),
        "product_id",
        "inner",
        measured_on=items,
    )
    return histories.distinct()


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once for the global scope and once for its category, if it has one."""
    scopes = F.array(F.lit(GLOBAL_SCOPE), F.concat(F.lit("category "), CATEGORY))
    return df.withColumn("shelf", F.explode(scopes)).dropna(subset="shelf")


def _page_for_rank(rank: Column) -> Column:
    """Map a rank to a page. Page size and count both scale with the square root of scope size."""
    return F.floor(F.sqrt(rank / FIRST_PAGE_SIZE))


def _rank_products_by_scope(purchases: DataFrame) -> DataFrame:
    """Rank purchased products by popularity per scope, adding a 0-based `place` and a `page`."""
    popularity = purchases.groupBy("product_id", CATEGORY).agg(
        F.count("*").alias("buyers")
    )
    order = [F.desc("buyers"), "product_id"]
    measures = {"place": Preceding(F.sum, F.lit(1))}
    ranked = across_ranges(
        _explode_scopes(popularity), ["shelf"], order, measures
    ).fillna({"place": 0})
    return materialize(
        ranked.withColumn(
            "page", F.concat_ws(" ", _page_for_rank(F.col("place")), "shelf")
        )
    )


def _get_candidate_pages(
    purchases: DataFrame, buyers: DataFrame, top_k: int
) -> DataFrame:
    """Return each buyer's candidate pages, with their purchase count in that scope as `own`."""
    pages = F.explode(F.sequence(F.lit(0), _page_for_rank(F.col("own") + top_k - 1)))
    return (
        _explode_scopes(union_all([purchases, buyers.select(BUYER_ID)]))
        .groupBy(BUYER_ID, "shelf")
        .agg(F.count("product_id").alias("own"))
        .withColumn("page", pages)
        .select(BUYER_ID, "own", F.concat_ws(" ", "page", "shelf").alias("page"))
    )


def recommend(histories: DataFrame, buyers: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each buyer's `top_k` recommendations, excluding products they already purchased.

    For a given buyer, `score` is proportional to the probability of purchasing the product next.
    `reason` indicates whether it was recommended for category affinity or overall popularity.
    `buyers` with no purchase history get the best sellers.
    """
    purchases = materialize(histories)
    rankings = _rank_products_by_scope(purchases)
    scope_totals = rankings.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    rankings_with_totals = materialize(
        lookup_join(rankings, scope_totals, "shelf", "inner")
    )
    candidate_pages = materialize(_get_candidate_pages(purchases, buyers, top_k))

    from_category = F.col("shelf") != GLOBAL_SCOPE
    category_affinity = F.when(
        from_category, F.col("own") / F.col("shelf_buyers")
    ).otherwise(0)
    score = F.col("buyers") * (
        category_affinity + CATALOG_WEIGHT / max(purchases.count(), 1)
    )
    candidates = (
        lookup_join(candidate_pages, rankings_with_totals, "page", "inner")
        .filter(F.col("place") < F.col("own") + top_k)
        .select(
            BUYER_ID,
            "product_id",
            score.alias("score"),
            from_category.alias("from_category"),
        )
    )
    reason = F.when(F.bool_or("from_category"), "bought_from_category").otherwise(
        "best_seller"
    )
    rank_window = Window.partitionBy(BUYER_ID).orderBy(F.desc("score"), "product_id")
    return (
        candidates.groupBy(BUYER_ID, "product_id")
        .agg(F.max("score").alias("score"), reason.alias("reason"))
        .join(purchases, [BUYER_ID, "product_id"], "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= top_k)
        .select(BUYER_ID, "suggestion_rank", "product_id", "score", "reason")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations per buyer, with rank, score and reason."""
    shop = ShopDataset(spark, data_dir)
    customers = shop["customers"]
    histories = build_purchase_histories(
        shop["order_items"], shop["orders"], customers, shop["products"]
    )
    return recommend(histories, customers)
