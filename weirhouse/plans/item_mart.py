"""Item mart: delivered items with purchase time, customer and seller states, category and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators.frames import min_per_key
from weirhouse.operators.skew import lookup_join
from weirhouse.plans.dimensions import english_categories
from weirhouse.plans.mart import filter_orders_by_status
from weirhouse.shop import BY_PURCHASE_YEAR, PURCHASED_AT, ShopDataset
from weirhouse.sources.zones import create_temp_table

_ITEM_IDS = ("order_id", "order_item_id", "product_id", "seller_id")


def build_item_mart_rows(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build one row per item row of a delivered order. `categories` comes from `english_categories`.

    Each lookup takes the minimum non-null match, or null if there is none, so lookups never
    duplicate or drop an item.
    """
    delivered = filter_orders_by_status(orders)
    order_facts = lookup_join(
        min_per_key(delivered, "order_id", PURCHASED_AT, "customer_id"),
        min_per_key(customers, "customer_id", "customer_state"),
        "customer_id",
        measured_on=delivered,
    ).drop("customer_id")
    seller_states = min_per_key(sellers, "seller_id", "seller_state")

    value = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    item_values = items.select(*_ITEM_IDS, value.alias("item_value"))
    enriched = lookup_join(item_values, order_facts, "order_id", "inner")
    enriched = lookup_join(
        enriched, seller_states, "seller_id", measured_on=item_values
    )
    enriched = lookup_join(enriched, categories, "product_id", measured_on=item_values)
    return enriched.select(
        *_ITEM_IDS,
        PURCHASED_AT,
        "customer_state",
        "seller_state",
        "category",
        "item_value",
    )


def order_item_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's item mart, partitioned by purchase year, and return it."""
    shop = ShopDataset(spark, data_dir)
    table = create_temp_table(spark, "order_items")
    categories = english_categories(shop["products"], shop["category_names"])
    rows = build_item_mart_rows(
        shop["order_items"],
        shop["orders"],
        shop["customers"],
        shop["sellers"],
        categories,
    )
    BY_PURCHASE_YEAR.replace(table, rows)
    return table.read().drop(BY_PURCHASE_YEAR.column)
