"""Dimension tables built from raw data, deduplicated to one row per key to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.text import normalize_text
from weirhouse.operators.frames import min_per_key
from weirhouse.operators.quantiles import percentiles
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.upsert import first_per_key
from weirhouse.shop import ShopDataset
from weirhouse.sources.workspace import materialize

ZIP_PREFIX = "zip_code_prefix"
DEGREES_PER_BLOCK = 0.001


def product_categories(products: DataFrame) -> DataFrame:
    """Return each product's product_category_name, taking the minimum if its rows conflict."""
    return min_per_key(products, "product_id", "product_category_name")


def english_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Return each product's English `category`, falling back to the untranslated name or null."""
    translations = min_per_key(
        category_names, "product_category_name", "category_name_english"
    )
    translated = lookup_join(
        product_categories(products),
        translations,
        "product_category_name",
        measured_on=products,
    )
    category = F.coalesce("category_name_english", "product_category_name")
    return translated.select("product_id", category.alias("category"))


def build_city_name_mapping(customers: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent one with the same state and normalized name."""
    spellings = (
        customers.filter(F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("city_key", normalize_text("customer_city"))
    )
    # Each window partition holds only a city's distinct spellings, so large cities cause no skew.
    frequency_window = Window.partitionBy("customer_state", "city_key").orderBy(
        F.desc("row_count"), "customer_city"
    )
    return spellings.withColumn(
        "standard_city", F.first("customer_city").over(frequency_window)
    )


def _filter_valid_coordinates(geolocation: DataFrame) -> DataFrame:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return geolocation.filter(
        F.col(ZIP_PREFIX).isNotNull()
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def prefix_locations(geolocation: DataFrame) -> DataFrame:
    """Compute point_count, center_latitude and center_longitude for each zip prefix.

    The center is the median of the distinct points, which is robust to outliers and swapped
    coordinates.
    """
    axes = ["latitude", "longitude"]
    group_cols = [ZIP_PREFIX, "axis"]
    points = materialize(
        _filter_valid_coordinates(geolocation).select(ZIP_PREFIX, *axes).distinct()
    )
    coordinates = points.unpivot(ZIP_PREFIX, axes, "axis", "degrees")
    medians = percentiles(
        coordinates, group_cols, "degrees", {"median": 50}, DEGREES_PER_BLOCK
    )
    return medians.groupBy(ZIP_PREFIX).agg(
        F.max("value_count").alias("point_count"),
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"center_{axis}"
            )
            for axis in axes
        ),
    )


def prefix_centers(geolocation: DataFrame) -> DataFrame:
    """Return `prefix_locations` with the most frequent geo_state among each prefix's points."""
    state_counts = (
        _filter_valid_coordinates(geolocation)
        .filter(F.col("geo_state").isNotNull())
        .groupBy(ZIP_PREFIX, "geo_state")
        .agg(F.count_distinct("latitude", "longitude").alias("points"))
    )
    top_states = first_per_key(
        state_counts, ZIP_PREFIX, [F.desc("points"), F.asc("geo_state")]
    )
    return prefix_locations(geolocation).join(
        top_states.drop("points"), ZIP_PREFIX, "left"
    )


def standardize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer city spelling to a standard one so that reports aggregate correctly."""
    return build_city_name_mapping(ShopDataset(spark, data_dir)["customers"])


def zip_prefix_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outlier-resistant location and state per zip prefix."""
    return prefix_centers(ShopDataset(spark, data_dir)["geolocation"])
