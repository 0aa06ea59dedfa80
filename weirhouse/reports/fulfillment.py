"""Fulfillment reports: delivery times, delays, order backlog and freight costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    year_month,
)
from weirhouse.operators.frames import min_per_key
from weirhouse.operators.quantiles import percentiles
from weirhouse.operators.skew import lookup_join
from weirhouse.operators.upsert import first_per_key
from weirhouse.plans.dimensions import ZIP_PREFIX, prefix_locations
from weirhouse.shop import (
    DELIVERED,
    DELIVERED_AT,
    MILESTONE_COLUMNS,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    ShopDataset,
)
from weirhouse.sources.workspace import materialize

NEVER_DELIVERED_STATUSES = ("canceled", "unavailable")
EARTH_RADIUS_KM = 6371
# Inclusive upper bound of each delay band, in days late.
DELAY_BANDS = {"on_time": 0, "late_1_3": 3, "late_4_7": 7}


def days_late() -> Column:
    """Return the days from the estimated to the actual delivery date; 0 or less is on time."""
    return F.date_diff(day_of(DELIVERED_AT), day_of(ESTIMATED_DELIVERY_DATE))


def _seconds_after_purchase(timestamp_col: str) -> Column:
    """Return seconds since purchase, or null if the timestamp precedes it (a data error)."""
    seconds = seconds_between(PURCHASED_AT, timestamp_col).cast("double")
    return F.when(F.col(timestamp_col) >= F.col(PURCHASED_AT), seconds).alias("seconds")


def _median_seconds(
    df: DataFrame, group_cols: list[str], aggs: dict[str, Column]
) -> DataFrame:
    materialized = materialize(df)
    return percentiles(
        materialized, group_cols, "seconds", {"median": 50}, SECONDS_PER_HOUR, aggs
    )


def delivery_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean and median days to delivery and the late share by purchase month and state.

    Orders are deduplicated by keeping the earliest delivery. Rows with a missing timestamp or a
    delivery before the purchase are excluded. Lateness compares dates and ignores the time of day.
    """
    sort_cols = [DELIVERED_AT, PURCHASED_AT, ESTIMATED_DELIVERY_DATE, "customer_id"]
    delivered = orders.filter(
        (F.col("order_status") == DELIVERED)
        & (F.col(DELIVERED_AT) >= F.col(PURCHASED_AT))
        & F.col(ESTIMATED_DELIVERY_DATE).isNotNull()
    ).select("order_id", *sort_cols)
    deduped = first_per_key(
        delivered, "order_id", [F.asc_nulls_last(name) for name in sort_cols]
    )
    states = min_per_key(customers, "customer_id", "customer_state")
    deliveries = lookup_join(
        deduped, states, "customer_id", measured_on=delivered
    ).select(
        year_month(PURCHASED_AT).alias("purchase_month"),
        "customer_state",
        _seconds_after_purchase(DELIVERED_AT),
        (days_late() > 0).alias("is_late"),
    )
    group_cols = ["purchase_month", "customer_state"]
    order_count = F.col("value_count")
    aggs = {"total_seconds": F.sum("seconds"), "late_orders": F.count_if("is_late")}
    return _median_seconds(deliveries, group_cols, aggs).select(
        *group_cols,
        order_count.alias("order_count"),
        (F.col("total_seconds") / order_count / SECONDS_PER_DAY).alias("mean_days"),
        (F.col("median") / SECONDS_PER_DAY).alias("median_days"),
        "late_orders",
        (F.col("late_orders") / order_count).alias("late_share"),
    )


def funnel(orders: DataFrame) -> DataFrame:
    """Count orders reaching each milestone by purchase month, with the median hours to reach it.

    Reaching a milestone implies reaching all earlier ones, even if their timestamps are missing.
    """
    timestamp_cols = list(MILESTONE_COLUMNS.values())
    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(*timestamp_cols[index:]).isNotNull().alias("reached"),
            _seconds_after_purchase(timestamp_col),
        )
        for index, (stage, timestamp_col) in enumerate(MILESTONE_COLUMNS.items())
    )
    order_stages = (
        min_per_key(orders, "order_id", *timestamp_cols)
        .dropna(subset=PURCHASED_AT)
        .withColumn("purchase_month", year_month(PURCHASED_AT))
        .select("purchase_month", F.inline(F.array(*stages)))
    )
    group_cols = ["purchase_month", "stage"]
    aggs = {"orders": F.count("*"), "reached_orders": F.count_if("reached")}
    return _median_seconds(order_stages, group_cols, aggs).select(
        *group_cols,
        "reached_orders",
        (F.col("reached_orders") / F.col("orders")).alias("reached_share"),
        (F.col("median") / SECONDS_PER_HOUR).alias("median_hours"),
    )


def backlog_by_day(orders: DataFrame) -> DataFrame:
    """Count opened, closed and still-open orders for each day with activity.

    An order opens on its earliest purchase date and closes on its earliest delivery date, but never
    before it opens. Canceled and unavailable orders are excluded because they would never close.
    """
    opened_date = F.min(day_of(PURCHASED_AT))
    delivered_date = F.min(day_of(DELIVERED_AT))
    intervals = orders.groupBy("order_id").agg(
        opened_date.alias("opened"),
        F.when(
            delivered_date.isNotNull(), F.greatest(opened_date, delivered_date)
        ).alias("closed"),
        F.count_if(F.col("order_status").isin(*NEVER_DELIVERED_STATUSES)).alias(
            "withdrawals"
        ),
    )
    daily = (
        intervals.filter(F.col("opened").isNotNull() & (F.col("withdrawals") == 0))
        .unpivot([], ["opened", "closed"], "event", "backlog_date")
        .dropna(subset="backlog_date")
        .groupBy("backlog_date")
        .agg(
            F.count_if(F.col("event") == "opened").alias("opened_orders"),
            F.count_if(F.col("event") == "closed").alias("closed_orders"),
        )
    )
    # An unpartitioned window is safe here: the running total covers only one row per day.
    net_change = F.col("opened_orders") - F.col("closed_orders")
    return daily.withColumn(
        "open_orders", F.sum(net_change).over(Window.orderBy("backlog_date"))
    )


def review_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Average each order's latest review score by delivery delay band.

    Only scores from 1 to 5 are included; 1 and 2 count as low. Ties on the review timestamp are
    broken by taking the lowest score.
    """
    score = F.col("review_score")
    latest_reviews = first_per_key(
        reviews.filter(score.between(1, 5)),
        "order_id",
        [F.desc_nulls_last("review_answer_timestamp"), score.asc()],
    )
    delay_band = F.coalesce(
        F.when(days_late().isNull(), "unknown"),
        *(
            F.when(days_late() <= max_days, name)
            for name, max_days in DELAY_BANDS.items()
        ),
        F.lit("late_8_plus"),
    )
    return (
        latest_reviews.join(
            min_per_key(orders, "order_id", DELIVERED_AT, ESTIMATED_DELIVERY_DATE),
            "order_id",
        )
        .groupBy(delay_band.alias("delay_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg(score).alias("mean_score"),
            F.avg((score <= 2).cast("int")).alias("low_score_share"),
        )
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two latitude/longitude structs in degrees."""
    half_dlat = F.radians(end.latitude - start.latitude) / 2
    half_dlon = F.radians(end.longitude - start.longitude) / 2
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(F.sin(half_dlat) ** 2 + cos_lat_product * F.sin(half_dlon) ** 2)
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def _lookup_locations(
    entities: DataFrame, entity_type: str, locations: DataFrame
) -> DataFrame:
    """Return each customer's or seller's ID and coordinates, dropping unmatched zip prefixes."""
    id_col = f"{entity_type}_id"
    addresses = entities.select(
        id_col, F.col(f"{entity_type}_{ZIP_PREFIX}").alias(ZIP_PREFIX)
    )
    prefixes = min_per_key(addresses, id_col, ZIP_PREFIX)
    coords = F.struct(
        *(F.col(f"center_{axis}").alias(axis) for axis in ("latitude", "longitude"))
    )
    geocoded = lookup_join(
        prefixes, locations, ZIP_PREFIX, "inner", measured_on=addresses
    )
    return geocoded.select(id_col, coords.alias(f"{entity_type}_place"))


def freight_by_distance_band(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute mean freight by seller-to-customer distance band.

    `locations` is the output of `prefix_locations`.
    """
    destinations = lookup_join(
        min_per_key(orders, "order_id", "customer_id"),
        _lookup_locations(customers, "customer", locations),
        "customer_id",
        "inner",
        measured_on=orders,
    ).drop("customer_id")
    freight = F.col("freight_value")
    valid_items = items.filter(freight >= 0).select("order_id", "seller_id", freight)
    routes = lookup_join(valid_items, destinations, "order_id")
    routes = lookup_join(
        routes,
        _lookup_locations(sellers, "seller", locations),
        "seller_id",
        measured_on=valid_items,
    )
    return (
        routes.withColumn(
            "km", great_circle_km(F.col("seller_place"), F.col("customer_place"))
        )
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.count("*").alias("item_count"),
            F.avg(freight).alias("mean_freight"),
            F.avg("km").alias("mean_km"),
        )
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late deliveries by purchase month and customer state."""
    shop = ShopDataset(spark, data_dir)
    return delivery_times(shop["orders"], shop["customers"])


def fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts and median lead times for approval, handover and delivery."""
    return funnel(ShopDataset(spark, data_dir)["orders"])


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count of orders purchased but not yet delivered."""
    return backlog_by_day(ShopDataset(spark, data_dir)["orders"])


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay band."""
    shop = ShopDataset(spark, data_dir)
    return review_scores_by_delay(shop["orders"], shop["reviews"])


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean freight charges by shipping distance band."""
    shop = ShopDataset(spark, data_dir)
    locations = materialize(prefix_locations(shop["geolocation"]))
    return freight_by_distance_band(
        shop["order_items"],
        shop["orders"],
        shop["customers"],
        shop["sellers"],
        locations,
    )
