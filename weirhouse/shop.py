"""Marketplace table schemas, accepted values and default data quality checks.

The `sources` and `operators` packages are table-agnostic. This module provides the
marketplace-specific configuration that jobs pass to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from weirhouse.operators.checks import (
    DistinctInSet,
    MinBetween,
    RowCountBetween,
    Suite,
    Unique,
)
from weirhouse.sources.archives import ARCHIVE_SCHEMA
from weirhouse.sources.time_partitions import TimePartitioning

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()

BUYER_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"

# Timestamp column for each order milestone, in expected chronological order.
MILESTONE_COLUMNS = {
    "purchase": PURCHASED_AT,
    "approval": APPROVED_AT,
    "handover": SHIPPED_AT,
    "delivery": DELIVERED_AT,
}

# The declared schemas of the nine raw tables. Non-nullable columns are required at load time.
SCHEMAS = {
    "orders": (
        StructType()
        .add("order_id", TEXT, nullable=False)
        .add("customer_id", TEXT)
        .add("order_status", TEXT)
        .add(PURCHASED_AT, TIME)
        .add(APPROVED_AT, TIME)
        .add(SHIPPED_AT, TIME)
        .add(DELIVERED_AT, TIME)
        .add(ESTIMATED_DELIVERY_DATE, TIME)
    ),
    "customers": (
        StructType()
        .add("customer_id", TEXT, nullable=False)
        .add(BUYER_ID, TEXT, nullable=False)
        .add("customer_zip_code_prefix", INTEGER, nullable=False)
        .add("customer_city", TEXT)
        .add("customer_state", TEXT)
    ),
    "payments": (
        StructType()
        .add("order_id", TEXT, nullable=False)
        .add("payment_sequential", INTEGER, nullable=False)
        .add("payment_type", TEXT)
        .add("payment_installments", INTEGER, nullable=False)
        .add("payment_value", NUMBER)
    ),
    "order_items": (
        StructType()
        .add("order_id", TEXT)
        .add("order_item_id", INTEGER)
        .add("product_id", TEXT)
        .add("seller_id", TEXT)
        .add("shipping_limit_date", TIME)
        .add("price", NUMBER)
        .add("freight_value", NUMBER)
    ),
    "products": (
        StructType()
        .add("product_id", TEXT)
        .add("product_category_name", TEXT)
        .add("product_photos_qty", INTEGER)
        .add("product_weight_g", INTEGER)
        .add("product_length_cm", INTEGER)
        .add("product_height_cm", INTEGER)
        .add("product_width_cm", INTEGER)
    ),
    "reviews": (
        StructType()
        .add("review_id", TEXT)
        .add("order_id", TEXT)
        .add("review_score", INTEGER)
        .add("review_title", TEXT)
        .add("review_message", TEXT)
        .add("review_creation_date", DateType())
        .add("review_answer_timestamp", TIME)
    ),
    "sellers": (
        StructType()
        .add("seller_id", TEXT)
        .add("seller_zip_code_prefix", INTEGER)
        .add("seller_city", TEXT)
        .add("seller_state", TEXT)
    ),
    "geolocation": (
        StructType()
        .add("zip_code_prefix", INTEGER)
        .add("latitude", NUMBER)
        .add("longitude", NUMBER)
        .add("geo_city", TEXT)
        .add("geo_state", TEXT)
    ),
    "category_names": (
        StructType()
        .add("product_category_name", TEXT)
        .add("category_name_english", TEXT)
    ),
}
AUDITED_TABLES = ("orders", "customers", "payments")

# An order change event: event time, arrival time and the full order row after the change.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", INTEGER, nullable=False),
        StructField("updated_at", TIME, nullable=False),
        StructField("received_at", TIME, nullable=False),
        *SCHEMAS["orders"],
    ]
)

CHECK_DEFINITION_SCHEMA = (
    StructType()
    .add("check_id", INTEGER, nullable=False)
    .add("suite", TEXT, nullable=False)
    .add("target_table", TEXT, nullable=False)
    .add("check_type", TEXT, nullable=False)
    .add("target_column", TEXT)
    .add("min_value", NUMBER)
    .add("max_value", NUMBER)
    .add("value_set", ArrayType(TEXT))
)

# Accepted values for the default checks, and the expected row count of a full export.
ORDER_STATUSES = (
    "delivered",
    "invoiced",
    "shipped",
    "processing",
    "unavailable",
    "canceled",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
DEFAULT_ROW_COUNT_CHECK = RowCountBetween(90_000, 100_000)

DELIVERED = "delivered"
NON_EMPTY_CHECK = RowCountBetween(1)
ORDER_STATUS_CHECK = DistinctInSet("order_status", ORDER_STATUSES)
PAYMENT_TYPE_CHECK = DistinctInSet("payment_type", PAYMENT_TYPES)

BY_PURCHASE_YEAR = TimePartitioning(PURCHASED_AT, "purchase_year", "year")
BY_PURCHASE_MONTH = TimePartitioning(PURCHASED_AT, "purchase_month", "month")


def build_default_suites(
    row_count: RowCountBetween = DEFAULT_ROW_COUNT_CHECK,
) -> dict[str, Suite]:
    """Build the check suite for each audited table. Override `row_count` for other export sizes.

    The minimum payment must be exactly 0, as a full export always has a zero-value voucher payment.
    """
    return {
        "orders": Suite("orders", [row_count, Unique("order_id"), ORDER_STATUS_CHECK]),
        "customers": Suite("customers", [row_count]),
        "payments": Suite(
            "payments", [MinBetween("payment_value", 0, 0), PAYMENT_TYPE_CHECK]
        ),
    }


def get_full_table_name(table: str) -> str:
    """Return the name under which a raw table is stored in the data directory."""
    return f"shop_{table}"


@dataclass(frozen=True)
class ShopDataset:
    """Reader for a data directory with one Parquet file or folder, NAME.parquet, per table."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        """Read a raw table using its declared schema, without validation."""
        return self._read(get_full_table_name(table), SCHEMAS[table])

    def as_stored(self, table: str) -> DataFrame:
        """Read a raw table using the schema stored in its files, for auditing."""
        return self.spark.read.parquet(self.path(get_full_table_name(table)))

    @property
    def updates(self) -> DataFrame:
        return self._read("order_updates", UPDATE_SCHEMA)

    @property
    def archives(self) -> DataFrame:
        return self._read("export_archives", ARCHIVE_SCHEMA)

    @property
    def check_definitions(self) -> DataFrame:
        return self._read("check_definitions", CHECK_DEFINITION_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
