"""Inspect the CSV exports for column types, malformed records and changes between exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from weirhouse.functions.csv_values import VALUE_PATTERNS, is_invalid_sql
from weirhouse.shop import SCHEMAS, ShopDataset
from weirhouse.sources.archives import (
    build_csv_member_map,
    field_named,
    is_header,
    is_record,
    is_well_formed,
    read_records,
)
from weirhouse.sources.inference import infer_record_types
from weirhouse.sources.workspace import materialize
from weirhouse.sources.zones import create_temp_table


def _typed_columns(schemas: Mapping[str, StructType]) -> Column:
    """Return a name-to-type map of the declared non-string columns in each record's table."""

    def build_type_map(schema: StructType) -> Column:
        typed_fields = [
            field for field in schema if not isinstance(field.dataType, StringType)
        ]
        entries = (
            item
            for field in typed_fields
            for item in (field.name, field.dataType.simpleString())
        )
        return F.create_map(*map(F.lit, entries))

    types_by_table = F.map_from_arrays(
        F.lit(list(schemas)), F.array(*map(build_type_map, schemas.values()))
    )
    return types_by_table[F.col("table_name")]


def find_malformed_records(
    records: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return records that would fail to land or load, with their lineage, fields and reason.

    For a `bad_value`, `column_name` is the leftmost column that is invalid for its declared type.
    """
    lineage_columns = (
        "archive_id",
        "export_date",
        "sender",
        "member_path",
        "record_number",
    )
    invalid_cases = " ".join(
        f"WHEN '{dtype}' THEN {is_invalid_sql('text', dtype)}"
        for dtype in VALUE_PATTERNS
    )
    position = F.array_position("header", F.col("name")).cast("int")
    is_malformed = F.col("malformed")
    reason = (
        F.when(~is_malformed, "bad_value")
        .when(F.size("fields") < F.size("header"), "too_few_fields")
        .when(F.size("fields") > F.size("header"), "too_many_fields")
        .otherwise("bad_encoding")
    )
    return (
        records.filter(is_record())
        .select("*", F.explode_outer(_typed_columns(schemas)).alias("name", "type"))
        .withColumn("text", F.get("fields", position - 1))
        .filter(is_malformed | F.expr(f"CASE type {invalid_cases} END"))
        .groupBy(*lineage_columns, "header", "fields", reason.alias("reason"))
        .agg(
            F.element_at("header", F.min(F.when(~is_malformed, position))).alias(
                "column_name"
            )
        )
    )


def detect_header_changes(records: DataFrame) -> DataFrame:
    """Return columns added, removed or moved since the previous export of the same table."""
    column_positions = (
        records.filter(is_header())
        .select(
            "export_date",
            "table_name",
            F.posexplode("header").alias("index", "column_name"),
        )
        .groupBy("export_date", "table_name", "column_name")
        .agg((F.min("index") + 1).alias("position"))
        .groupBy("export_date", "table_name")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "position"))
            ).alias("new")
        )
    )
    table_window = Window.partitionBy("table_name").orderBy("export_date")
    column_names = F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
    old_position, new_position = (
        F.try_element_at(side, "column_name") for side in ("old", "new")
    )
    change_type = (
        F.when(old_position.isNull(), "added")
        .when(new_position.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        column_positions.withColumn(
            "previous_export_date", F.lag("export_date").over(table_window)
        )
        .withColumn("old", F.lag("new").over(table_window))
        .withColumn("column_name", column_names)
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            "export_date",
            "table_name",
            "column_name",
            change_type.alias("change_type"),
            "previous_export_date",
            old_position.alias("old_position"),
            new_position.alias("new_position"),
        )
    )


def detect_order_changes(records: DataFrame) -> DataFrame:
    """Return orders whose set of distinct records changed since the previous orders export.

    Full snapshots mostly overlap, so records are deduplicated and tagged with the exports that
    contain them. A second aggregation then compares all consecutive exports without a join.
    """
    order_fields = (
        F.coalesce(field_named(n), F.lit("")).alias(n) for n in SCHEMAS["orders"].names
    )
    distinct_records = materialize(
        records.filter((F.col("table_name") == "orders") & is_well_formed())
        .groupBy(*order_fields)
        .agg(F.collect_set("export_date").alias("exports"))
        .select("order_id", "order_status", "exports")
    )
    dates = sorted(
        day
        for (day,) in distinct_records.select(F.explode("exports")).distinct().collect()
    )
    date_pairs = F.arrays_zip(
        *(F.lit(days).cast("array<date>") for days in (dates[:-1], dates[1:]))
    )
    in_previous, in_current = (
        F.array_contains("exports", F.col(side)) for side in ("previous", "export_date")
    )
    old_status = F.col("old_status")
    new_status = F.col("new_status")
    change_type = (
        F.when(old_status.isNull(), "added")
        .when(new_status.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        distinct_records.select(
            "*", F.inline(date_pairs).alias("previous", "export_date")
        )
        .filter(in_previous | in_current)
        .groupBy("export_date", "order_id")
        .agg(
            F.bool_or(in_previous != in_current).alias("differs"),
            F.min(F.when(in_previous, F.col("order_status"))).alias("old_status"),
            F.min(F.when(in_current, F.col("order_status"))).alias("new_status"),
        )
        .filter("differs")
        .select(
            "export_date",
            "order_id",
            change_type.alias("change_type"),
            old_status,
            new_status,
        )
    )


def sender_totals(records: DataFrame) -> DataFrame:
    """Aggregate delivery volume, bad archives and malformed records per sender."""
    malformed_count = F.count_if("malformed")
    return records.groupBy("sender").agg(
        F.count_if(F.col("table_name").isNull()).alias("archive_count"),
        F.count("problem").alias("bad_archives"),
        F.count_if(is_header()).alias("file_count"),
        F.count_if(is_record()).alias("record_count"),
        malformed_count.alias("malformed_records"),
        F.try_divide(malformed_count, F.count_if(is_record())).alias("malformed_share"),
        F.max("export_date").alias("last_export_date"),
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each export from all of its values."""
    return infer_record_types(
        read_records(
            ShopDataset(spark, data_dir).archives, build_csv_member_map(SCHEMAS)
        )
    )


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed CSV records to a quarantine table, and list them for their senders to fix."""
    records = read_records(
        ShopDataset(spark, data_dir).archives, build_csv_member_map(SCHEMAS)
    )
    quarantine = create_temp_table(spark, "quarantine")
    quarantine.replace(find_malformed_records(records, SCHEMAS))
    return quarantine.read().drop("export_date", "header", "fields")


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between exports before it breaks a load with a declared schema."""
    archives = ShopDataset(spark, data_dir).archives
    return detect_header_changes(
        read_records(archives, build_csv_member_map(SCHEMAS), headers_only=True)
    )


def export_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders added, removed or changed per export; the source sends only full snapshots."""
    return detect_order_changes(
        read_records(
            ShopDataset(spark, data_dir).archives, build_csv_member_map(["orders"])
        )
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which senders deliver the bad archives and malformed records that block ingestion."""
    return sender_totals(
        read_records(
            ShopDataset(spark, data_dir).archives, build_csv_member_map(SCHEMAS)
        )
    )
