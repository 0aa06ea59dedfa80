from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    with_failing_column,
    plan_of,
    collect_sorted_rows,
    make_shop_df,
    collect_first_column,
)
from weirhouse.operators import upsert
from weirhouse.operators.frames import estimated_bytes
from weirhouse.operators.upsert import KeyedTable
from weirhouse.plans.changes import merge_updates, refresh_mart, open_tracked_orders
from weirhouse.plans.mart import MART_COLUMNS, mart_rows, shop_mart
from weirhouse.quality.partial_gates import (
    PARTITION_SUITE,
    promote_valid_partitions,
    stage_or_quarantine_orders,
)
from weirhouse.session import JOB_ERRORS
from weirhouse.shop import (
    BY_PURCHASE_MONTH,
    BY_PURCHASE_YEAR,
    SCHEMAS,
    UPDATE_SCHEMA,
    ShopDataset,
)

YEAR_END = datetime(2017, 12, 31, 23, 59, 59)
NEW_YEAR = datetime(2018, 1, 1)
SKIPPED_HOUR = datetime(2016, 10, 16, 0, 30)
SPRING = datetime(2018, 3, 5)
ORDERS = [
    ("o1", "c1", "delivered", YEAR_END),
    ("o2", "c2", "delivered", NEW_YEAR),
    ("o3", "c3", "shipped", SPRING),
    ("o4", "c4", "delivered", SPRING),
    ("o5", "c9", "delivered", SPRING),
    ("o6", None, "delivered", SPRING),
    ("o7", "c3", "delivered", None),
    ("o8", "c4", "delivered", SKIPPED_HOUR),
    ("o9", "c1", None, SPRING),
]
CUSTOMERS = [
    ("c1", "u1", 1, None, "SP"),
    ("c2", "u1", 1, None, "SP"),
    ("c3", "u3", 1, None, "RJ"),
    ("c4", "u4", 1, None, None),
]
AMOUNTS = {"o1": [100.25, 20.5], "o2": [0.0], "o7": [7.5, None], "o8": [None]}
AMOUNTS |= dict.fromkeys(["o0", "o3", "o5", "o6", "o9"], [10.0])
EXPECTED_MART_ROWS = [
    ("o1", "c1", YEAR_END, "2017-12", "u1", "SP", 120.75),
    ("o2", "c2", NEW_YEAR, "2018-01", "u1", "SP", 0.0),
    ("o7", "c3", None, None, "u3", "RJ", 7.5),
    ("o8", "c4", SKIPPED_HOUR, "2016-10", "u4", None, None),
]


@pytest.fixture
def tables(spark):
    payments = [
        (order_id, 1, "boleto", 4, value)
        for order_id in AMOUNTS
        for value in AMOUNTS[order_id]
    ]
    rows = {"orders": ORDERS, "customers": CUSTOMERS, "payments": payments}
    return {name: make_shop_df(spark, SCHEMAS[name], rows[name]) for name in rows}


def updates(spark, *changes):
    """Build an order updates DataFrame from (update_id, day of month, *leading order columns) tuples."""
    rows = [
        (update_id, datetime(2019, 1, day), SPRING, *order)
        for update_id, day, *order in changes
    ]
    return make_shop_df(spark, UPDATE_SCHEMA, rows)


def test_mart_keeps_paid_delivered_orders_with_matching_customers(tables):
    assert collect_sorted_rows(mart_rows(**tables)) == EXPECTED_MART_ROWS


def test_duplicate_customer_causes_join_fan_out(spark, tables):
    tables["customers"] = make_shop_df(
        spark, SCHEMAS["customers"], CUSTOMERS + CUSTOMERS[:1]
    )
    assert (
        collect_sorted_rows(mart_rows(**tables))
        == EXPECTED_MART_ROWS[:1] + EXPECTED_MART_ROWS
    )


def test_mart_plan_uses_predicate_pushdown_and_single_shuffle(spark, sample_shop):
    plan = plan_of(shop_mart(ShopDataset(spark, sample_shop)))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_refresh_rewrites_only_affected_year_partitions(spark, table, tables):
    BY_PURCHASE_YEAR.replace(table, mart_rows(**tables))
    folders_before = set(table.version().folders)
    moved = (1, 1, "o1", "c1", "delivered", NEW_YEAR)
    canceled = (2, 1, "o7", "c3", "canceled")
    updates_df = updates(spark, moved, canceled)

    affected_years = refresh_mart(
        table, updates_df, tables["customers"], tables["payments"]
    )
    assert set(affected_years) == {2017, 2018, None}
    [unchanged_folder] = folders_before & set(table.version().folders)
    assert unchanged_folder.endswith("=2016") and len(table.version().folders) == 2

    expected = [
        ("o1", "c1", NEW_YEAR, "2018-01", "u1", "SP", 120.75),
        EXPECTED_MART_ROWS[1],
        EXPECTED_MART_ROWS[3],
    ]
    assert collect_sorted_rows(table.read().select(*MART_COLUMNS)) == expected
    refresh_mart(table, updates_df, tables["customers"], tables["payments"])
    assert collect_sorted_rows(table.read().select(*MART_COLUMNS)) == expected


def test_merge_handles_out_of_order_replayed_and_failed_batches(spark, table):
    base_df = make_shop_df(
        spark, SCHEMAS["orders"], [("o1", "c", "base"), ("o2", "c", "base")] * 2
    )
    newer_df = updates(spark, (5, 9, "o1", "c", "tied"), (6, 9, "o1", "c", "wins"))
    older_df = updates(spark, (7, 2, "o1", "c", "late"), (8, 2, "o3", "c", "new"))
    for batch_df in (newer_df, older_df, older_df):
        merge_updates(open_tracked_orders(table, base_df), batch_df)
    with pytest.raises(JOB_ERRORS):
        merge_updates(
            open_tracked_orders(table, base_df),
            with_failing_column(updates(spark, (9, 20, "o2"))),
        )
    assert collect_sorted_rows(
        table.read().select("order_id", "order_status", "update_id")
    ) == [
        ("o1", "wins", 6),
        ("o2", "base", None),
        ("o2", "base", None),
        ("o3", "new", 8),
    ]


def test_single_key_upsert_rewrites_one_bucket(spark, table):
    keyed_table = KeyedTable(table, "id")
    keyed_table.replace(spark.range(100).withColumn("state", F.lit("old")))
    folders_before = set(table.version().folders)
    changed_keys = spark.range(7, 8)
    keyed_table.replace_keys(
        changed_keys, changed_keys.withColumn("state", F.lit("new"))
    )
    assert len(folders_before - set(table.version().folders)) == 1 < len(folders_before)
    assert collect_sorted_rows(keyed_table.read().groupBy("state").count()) == [
        ("new", 1),
        ("old", 99),
    ]


def make_dated_df(spark, row_count, months):
    month_start = F.add_months(
        F.lit(NEW_YEAR.date()), (F.col("id") % months).cast("int")
    )
    return spark.range(row_count).withColumn("time", month_start.cast("timestamp_ntz"))


def test_small_table_uses_one_bucket_per_month(spark, table):
    df = make_dated_df(spark, 400_000, months=12)
    KeyedTable(table, "id", sized_for=df, by_month_of="time").replace(df)
    assert len(table.version().folders) == 12 and table.row_count() == 400_000


@pytest.mark.parametrize("months", [1, 2, 6])
def test_bucket_count_is_based_on_monthly_data_size(spark, table, monkeypatch, months):
    df = make_dated_df(spark, 6000, months)
    monkeypatch.setattr(upsert, "BUCKET_BYTES", estimated_bytes(df) // 6 + 1)
    KeyedTable(table, "id", sized_for=df, by_month_of="time").replace(df)
    assert len(table.version().folders) == 6


def test_recent_updates_do_not_rewrite_older_month_partitions(spark, at_scale, table):
    purchased_at = F.expr(
        "CAST(date_sub(DATE '2018-12-31', CAST(id / 100 AS int)) AS timestamp_ntz)"
    )
    column_exprs = {
        "order_id": F.col("id"),
        "update_id": F.col("id"),
        "order_purchase_timestamp": purchased_at,
    }
    df = spark.range(36_000).select(
        *(
            column_exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in UPDATE_SCHEMA
        )
    )
    target = open_tracked_orders(table, df.select(*SCHEMAS["orders"].names))
    folders_before = set(table.version().folders)
    df = df.withColumn("updated_at", F.col("order_purchase_timestamp"))
    merge_updates(target, df.filter("update_id < 1000"))
    rewritten_df = table.read(set(table.version().folders) - folders_before)
    assert tuple(rewritten_df.agg(F.count("*"), F.count("update_id")).first()) == (
        31 * 100,
        1000,
    )
    assert target.read().count() == 36_000


def test_staging_and_quarantine_together_preserve_all_orders(spark, zone, tables):
    stage_or_quarantine_orders(
        tables["orders"], tables["customers"], zone.table("sound"), zone.table("faulty")
    )
    valid_df = zone.read("sound")
    quarantined_df = zone.read("faulty")
    assert collect_sorted_rows(
        valid_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(tables["orders"])
    assert collect_first_column(quarantined_df) == ["o5", "o6", "o7"]


def test_rejected_partition_keeps_previously_staged_rows(spark, table):
    first_batch = [
        ("jan", "c", "shipped", NEW_YEAR),
        ("mar", "c", "shipped", SPRING),
        ("undated",),
    ]
    second_batch = [("jan 2", "c", "shipped", NEW_YEAR), ("mar 2", "c", "lost", SPRING)]
    for orders in (first_batch, second_batch, second_batch):
        df = make_shop_df(spark, SCHEMAS["orders"], orders)
        promote_valid_partitions(df, PARTITION_SUITE, BY_PURCHASE_MONTH, table)
    assert collect_first_column(table.read()) == ["jan 2", "mar", "undated"]
