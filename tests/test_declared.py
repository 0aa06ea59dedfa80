import pytest

from tests.support import collect_sorted_rows
from weirhouse.operators.frames import inline_table
from weirhouse.shop import SCHEMAS
from weirhouse.sources.declared import (
    SchemaViolationError,
    load_table,
    read_parquet_with_schema,
)

PAYMENTS_SCHEMA = SCHEMAS["payments"]
REQUIRED_COLUMNS_DDL = "order_id string, payment_sequential int, payment_installments"


def test_columns_match_by_name_and_are_widened(spark, tmp_path):
    source_ddl = (
        "payment_value float, payment_installments tinyint, payment_sequential string"
    )
    inline_table(
        spark, [(1.5, 3, "01", "")], f"{source_ddl}, order_id string"
    ).write.parquet(str(tmp_path / "payments"))
    df = read_parquet_with_schema(spark, [str(tmp_path / "payments")], PAYMENTS_SCHEMA)
    assert df.schema.simpleString() == PAYMENTS_SCHEMA.simpleString()
    assert collect_sorted_rows(df) == [("", 1, None, 3, 1.5)]


@pytest.mark.parametrize(
    ("schema", "row", "problem"),
    [
        (
            f"{REQUIRED_COLUMNS_DDL} int",
            (None, 1, 1),
            "1 nulls in required column order_id",
        ),
        (
            f"{REQUIRED_COLUMNS_DDL} string",
            ("o", 1, "NA"),
            "1 nulls in required column payment_installments",
        ),
        (
            f"{REQUIRED_COLUMNS_DDL} double",
            ("o", 1, 1.5),
            "1 values of payment_installments are not bigint",
        ),
        (
            f"{REQUIRED_COLUMNS_DDL} string",
            ("o", 1, "two"),
            "1 values of payment_installments are not bigint",
        ),
        (
            f"{REQUIRED_COLUMNS_DDL} int, tip int",
            ("o", 1, 1, 1),
            "undeclared column tip",
        ),
        (
            "order_id string, payment_installments int",
            ("o", 1),
            "required column payment_sequential is absent",
        ),
    ],
)
def test_schema_violation_leaves_table_unchanged(spark, table, schema, row, problem):
    load_table(
        inline_table(spark, [("kept", 1, 1)], f"{REQUIRED_COLUMNS_DDL} int"),
        table,
        PAYMENTS_SCHEMA,
    )
    with pytest.raises(SchemaViolationError) as exc_info:
        load_table(inline_table(spark, [row], schema), table, PAYMENTS_SCHEMA)
    assert str(exc_info.value) == problem
    assert collect_sorted_rows(table.read()) == [("kept", 1, None, 1, None)]


def test_load_overwrites_all_rows(spark, table):
    for order_id in ("first", "second", "second"):
        df = inline_table(spark, [(order_id, 1, 1)] * 2, f"{REQUIRED_COLUMNS_DDL} int")
        assert load_table(df, table, PAYMENTS_SCHEMA) == 2
    assert collect_sorted_rows(table.read().select("order_id")) == [("second",)] * 2
