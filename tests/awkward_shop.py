"""Generate a small synthetic shop dataset of edge cases for the tests.

Nullable columns are often null, rows and keys are duplicated, one hot key holds a third of each
table, values tie, and timestamps have fractional seconds or fall into daylight saving time gaps.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.shop import (
    CHECK_DEFINITION_SCHEMA,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    SCHEMAS,
    UPDATE_SCHEMA,
    get_full_table_name,
)
from weirhouse.sources.archives import ARCHIVE_SCHEMA

TABLE_SCHEMAS = {
    **{get_full_table_name(name): schema for name, schema in SCHEMAS.items()},
    "order_updates": UPDATE_SCHEMA,
    "check_definitions": CHECK_DEFINITION_SCHEMA,
    "export_archives": ARCHIVE_SCHEMA,
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "NA",
    "a" * 32,
    "a" * 32 + "\n",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 11, 15),
    datetime(2017, 12, 31, 23, 59, 59, 999_999),
    datetime(2018, 1, 1),
    datetime(2018, 2, 15),
    datetime(2018, 11, 4, 0, 15),
]
STATUSES = (
    ["delivered"] * 14
    + ["created"] * 3
    + [*ORDER_STATUSES, "Delivered", " canceled ", ""]
)
STATES = ["ZH"] * 4 + ["XB", "QD", "zh", "", "ZH\n"]
CITIES = [
    "São Tal",
    "Sa\u0303o Tal",
    "sao  tal ",
    "SAO\tTAL",
    "Vila",
    "vila\r\n",
    " ",
    "",
]
CATEGORIES = ["cama", "mesa", "banho", "unknown", "", "Cama"]


def write_tables(data_dir: Path, tables: dict[str, list]) -> Path:
    """Write all tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


class EdgeCaseShopGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def key(self, prefix, count):
        if self.random.random() < 1 / 3:
            return f"{prefix}0"
        return self.pick([*EDGE_CASE_IDS, *(f"{prefix}{i}" for i in range(count))])

    def time(self, start=datetime(2016, 9, 1), days=850):
        if self.random.random() < 0.1:
            return self.pick(EDGE_CASE_TIMESTAMPS)
        return self.after(start + timedelta(days=self.random.randrange(days)))

    def after(self, timestamp):
        offsets = [0, 0, -0.25, 1.5, 3600, 3600.5, 3601, 86400, 86400 * 9, -86400]
        return timestamp + timedelta(
            seconds=self.pick([*offsets, self.random.randrange(900_000)])
        )

    def amount(self):
        typical_amount = self.random.randrange(9999) / 100
        return self.pick([0.0, 0.07, 0.07, 19.99, -4.1, 12345.67, typical_amount])

    def rows(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 8)
        self.random.shuffle(rows)
        return rows

    def order(self):
        timestamps = [self.time()]
        while len(timestamps) < 5:
            timestamps.append(self.after(timestamps[-1]))
        fields = [self.key("c", 60), self.pick(STATUSES), *timestamps]
        return self.key("o", 200), *map(self.maybe, fields)

    def address(self):
        return map(
            self.maybe,
            [self.pick([1, 1, *range(8)]), self.pick(CITIES), self.pick(STATES)],
        )

    def customer(self):
        return self.key("c", 50), self.key("u", 70), *self.address()

    def payment(self):
        payment_type = self.pick([*PAYMENT_TYPES, "credit_card", "Voucher ", "", "="])
        fields = [
            self.pick([1, 1, 1, 2, 3, 0, -1]),
            payment_type,
            self.pick([0, 1, 3, 7, 24, 25]),
        ]
        return self.key("o", 220), *map(self.maybe, [*fields, self.amount()])

    def item(self):
        fields = [self.pick([1, 2]), self.key("p", 90), self.key("s", 9), self.time()]
        return self.key("o", 220), *map(
            self.maybe, [*fields, self.amount(), self.amount()]
        )

    def product(self):
        measurements = [self.pick([0, -1, 5, 20, 300]) for _ in range(5)]
        return self.key("p", 80), *map(
            self.maybe, [self.pick(CATEGORIES), *measurements]
        )

    def review(self):
        text = self.pick(
            ["", " ", "NA", 'bom "demais"\n', "RUIM ruim", "\U0001f600 ótimo"]
        )
        fields = [
            self.key("o", 220),
            self.pick(range(7)),
            text,
            text,
            self.time().date(),
        ]
        return self.key("r", 900), *map(
            self.maybe, [*fields, self.pick(EDGE_CASE_TIMESTAMPS)]
        )

    def point(self):
        prefix, city, state = self.address()
        degrees = [
            0.0,
            -0.0,
            90.0,
            -180.0,
            91.0,
            10.0001,
            10.0002,
            self.random.uniform(-30, 30),
        ]
        return (
            prefix,
            self.maybe(self.pick(degrees)),
            self.maybe(self.pick(degrees)),
            city,
            state,
        )

    def updates(self, count):
        ids = iter(self.random.sample(range(10 * count), count))

        def make_update():
            event_time = self.time(datetime(2018, 10, 26), days=14)
            return next(ids), event_time, self.after(event_time), *self.order()

        return self.rows(count, make_update)

    def definition(self, check_id):
        table = self.pick(["orders", "customers", "payments", "payments", "sellers"])
        check_types = [
            "row_count_between",
            "values_unique",
            "distinct_in_set",
            "min_between",
        ]
        check_type = self.pick(
            [
                *check_types,
                *check_types,
                "values_not_null",
                "values_between",
                "MIN_BETWEEN",
            ]
        )
        column = self.pick([*SCHEMAS[table].names, "ORDER_ID"])
        bounds = [self.pick([None, -4.1, 0.0, 1.0]), self.pick([None, -1.0, 1.0, 1e6])]
        value_set = self.pick([None, [], [None], [*STATUSES, None], ["ZH", "ZH"]])
        return (
            check_id,
            "drafts",
            get_full_table_name(table),
            check_type,
            self.maybe(column),
            *bounds,
            value_set,
        )

    def tables(self) -> dict[str, list]:
        def make_translation():
            return self.pick(CATEGORIES[:4]), self.maybe(self.pick(["bed", "table"]))

        return {
            "shop_orders": self.rows(240, self.order),
            "shop_customers": self.rows(90, self.customer),
            "shop_payments": self.rows(400, self.payment),
            "shop_order_items": self.rows(700, self.item),
            "shop_products": self.rows(140, self.product),
            "shop_reviews": self.rows(200, self.review),
            "shop_sellers": self.rows(20, lambda: (self.key("s", 8), *self.address())),
            "shop_geolocation": self.rows(120, self.point),
            "shop_category_names": self.rows(5, make_translation),
            "order_updates": self.updates(500),
            "check_definitions": [self.definition(2**40 + i) for i in range(40)],
        }
