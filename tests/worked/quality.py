from datetime import datetime
from math import log

from tests.worked import FEBRUARY, JANUARY, Example, at, customer, item, on, payment
from tests.worked.reports import SALES

DAILY_ORDERS = [8] * 28 + [17, 16, 2, 0, 1]
CENTS = [69, 70, 100, 100, 100, 100, 110, 110, 110, 110, 140, 141]
LAST_BACKFILLED = datetime(2019, 2, 28)
FIRST_APPENDED = datetime(2019, 3, 1)


def update(update_id, received_at, status=None, happened=JANUARY, order_id="o"):
    return update_id, happened, received_at, order_id, "c", status


QUALITY_EXAMPLES = {
    "mart_value_bridge": Example(
        SALES,
        [
            ("counted_once", 6, 17000, 6, 17000),
            ("counted_repeatedly", 1, 1500, 2, 3000),
            ("no_payment", 1, 0, 0, 0),
            ("no_customer", 1, 100, 0, 0),
            ("not_delivered", 1, 9900, 0, 0),
            ("no_order", 1, 200, 0, 0),
        ],
    ),
    "referential_integrity": Example(
        {
            "shop_orders": [("o1", ""), ("o2", ""), ("o3", None), ("o4", "c")],
            "shop_customers": [("c", "u", 1)] * 2,
            "shop_payments": [("O1",)],
        },
        [
            ("shop_orders", "customer_id", 4, 1, 2, 1),
            ("shop_payments", "order_id", 1, 0, 1, 1),
            ("shop_customers", "customer_zip_code_prefix", 2, 0, 2, 1),
        ],
        where="child_rows > 0",
    ),
    "payment_item_reconciliation": Example(
        {
            "shop_payments": list(
                map(payment, "abccd", [10.01, 10.02, 5.0, 5.0, None])
            ),
            "shop_order_items": [
                *(item(order_id, price=10.0) for order_id in "abce"),
                item("c", freight=1.0),
            ],
        },
        [
            ("b", 1002, 1000, 2, "overpaid"),
            ("c", 1000, 1100, -100, "underpaid"),
            ("d", 0, None, 0, "no_items"),
            ("e", None, 1000, -1000, "no_payments"),
        ],
    ),
    "payment_sequence_gaps": Example(
        {"shop_payments": list(zip("aabbbbbc", [2, 1, 1, 1, 4, 0, None, None]))},
        [("b", 5, 2, 4, 2, 1), ("c", 1, 1, 0, 0, 0)],
    ),
    "order_timeline_violations": Example(
        {
            "shop_orders": [
                ("o1", "c", "delivered", JANUARY, JANUARY, None, at(seconds=-60.5)),
                ("o2", "c", "shipped", JANUARY, at(seconds=-10)),
                ("o2", "c", "shipped", JANUARY, at(seconds=-30)),
            ]
        },
        [
            ("o1", "handover", "missing", None),
            ("o1", "delivery", "too_early", 60),
            ("o2", "approval", "too_early", 30),
        ],
    ),
    "quality_incidents": Example(
        {
            "order_updates": [
                update(1, at(0.99), "odd"),
                *[update(2, at(1), "odd")] * 2,
                *(update(3, at(3), ""), update(4, at(3))),
            ]
        },
        [
            ("invalid_status", on(0), on(1), 2, 3, False),
            ("invalid_status", on(3), on(3), 1, 1, True),
            ("repeated_update", on(1), on(1), 1, 2, False),
        ],
    ),
    "payment_mix_drift": Example(
        {
            "shop_orders": [
                (order_id, "c", None, ts)
                for order_id, ts in zip("abc", [at(-1), JANUARY, FEBRUARY])
            ],
            "shop_payments": [("a", 1, "voucher"), ("b", 1, "voucher"), ("c", 1, None)]
            * 4,
        },
        [
            ("2018-01", 4, 0.0, False),
            ("2018-02", 4, 0.5 * log(5) + 0.1 * log(1 / 5), True),
        ],
    ),
    "daily_volume_anomalies": Example(
        {
            "shop_orders": [
                (f"{day}/{order_index}", "c", None, at(day))
                for day, count in enumerate(DAILY_ORDERS)
                for order_index in [*range(count)] * 2
            ]
        },
        [
            *((on(day), 8, 0.0, "no_baseline") for day in range(14)),
            (on(14), 8, 4.0, "normal"),
            *((on(day), 8, 8.0, "normal") for day in range(15, 28)),
            (on(28), 17, 8.0, "spike"),
            (on(29), 16, 8.0, "normal"),
            (on(30), 2, 8.0, "normal"),
            (on(31), 0, 8.0, "drop"),
            (on(32), 1, 8.0, "drop"),
        ],
    ),
    "payment_value_outliers": Example(
        {
            "shop_payments": [
                payment("o", None),
                *(payment("o", cents / 100) for cents in CENTS),
            ]
        },
        [("o", None, None, 69, 70, 140), ("o", None, None, 141, 70, 140)],
    ),
    "feed_lateness": Example(
        {
            "order_updates": [
                update(1, at(seconds=3601)),
                *[update(2, at(seconds=20), happened=at(seconds=10))] * 2,
                update(3, at(seconds=3610), happened=at(seconds=10)),
                update(4, at(seconds=99.5), happened=at(seconds=100), order_id="other"),
            ]
        },
        [(on(0), 4, 1, (10 + 3600) / 2, 3601, 1)],
    ),
    "column_profile": Example(
        {"shop_reviews": [("r1", "", 1, "é😀", None, on(0)), ("r1", "A", 4, "É😀")]},
        [
            ("shop_reviews", "review_id", 2, 0, 1, *[None] * 5, 0, 2),
            ("shop_reviews", "order_id", 2, 0, 2, *[None] * 5, 1, 1),
            ("shop_reviews", "review_score", 2, 0, 2, 1.0, 4.0, 2.5, *[None] * 4),
            ("shop_reviews", "review_title", 2, 0, 2, *[None] * 5, 0, 2),
            ("shop_reviews", "review_message", 2, 2, 0, *[None] * 5, 0, None),
            (
                "shop_reviews",
                "review_creation_date",
                2,
                1,
                1,
                *[None] * 3,
                at(),
                at(),
                None,
                None,
            ),
            ("shop_reviews", "review_answer_timestamp", 2, 2, 0, *[None] * 7),
        ],
        where="row_count > 0",
    ),
    "duplicate_key_report": Example(
        {
            "shop_orders": [("o",), ("o",), ("O",)],
            "shop_customers": [("c", "u"), ("c", "U")],
            "shop_payments": [
                ("o", sequence_number) for sequence_number in (1, 1, 2, None, None)
            ],
        },
        [
            ("shop_orders", "o", 2, 1, False),
            ("shop_customers", "c", 2, 2, True),
            ("shop_payments", "o:1", 2, 1, False),
        ],
    ),
    "unexpected_value_counts": Example(
        {
            "shop_orders": [
                ("o", "c", status)
                for status in (" Shipped ", "\tshipped", "", "shipped", None)
            ]
        },
        [
            ("order_status", " Shipped ", 1, 25.0, "shipped"),
            ("order_status", "\tshipped", 1, 25.0, None),
            ("order_status", "", 1, 25.0, None),
        ],
    ),
    "column_rule_checks": Example(
        {
            "shop_orders": [*[("a" * 32, "c")] * 499, ("A" * 32, None)],
            "shop_customers": [
                customer("c", "u", state) for state in ("SP", "SP\n", None)
            ],
            "shop_payments": [
                payment("o", None, installments=count) for count in (0, 1, 24, 25)
            ],
            "shop_order_items": [item("o", freight=0.0)],
        },
        [
            *((1, 500, 1, 0.2, True), (2, 500, 1, 0.2, True)),
            *((3, 2, 1, 50.0, False), (4, 4, 2, 50.0, False)),
            *((5, 0, 0, None, True), (6, 1, 0, 0.0, True)),
        ],
    ),
    "configured_suite_results": Example(
        {
            "shop_payments": [payment("o", 0.0, "voucher"), payment("o", 5.0)],
            "check_definitions": [
                (1, "s", "shop_payments", "row_count_between", None, 2.0, 2.0),
                (2, "s", "shop_payments", "min_between", "payment_value", None, -1.0),
                (3, "s", "shop_payments", "values_unique", "order_id"),
                (4, "s", "shop_payments", "distinct_in_set", "payment_type"),
                (5, "s", "shop_customers", "min_between", "customer_zip_code_prefix"),
                (6, "s", "shop_payments", "min_between", "order_id"),
                (7, "s", "shop_sellers", "row_count_between"),
            ],
        },
        [
            *(
                (1, "s", "passed", 2.0),
                (2, "s", "failed", 0.0),
                (3, "s", "failed", 2.0),
            ),
            *((4, "s", "failed", 1.0), (5, "s", "failed", None)),
            *((6, "s", "error", None), (7, "s", "error", None)),
        ],
    ),
    "required_column_violations": Example(
        {"shop_customers": [("", " ", 0)], "shop_payments": [("o", None, None, 0)] * 2},
        [
            ("shop_orders", "order_id", 0, 0, True),
            ("shop_customers", "customer_id", 1, 0, True),
            ("shop_customers", "customer_unique_id", 1, 0, True),
            ("shop_customers", "customer_zip_code_prefix", 1, 0, True),
            ("shop_payments", "order_id", 2, 0, False),
            ("shop_payments", "payment_sequential", 2, 2, False),
            ("shop_payments", "payment_installments", 2, 0, False),
        ],
    ),
    "monthly_slice_gate": Example(
        {
            "shop_orders": [
                *(("o1", "c", "shipped", ts) for ts in (JANUARY, FEBRUARY, FEBRUARY)),
                ("o2", "c", "Shipped"),
            ]
        },
        [
            ("2018-01", 1, 0, 0, "promoted", 1),
            ("2018-02", 2, 2, 0, "rejected", 0),
            (None, 1, 0, 1, "rejected", 0),
        ],
    ),
    "quarantine_bad_orders": Example(
        {
            "shop_orders": [
                ("o1", "c", None, at(0)),
                ("o2", "c", None, at(0)),
                ("o2", None, ""),
            ],
            "shop_customers": [("c", "u")] * 2,
        },
        [
            ("o1", "c", None, "accepted", ""),
            ("o2", "c", None, "quarantined", "repeated_id"),
            (
                *("o2", None, "", "quarantined"),
                "repeated_id,invalid_status,unknown_customer,no_purchase_time",
            ),
        ],
    ),
    "validation_history": Example(
        {
            "order_updates": [
                *(update(update_id, LAST_BACKFILLED) for update_id in range(20)),
                *[update(20, FIRST_APPENDED, "odd")] * 19,
            ]
        },
        [
            ("20190228-000000", LAST_BACKFILLED, 1, 20, True),
            *(
                ("20190228-000000", LAST_BACKFILLED, check_id, 0, True)
                for check_id in (2, 3)
            ),
            *(
                ("20190301-000000", FIRST_APPENDED, check_id, 19, False)
                for check_id in (1, 2, 3)
            ),
        ],
    ),
}
