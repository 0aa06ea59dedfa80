from datetime import datetime
from math import radians

from tests.worked import FEBRUARY, JANUARY, Example, at, customer, item, on, payment

SALES = {
    "shop_customers": [
        customer("c1", "u1", "SP"),
        customer("c2", "u1", "RJ"),
        customer("c3", "u2", "SP"),
        customer("c4", "u3", None),
    ],
    "shop_orders": [
        ("o1", "c1", "delivered", datetime(2017, 1, 31, 23)),
        ("o2", "c1", "delivered", datetime(2017, 2, 1)),
        ("o3", "c2", "delivered", FEBRUARY),
        *[("repeated", "c3", "delivered", datetime(2017, 1, 10))] * 2,
        ("free", "c3", "delivered", at(19)),
        ("no amount", "c4", "delivered", at(4)),
        ("undated", "c4", "delivered"),
        ("shipped", "c3", "shipped", JANUARY),
        ("stranger", "c9", "delivered", JANUARY),
        ("unpaid", "c1", "delivered", JANUARY),
    ],
    "shop_payments": [
        *map(
            payment,
            ["o1", "o1", "o2", "o3", "repeated"],
            [60.0, 40.0, 20.0, 40.0, 15.0],
        ),
        *map(payment, ["free", "no amount", "undated"], [0.0, None, 10.0]),
        *map(payment, ["shipped", "stranger", "no order"], [99.0, 1.0, 2.0]),
    ],
}
ELEVEN_TIED_BUYERS = {
    "shop_customers": [
        customer(buyer_id, buyer_id, None) for buyer_id in "abcdefghijK"
    ],
    "shop_orders": [
        (buyer_id, buyer_id, "delivered", JANUARY) for buyer_id in "abcdefghijK"
    ],
    "shop_payments": [payment(order_id, 0.07) for order_id in "abcdefghijK"],
}
CATALOG = {
    "shop_orders": [("o", "c", "delivered", JANUARY), ("o", "c", "delivered", at(400))],
    "shop_customers": [customer("c", "u", "SP")],
    "shop_order_items": [
        *[item("o", "p1", "s", 10.0)] * 2,
        item("o", "p2", "s", 20.0, 1.5),
        item("o"),
    ],
    "shop_sellers": [("s", None, None, "MG"), ("s", None, None, "AC")],
    "shop_products": [("p1", "mesa"), ("p1", "cama"), ("p2", "raro")],
    "shop_category_names": [("cama", "cot"), ("cama", "bed"), ("raro", None)],
}
BASKETS = {
    "shop_order_items": [*map(item, "11222333445", "ababbabcacx"), item("6")],
    "shop_products": [("a", "A"), ("b", "B"), ("c", "C"), ("x", None)],
}


def delivery(order_id, delivered_at, estimated_delivery):
    return (
        order_id,
        "c",
        "delivered",
        JANUARY,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def review(order_id, score, answered=None):
    return "r", order_id, score, None, None, None, answered


REPORT_EXAMPLES = {
    "monthly_state_revenue": Example(
        SALES,
        [
            ("month_state", "2017-01", "SP", 3, 2, 2, 130.0, 130 / 3),
            ("month_state", "2017-02", "SP", 1, 1, 1, 20.0, 20.0),
            ("month_state", "2018-01", "SP", 1, 1, 1, 0.0, 0.0),
            ("month_state", "2018-01", None, 1, 1, 1, None, None),
            ("month_state", "2018-02", "RJ", 1, 1, 1, 40.0, 40.0),
            ("month_state", None, None, 1, 1, 1, 10.0, 10.0),
            ("month", "2017-01", None, 3, 2, 2, 130.0, 130 / 3),
            ("month", "2017-02", None, 1, 1, 1, 20.0, 20.0),
            ("month", "2018-01", None, 2, 2, 2, 0.0, 0.0),
            ("month", "2018-02", None, 1, 1, 1, 40.0, 40.0),
            ("month", None, None, 1, 1, 1, 10.0, 10.0),
            ("state", None, "SP", 5, 4, 2, 150.0, 30.0),
            ("state", None, "RJ", 1, 1, 1, 40.0, 40.0),
            ("state", None, None, 2, 2, 1, 10.0, 10.0),
            ("total", None, None, 8, 7, 3, 200.0, 200 / 7),
        ],
    ),
    "revenue_growth": Example(
        SALES,
        [
            ("SP", "2017-01", 13000, 0, 0, None, None, 13000),
            ("SP", "2017-02", 2000, 13000, 0, 2 / 13, None, 15000),
            ("SP", "2018-01", 0, 0, 13000, None, 0.0, 0),
            ("RJ", "2018-02", 4000, 0, 0, None, None, 4000),
            (None, "2018-01", 0, 0, 0, None, None, 0),
        ],
    ),
    "order_value_percentiles": Example(
        SALES,
        [
            (2017, "SP", 4, 15.0, 17.5, 76.0, 97.6, 100.0),
            (2018, "RJ", 1, *[40.0] * 5),
            (2018, "SP", 1, *[0.0] * 5),
            (None, None, 1, *[10.0] * 5),
        ],
    ),
    "cohort_retention": Example(
        SALES,
        [
            ("2017-01", 0, 2, 2, 1.0, 130.0),
            ("2017-01", 1, 1, 2, 0.5, 20.0),
            ("2017-01", 12, 1, 2, 0.5, 0.0),
            ("2017-01", 13, 1, 2, 0.5, 40.0),
            ("2018-01", 0, 1, 1, 1.0, 0.0),
        ],
    ),
    "new_and_returning_revenue": Example(
        SALES,
        [
            ("2017-01", "new", 2, 3, 130.0),
            ("2017-02", "retained", 1, 1, 20.0),
            ("2018-01", "new", 1, 1, 0.0),
            ("2018-01", "reactivated", 1, 1, 0.0),
            ("2018-02", "reactivated", 1, 1, 40.0),
        ],
    ),
    "buyer_lifetime_value": Example(
        SALES,
        [
            (
                "u1",
                3,
                2,
                160.0,
                datetime(2017, 1, 31, 23),
                FEBRUARY,
                (1 + 365) / 2,
                "RJ",
            ),
            ("u2", 2, 1, 30.0, datetime(2017, 1, 10), at(19), 375.0, "SP"),
            ("u3", 2, 1, 10.0, at(4), at(4), None, None),
        ],
    ),
    "rfm_scores": Example(
        SALES,
        [
            ("u1", 0, 3, 16000, 4, 4, 4),
            ("u2", 12, 2, 3000, 2, 2, 2),
            ("u3", 27, 1, 0, 1, 1, 1),
        ],
    ),
    "revenue_concentration": Example(
        SALES,
        [
            ("u1", 16000, 1, 16000, 0.8, "A"),
            ("u2", 3000, 2, 19000, 0.95, "B"),
            ("u3", 1000, 3, 20000, 1.0, "C"),
        ],
    ),
    "top_buyers_by_state": Example(
        ELEVEN_TIED_BUYERS,
        [
            (2018, None, rank, buyer_id, 7, 1)
            for rank, buyer_id in enumerate("Kabcdefghi", start=1)
        ],
    ),
    "category_revenue": Example(
        CATALOG,
        [
            (2018, "bed", 2, 1, 2000, 0.5, 1),
            (2018, "raro", 1, 1, 2000, 0.5, 1),
            (2018, "unknown", 1, 1, 0, 0.0, 3),
        ],
    ),
    "frequent_category_sets": Example(
        BASKETS, [("A", 1, 4, 1.0), ("B", 1, 3, 0.75), ("A,B", 2, 3, 0.75)]
    ),
    "products_bought_together": Example(
        BASKETS, [("a", "b", 3, 4, 3, 15 / 12), ("a", "c", 2, 4, 2, 10 / 8)]
    ),
    "seller_scorecard": Example(
        {
            "shop_orders": [
                ("o1", "c", "shipped", None, None, at(2)),
                ("o2", "c", "canceled"),
            ],
            "shop_order_items": [
                item("o1", seller="s1", price=10.0, limit=at(1)),
                item("o1", seller="s1", limit=at(3)),
                item("o1", seller="s2", price=5.0, limit=at(2)),
                item("o2", seller="s1", price=1.0),
                item("o2"),
            ],
            "shop_reviews": list(
                map(review, ["o1", "o1", "o1", "o2", "o2"], [5, 5, 2, 1, 9])
            ),
        },
        [("s1", 3, 11.0, 2, 1, 1, 2.5), ("s2", 1, 5.0, 1, 0, 0, 4.0)],
    ),
    "delivery_performance": Example(
        {
            "shop_orders": [
                delivery("same day", at(2.5), at(2)),
                delivery("same day", at(9), at(2)),
                delivery("next day", at(3), at(3, seconds=-1)),
                delivery("before purchase", at(-1), at(2)),
            ]
        },
        [("2018-01", None, 2, 2.75, 2.75, 1, 0.5)],
    ),
    "fulfillment_funnel": Example(
        {
            "shop_orders": [
                ("o1", "c", None, JANUARY, at(hours=1), None, at(2)),
                ("o2", "c", None, JANUARY, at(hours=2)),
                ("o3", "c", None, JANUARY, at(hours=-1)),
                ("o4", "c", None, JANUARY),
                ("o5", "c", None, None, JANUARY),
            ]
        },
        [
            ("2018-01", "purchase", 4, 1.0, 0.0),
            ("2018-01", "approval", 3, 0.75, 1.5),
            ("2018-01", "handover", 1, 0.25, None),
            ("2018-01", "delivery", 1, 0.25, 48.0),
        ],
    ),
    "open_order_backlog": Example(
        {
            "shop_orders": [
                delivery("o1", at(2), None),
                delivery("never closed", None, None),
                ("delivered early", "c", None, at(1), None, None, JANUARY),
                ("canceled", "c", "created", JANUARY),
                ("canceled", "c", "canceled"),
            ]
        },
        [(on(0), 2, 0, 2), (on(1), 1, 1, 2), (on(2), 0, 1, 1)],
    ),
    "review_score_by_delay": Example(
        {
            "shop_orders": [
                *(
                    delivery(f"{delay}", at(delay + 0.9), at(0))
                    for delay in (0, 3, 4, 8)
                ),
                ("?",),
            ],
            "shop_reviews": [
                *(review("0", 5, JANUARY), review("0", 1)),
                *(review("3", 4, JANUARY), review("3", 2, JANUARY)),
                *(review("4", 3, JANUARY), review("4", 6, FEBRUARY)),
                *(review("8", 1), review("?", 4), review("no order", 1)),
            ],
        },
        [
            ("on_time", 1, 5.0, 0.0),
            ("late_1_3", 1, 2.0, 1.0),
            ("late_4_7", 1, 3.0, 0.0),
            ("late_8_plus", 1, 1.0, 1.0),
            ("unknown", 1, 4.0, 0.0),
        ],
    ),
    "freight_by_distance": Example(
        {
            "shop_geolocation": [
                *[(1, 0, 1)] * 3,
                (1, 0, 3),
                (1, 0, 0),
                (1, 95, 1),
                (2, 0, 5),
            ],
            "shop_sellers": [("s", 1)],
            "shop_customers": [("c", "u", 2)],
            "shop_orders": [("o", "c")],
            "shop_order_items": [
                *(
                    item("o", seller="s", freight=freight)
                    for freight in (10.0, 0.0, -1.0)
                ),
                item("o", freight=7.0),
            ],
        },
        [(250, 2, 5.0, radians(5 - 2) * 6371), (None, 1, 7.0, None)],
    ),
    "payment_method_mix": Example(
        {
            "shop_orders": [("o", "c", None, JANUARY), ("o", "c", None, FEBRUARY)],
            "shop_payments": [
                *[payment("o", 1.0, "voucher", 1)] * 2,
                payment("o", 6.0),
                payment("no order", 0.0, "boleto", 3),
            ],
        },
        [
            ("2018-01", "voucher", 2, 1, 200, 0.25, 1.0),
            ("2018-01", None, 1, 1, 600, 0.75, None),
            (None, "boleto", 1, 1, 0, None, 3.0),
        ],
    ),
    "installment_schedule": Example(
        {
            "shop_orders": [("o", "c", "delivered", at(-1))],
            "shop_payments": [
                payment("o", amount, None, count)
                for amount, count in [(1.0, 3), (2.0, 25), (0.0, 2)]
            ],
        },
        [
            ("2017-12", "2017-12", 2, 200 + 34),
            ("2017-12", "2018-01", 1, 33),
            ("2017-12", "2018-02", 1, 33),
        ],
    ),
}
