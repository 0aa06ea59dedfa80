from tests.worked import FEBRUARY, JANUARY, Example, at, customer, payment
from tests.worked.reports import CATALOG

PLAN_EXAMPLES = {
    "order_item_mart": Example(
        CATALOG,
        [
            *[("o", 1, "p1", "s", JANUARY, "SP", "AC", "bed", 10.0)] * 2,
            ("o", 1, "p2", "s", JANUARY, "SP", "AC", "raro", 21.5),
            ("o", 1, None, None, JANUARY, "SP", None, None, 0.0),
        ],
    ),
    "deduplicated_order_mart": Example(
        {
            "shop_orders": [
                ("o", "c1", "delivered"),
                ("o", "c2", "delivered", FEBRUARY),
                ("o", "unknown", "delivered", JANUARY),
            ],
            "shop_customers": [
                customer("c1", "u0", "AC"),
                customer("c2", "u1", None),
                customer("c2", "u1", "SP"),
                customer("c2", "u2", "AC"),
            ],
            "shop_payments": [payment("o", 5.0, number=number) for number in (1, 1, 2)],
        },
        [("o", "c2", FEBRUARY, "2018-02", "u1", "SP", 10.0)],
    ),
    "mart_restatements": Example(
        {
            "shop_orders": [("o", "c", "delivered", JANUARY)],
            "shop_customers": [("c", "u")],
            "shop_payments": [payment("o", 5.0)],
            "order_updates": [
                (1, at(400), at(401), "o", "c", "canceled", JANUARY),
                (2, at(400), at(400), "o", "c", "delivered", FEBRUARY),
            ],
        },
        [("2018-01", -1, -500), ("2018-02", 1, 500)],
    ),
    "order_status_history": Example(
        {
            "order_updates": [
                (update_id, at(day), JANUARY, "o", "c", status)
                for update_id, day, status in [
                    (2, 0, "b"),
                    (1, 0, "a"),
                    (3, 1, None),
                    (4, 2, "b"),
                ]
                + [(0, 3, "a")] * 2
            ]
        },
        [
            ("o", 1, "a", at(0), at(0), False),
            ("o", 2, "b", at(0), at(3), False),
            ("o", 3, "a", at(3), None, True),
        ],
    ),
    "zip_prefix_centers": Example(
        {
            "shop_geolocation": [
                *[(1, 10, 20, None, "SP")] * 3,
                (1, 90, -180, None, "AC"),
                (1, 0, 0, None, "SP"),
                (2, 91, 0),
            ]
        },
        [(1, 2, 50.0, -80.0, "AC")],
    ),
}
