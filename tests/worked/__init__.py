"""Small shop datasets with hand-computed results, covering ties, null groups and boundary values."""

from datetime import datetime, timedelta
from typing import NamedTuple

JANUARY = datetime(2018, 1, 1)
FEBRUARY = datetime(2018, 2, 1)


class Example(NamedTuple):
    """A job's input tables and expected output.

    Input rows may omit trailing columns. `where` filters out result rows about empty tables.
    """

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    where: str = "true"


def at(days=0, **kwargs):
    return JANUARY + timedelta(days, **kwargs)


def on(day):
    return at(day).date()


def customer(customer_id, buyer_id, state):
    return customer_id, buyer_id, None, None, state


def payment(order_id, value, kind=None, installments=None, number=None):
    return order_id, number, kind, installments, value


def item(order_id, product=None, seller=None, price=None, freight=None, limit=None):
    return order_id, 1, product, seller, limit, price, freight
