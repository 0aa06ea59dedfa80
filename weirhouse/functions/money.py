"""Helpers for monetary amounts, which arrive as doubles with cent precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, treating null as 0."""
    return F.coalesce(F.rint(as_column(amount) * 100).cast("bigint"), F.lit(0))


def money_sum(amount: ColumnOrName, decimals: int | None = 2) -> Column:
    """Sum amounts, ignoring nulls; return null if all amounts are null.

    Floating-point sums depend on row order, so a retried task could change a total. Summing whole
    minor units is exact. Pass `decimals=None` for amounts without a fixed minor unit.
    """
    if decimals is None:
        return F.sum(amount)
    return F.sum(F.rint(as_column(amount) * 10**decimals)) / 10**decimals
