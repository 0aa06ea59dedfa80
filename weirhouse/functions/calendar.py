"""Calendar arithmetic on timezone-naive timestamps (timestamp_ntz) and dates.

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone, which shifts
timestamps in a DST gap. These helpers avoid that conversion, so results are time zone independent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a timestamp_ntz literal. Plain `lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM, preserving nulls."""
    return F.substring(day_of(timestamp).cast("string"), 1, 7)


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(day_of(timestamp)) * 12 + F.month(day_of(timestamp)) - 1


def month_label(month_index: ColumnOrName) -> Column:
    """Format a `month_number` value as yyyy-MM."""
    month_index = as_column(month_index)
    return year_month(
        F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def run_name(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMdd-HHmmss, which sorts chronologically."""
    return F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " -:", "-"
    )


def time_bucket(timestamp: ColumnOrName, unit: str) -> Column:
    """Bucket a timestamp by year (int), month (yyyy-MM) or day (date). Buckets sort chronologically."""
    match unit:
        case "year":
            return F.year(day_of(timestamp))
        case "month":
            return year_month(timestamp)
        case "day":
            return day_of(timestamp)
    raise ValueError(f"unit must be 'year', 'month' or 'day', not {unit!r}")
