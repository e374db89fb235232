"""Date expressions that are independent of the session time zone and locale."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    get,
    lit,
    month,
    trunc,
    when,
    year,
)

from martwright.functions.literals import array_literal


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer ``yyyymmdd`` key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def to_date_key(day: date) -> int:
    """Convert a Python date to the integer format used by `date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def date_from_key(column: str) -> Column:
    """Convert a `date_key` column back to a date."""
    return expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )


def start_of_month(day: Column | str) -> Column:
    """Return the first day of the month, aliased as ``start_of_month``."""
    return trunc(day, "month").alias("start_of_month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain `lit` would make it time zone dependent."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def first_on_or_after(day: Column | str, dates: Sequence[date]) -> Column:
    """Return the earliest of the sorted ``dates`` on or after ``day``, or null if there is none.

    A lookup array is precomputed for every day in the date range, so each row costs one array
    access regardless of the number of dates, and no range join is needed.
    """
    if not dates:
        return lit(None).cast("date")
    start_date = dates[0]
    day_offsets = range((dates[-1] - start_date).days + 1)
    lookup = [
        dates[bisect_left(dates, start_date + timedelta(days))] for days in day_offsets
    ]
    offset = datediff(day, lit(start_date))
    return get(array_literal(lookup, "date"), when(offset < 0, 0).otherwise(offset))
