"""Date helpers: cut-offs relative to a reference time, month grids, long dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.predicates import col


def as_timestamp(value) -> dt.datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' or pass a datetime through."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def days_back_midnight(as_of, days: int) -> dt.datetime:
    """Midnight of (as_of's date - days): the start of an open-ended look-back."""
    d = as_date(as_timestamp(as_of)) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def months_back_midnight(as_of, months: int) -> dt.datetime:
    """Midnight of as_of's date minus whole calendar months (day clamped to month end)."""
    d = as_date(as_timestamp(as_of))
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    import calendar
    day = min(d.day, calendar.monthrange(y, m)[1])
    return dt.datetime(y, m, day)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def long_date(d) -> Column:
    """'2 January 2024': day without padding, English month name, year."""
    return F.date_format(col(d), "d MMMM yyyy")


def nights(check_in, check_out) -> Column:
    """Whole days from check-in to check-out (negative for reversed stays)."""
    return F.datediff(col(check_out), col(check_in))
