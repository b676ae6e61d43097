"""Calendar buckets, default look-backs and gap-free spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Look-back of a performance range when only the end is given, in days, by bucket size.
PERFORMANCE_LOOKBACK_DAYS = {"daily": 30, "weekly": 84, "monthly": 365, "quarterly": 730}
# Look-back of a resampled series ending at as_of, in days, by bucket size (52 weeks for weekly).
RESAMPLE_LOOKBACK_DAYS = {"daily": 90, "weekly": 364, "monthly": 365}

_TRUNC = {"weekly": "week", "monthly": "month", "quarterly": "quarter", "yearly": "year"}
_STEP = {"daily": "1 day", "weekly": "7 days", "monthly": "1 month", "quarterly": "3 months", "yearly": "1 year"}


def bucket_start(ts: Column, period: str) -> Column:
    """First day of the day, Monday-based week, month, quarter or year holding a timestamp."""
    day = F.to_date(ts)
    if period == "daily":
        return day
    if period not in _TRUNC:
        raise ValueError(f"unknown period {period!r}")
    return F.trunc(day, _TRUNC[period])


def bucket_step(period: str) -> Column:
    """The interval between consecutive bucket starts."""
    return F.expr(f"INTERVAL {_STEP[period]}")


def spine(first: Column, last: Column, period: str) -> Column:
    """All bucket starts from `first` to `last` inclusive (both already bucket starts)."""
    return F.sequence(first, last, bucket_step(period))


def performance_start(end: dt.date, period: str) -> dt.date:
    return end - dt.timedelta(days=PERFORMANCE_LOOKBACK_DAYS[period])


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """The first of the month `months` after (or before) the month of `day`."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)
