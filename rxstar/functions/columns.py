"""Column expressions used throughout the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"

# Lower-case values of the enumerations stored as text.
PAYMENT_METHODS = ["cash", "credit_card", "debit_card", "check", "wire_transfer", "net_terms"]
SALE_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"]
PHARMACY_TYPES = ["independent", "chain", "hospital", "clinic", "online"]
CUSTOMER_TYPES = ["retail", "wholesale", "institutional"]
ROLES = ["admin", "analyst", "sales_rep"]
REPORT_TYPES = [
    "sales_summary",
    "monthly_report",
    "quarterly_report",
    "annual_report",
    "product_analysis",
    "market_share",
    "performance_dashboard",
    "comparative_analysis",
]
REPORT_FORMATS = ["pdf", "excel", "csv"]


def day_start(day: dt.date | str) -> Column:
    """Midnight of a calendar day as a timestamp without zone (a literal, so filters push down)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        day = day.date()
    return F.lit(day).cast("timestamp_ntz")


def as_date(day: dt.date | str | None) -> dt.date | None:
    if day is None or isinstance(day, dt.date) and not isinstance(day, dt.datetime):
        return day
    if isinstance(day, dt.datetime):
        return day.date()
    return dt.date.fromisoformat(day)


def date_range_condition(
    ts: Column, start: dt.date | None, end: dt.date | None, include_end_day: bool = False
) -> Column:
    """`ts >= start 00:00 AND ts <= end 00:00` (or `< end + 1 day`), each bound optional.

    A bound compares a timestamp with a day, so sales later on the end day are out unless
    `include_end_day`. A null timestamp is never inside a bounded range.
    """
    cond = F.lit(True)
    start, end = as_date(start), as_date(end)
    if start is not None:
        cond = cond & (ts >= day_start(start))
    if end is not None:
        if include_end_day:
            cond = cond & (ts < day_start(end + dt.timedelta(days=1)))
        else:
            cond = cond & (ts <= day_start(end))
    return cond


def active_sales(sales: DataFrame) -> DataFrame:
    """Sales that are not soft-deleted, whatever their status."""
    return sales.filter(F.col("is_active"))


def effective_date() -> Column:
    """The date a sale counts on: its sale date, else when it was recorded."""
    return F.coalesce(F.col("sale_date"), F.col("created_at"))


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text for case- and padding-insensitive comparison."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def ilike_pattern(term: str) -> str:
    """`%term%` for SQL ILIKE: % and _ in the term stay wildcards, a backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def ilike_any(columns: Iterable[str], term: str) -> Column:
    """True when any column matches ILIKE '%term%'; a null column never matches."""
    pattern = ilike_pattern(term)
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def contains_literal_any(columns: Iterable[Column | str], term: str) -> Column:
    """True when the lower-cased term is a literal substring of any lower-cased column."""
    needle = F.lower(F.lit(term))
    cond = F.lit(False)
    for c in columns:
        c = F.col(c) if isinstance(c, str) else c
        cond = cond | F.coalesce(F.lower(c).contains(needle), F.lit(False))
    return cond


def growth_pct(current: Column, previous: Column, undefined: Column | None = None) -> Column:
    """(current - previous) / previous * 100 as double; `undefined` when previous <= 0 or null."""
    cur = current.cast("double")
    prev = previous.cast("double")
    value = (cur - prev) / prev * F.lit(100.0)
    return F.when(previous > 0, value).otherwise(undefined if undefined is not None else F.lit(None))


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted array of the codes whose check is true; a null check counts as passing.

    Callers write each check so that a failing required value evaluates to true.
    """
    return F.array_sort(
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
            lambda x: x.isNotNull(),
        )
    )


def money_or_zero(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(MONEY))


def zero_sum(c: Column, dtype: str = MONEY_SUM) -> Column:
    """An aggregate that is 0 instead of null over no rows."""
    return F.coalesce(c, F.lit(0).cast(dtype))


def fits_money(value: Column) -> Column:
    """True when an exact decimal value fits decimal(10,2) without rounding."""
    return F.abs(value) < F.lit(100_000_000).cast("decimal(38,2)")
