"""Business rules as native Spark Column expressions.

Each rule is one expression so that staging models, dimensions and the
stand-alone labelling jobs all evaluate it inside whole-stage code generation;
no Python runs per row.  Ladders are first-match-wins and a comparison with
NULL never matches (it falls through towards the last branch).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- masking -----------------------------------------------------------------

def mask_email(c: ColumnLike) -> Column:
    """First 3 characters, '***@', then the text between the first and second '@'.

    NULL when the address is NULL or has no '@' (the second piece is missing).
    """
    c = col(c)
    return F.concat(F.substring(c, 1, 3), F.lit("***@"), F.get(F.split(c, "@", -1), 1))


def mask_phone(c: ColumnLike) -> Column:
    """First 3 characters, '-***-', last 4 characters; short values repeat."""
    c = col(c)
    return F.concat(F.substring(c, 1, 3), F.lit("-***-"), F.right(c, F.lit(4)))


# --- labels ------------------------------------------------------------------

def days_since(day: ColumnLike, as_of: dt.date) -> Column:
    """Whole days from ``day`` to ``as_of`` (negative for future dates)."""
    return F.datediff(F.lit(as_of), col(day)).cast("bigint")


def tenure_label(days: ColumnLike) -> Column:
    """<= 30 days New, <= 365 Active, otherwise (NULL included) Established."""
    days = col(days)
    return F.when(days <= 30, "New").when(days <= 365, "Active").otherwise("Established")


def time_of_day(hour: ColumnLike) -> Column:
    """Hours 6-11 Morning, 12-17 Afternoon, 18-22 Evening, otherwise Night."""
    hour = col(hour)
    return (
        F.when(hour.between(6, 11), "Morning")
        .when(hour.between(12, 17), "Afternoon")
        .when(hour.between(18, 22), "Evening")
        .otherwise("Night")
    )


def is_holiday(day: ColumnLike, month_days: Iterable[str]) -> Column:
    """True when the date's month-day is one of ``month_days`` ('MM-dd')."""
    return F.coalesce(F.date_format(col(day), "MM-dd").isin(list(month_days)), F.lit(False))


def stock_status(stock: ColumnLike, reorder: ColumnLike, max_stock: ColumnLike) -> Column:
    """Out of Stock, Needs Reorder, Overstocked (>= 90% of max) or Normal.

    The 90% test is done in integers (10 * stock >= 9 * max) so it is exact.
    """
    stock, reorder, max_stock = col(stock), col(reorder), col(max_stock)
    return (
        F.when(stock <= 0, "Out of Stock")
        .when(stock <= reorder, "Needs Reorder")
        .when(stock * 10 >= max_stock * 9, "Overstocked")
        .otherwise("Normal")
    )


def day_type(day_of_week: ColumnLike) -> Column:
    """Weekend for Sunday (1) and Saturday (7), otherwise Weekday."""
    return F.when(col(day_of_week).isin(1, 7), "Weekend").otherwise("Weekday")


def sunday_week(day: ColumnLike) -> Column:
    """Week of the year starting on Sunday, 0-53: days before the first Sunday are week 0."""
    day = col(day)
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("bigint")


# --- keys ----------------------------------------------------------------------

def timestamp_text(c: ColumnLike) -> Column:
    """A timestamp printed in UTC with six fractional digits, for hashing."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def surrogate_key(*cols: ColumnLike) -> Column:
    """32 hex characters identifying a tuple of values.

    The values are printed as text (decimals keep their column's scale, so equal
    amounts print equally; pass timestamps through ``timestamp_text``) and encoded
    as a JSON array, which keeps NULL distinct from any text and cannot confuse a
    separator inside a value with a field boundary.  The array is then hashed.
    """
    return F.md5(F.to_json(F.array(*[col(c).cast("string") for c in cols])))


# --- exact arithmetic ----------------------------------------------------------

def exact(c: ColumnLike, precision: int = 20, scale: int = 0) -> Column:
    """Cast a number to a decimal so that later division and rounding are exact."""
    return col(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: ColumnLike, places: int) -> Column:
    """Round half away from zero.  On decimals Spark rounds the exact value."""
    return F.round(col(c), places)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(col(num), col(den))


def money(value: str | int) -> Column:
    return F.lit(Decimal(str(value)))
