"""Run parameters shared by every operator.

Results that depend on "today" take ``as_of`` and ``run_ts`` from here instead of
reading the clock, so the same inputs always give the same outputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunConfig:
    """Frozen settings for one run of the warehouse.

    as_of            the run date; sales end before it and ages are measured to it
    start_date       first day (inclusive) of the sales reporting period
    run_ts           the instant stamped on every written table
    high_value_threshold  lifetime value (THB) of a high-value customer
    seasonal_categories   product categories flagged as seasonal
    calendar_start / calendar_end  bounds of the calendar dimension, end exclusive
    holiday_month_days    month-day pairs that are public holidays in every year
    trailing_days    window of the trailing sales figures
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    start_date: dt.date = dt.date(2024, 1, 1)
    run_ts: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)
    high_value_threshold: Decimal = Decimal("10000")
    seasonal_categories: tuple[str, ...] = ("Fresh Produce", "Beverages")
    calendar_start: dt.date = dt.date(2023, 1, 1)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    # Thai public holidays recognised by the calendar: New Year's Day, the three
    # Songkran days, Labour Day and New Year's Eve (month-day, any year).
    holiday_month_days: tuple[str, ...] = field(
        default=("01-01", "04-13", "04-14", "04-15", "05-01", "12-31")
    )
    trailing_days: int = 30

    @property
    def end_date(self) -> dt.date:
        """Exclusive end of the sales reporting period (the run date)."""
        return self.as_of

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.start_date, dt.time(), UTC)

    @property
    def end_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.end_date, dt.time(), UTC)


DEFAULT = RunConfig()
AS_OF_SETTING = "spark.shelfline.as_of"


def dated(as_of: dt.date) -> RunConfig:
    """The default settings as of another run date, with tables stamped at its midnight."""
    return replace(DEFAULT, as_of=as_of, run_ts=dt.datetime.combine(as_of, dt.time(), UTC))


def session_config(spark: SparkSession) -> RunConfig:
    """The settings for jobs of this session: the defaults, as of the date in ``spark.shelfline.as_of``.

    The reporting period keeps its start, and tables are stamped with the run date.
    """
    day = spark.conf.get(AS_OF_SETTING, None)
    if not day:
        return DEFAULT
    return dated(dt.date.fromisoformat(day))
