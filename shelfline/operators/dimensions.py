"""Dimensions: customers, products, stores and the calendar.

Customer and product dimensions are rebuilt in full each run with every row
current; their keys hash mutable attributes, so facts must be rebuilt in the
same run to keep matching keys.  Type-2 history lives in ``history``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.functions import rules as R


def dim_customers(stg_customers: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Current customers with a key over (id, segment, tier) and validity columns."""
    return stg_customers.select(
        R.surrogate_key("customer_id", "customer_segment", "loyalty_tier").alias("customer_key"),
        "customer_id",
        "masked_email",
        "masked_phone",
        "registration_date",
        "customer_segment",
        "loyalty_tier",
        "customer_tenure",
        "segment_priority",
        "days_since_registration",
        F.lit(cfg.run_ts).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
        "created_at",
    )


def margin_category(pct) -> F.Column:
    pct = R.col(pct)
    return F.when(pct >= 50, "High Margin").when(pct >= 30, "Medium Margin").otherwise("Low Margin")


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staged products with a key over (id, price, cost) and a margin class."""
    return stg_products.select(
        R.surrogate_key("product_id", "selling_price", "unit_cost").alias("product_key"),
        *stg_products.columns,
        margin_category("margin_percentage").alias("margin_category"),
        F.lit(True).alias("is_current"),
    )


def dim_stores(stores: DataFrame) -> DataFrame:
    """The store lookup as given; ids that appear only in sales are not added."""
    return stores.select(
        "store_id",
        "store_name",
        "location",
        "district",
        "city",
        "country",
        "store_type",
        "opening_date",
        "is_active",
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day from start to end (exclusive); empty when end <= start."""
    days = max((end - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Calendar with names, Sunday-based weeks, weekend and holiday flags."""
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return date_spine(spark, cfg.calendar_start, cfg.calendar_end).select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        R.sunday_week(d).alias("week"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dow.cast("bigint").alias("day_of_week"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (~dow.isin(1, 7)).alias("is_weekday"),
        dow.isin(1, 7).alias("is_weekend"),
        R.is_holiday(d, cfg.holiday_month_days).alias("is_thai_holiday"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string")).alias(
            "quarter_name"
        ),
        F.concat(F.date_format(d, "MMMM"), F.lit(" "), F.year(d).cast("string")).alias("month_year"),
    )
