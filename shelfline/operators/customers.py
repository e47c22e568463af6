"""How customers change over time: moves between segments, and who comes back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.operators.marts import rfm_segment

SUM_MONEY = "decimal(38,2)"


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months after that of ``first``, up to ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def customer_segment_migration(customers: DataFrame, stg_sales: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Customers and their value per month, segment and segment of the month before.

    Segments are those that customers have as of each month's start.  One pass over the
    sales makes a row per customer and month, from which the figures of all months are
    summed.  A transaction whose rows lie in several months counts from the first one.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    monthly = stg_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_id", month).agg(
        F.sum("net_revenue").alias("value"), F.max("transaction_date").alias("latest")
    )
    is_first = F.col("month") == F.min("month").over(Window.partitionBy("customer_id", "transaction_id"))
    monthly = monthly.withColumn("is_first", is_first).groupBy("customer_id", "month").agg(
        F.count(F.when(F.col("is_first"), 1)).alias("transactions"), F.sum("value").alias("value"), F.max("latest").alias("latest")
    )

    run_dates = month_starts(cfg.start_date, cfg.as_of)
    known = [F.col("month") < F.lit(day) for day in run_dates]
    sums = {"transactions": F.sum, "value": F.sum, "latest": F.max}
    figures = [made(F.when(before, F.col(c))).alias(f"{c}{i}") for i, before in enumerate(known) for c, made in sums.items()]
    per_customer = customers.select("customer_id").join(monthly.groupBy("customer_id").agg(*figures), "customer_id", "left")

    segments = [
        rfm_segment(F.datediff(F.lit(day), f"latest{i}"), F.coalesce(f"transactions{i}", F.lit(0)), F.col(f"value{i}"), cfg)
        for i, day in enumerate(run_dates)
    ]
    moves = [
        F.struct(F.lit(day).alias("run_date"), segments[i - 1].alias("previous_segment"), segments[i].alias("rfm_segment"), F.col(f"value{i}").alias("value"))
        for i, day in enumerate(run_dates)
        if i
    ]
    return (
        per_customer.select(F.inline(F.array(*moves)))
        .groupBy("run_date", "previous_segment", "rfm_segment")
        .agg(F.count("*").alias("customers"), F.sum("value").cast(SUM_MONEY).alias("lifetime_value"))
    )


def customer_cohort_retention(customers: DataFrame, stg_sales: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each month from then on.

    Sales become a row per customer and month before anything else, so no customer is too
    large.  Months in which nobody of a cohort bought have rows too.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    monthly = stg_sales.groupBy("customer_id", month).agg(F.sum("net_revenue").alias("net_revenue"))
    monthly = monthly.join(customers.select("customer_id"), "customer_id", "left_semi")
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    active = monthly.select("month", "net_revenue", cohort).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue")
    )
    last_month = (cfg.end_date - dt.timedelta(days=1)).replace(day=1)
    months = F.explode(F.sequence("cohort_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = active.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_size"), months)
    buyers = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "cohort_size",
        buyers.alias("active_customers"),
        (buyers / F.col("cohort_size")).alias("retention_rate"),
        "net_revenue",
    )
