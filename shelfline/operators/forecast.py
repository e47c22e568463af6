"""Forecasting what each store will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig

# Days after which a day's sales weigh half as much; the best one is chosen for each category.
HALF_LIVES = (14, 56, 364)
# A category's weekday pattern counts as much as a flat one backed by so many units a weekday.
FLAT_UNITS = 100


def _faded(value: str, until: dt.date, half_life: int) -> Column:
    """Sum of a daily value before ``until``, the less the longer ago."""
    day = F.col("day")
    return F.sum(F.when(day < F.lit(until), F.col(value) * F.pow(F.lit(2.0), F.datediff(day, F.lit(until)) / half_life)))


def store_demand_forecast(stg_sales: DataFrame, products: DataFrame, stores: DataFrame, cfg: RunConfig = DEFAULT, days: int = 14) -> DataFrame:
    """Forecast the units that each store sells of each category on each of the last ``days`` days of the period.

    A forecast is the store's recent daily level for the category times the category's
    weekday factor.  Both are learned from the days before.  How fast older days fade is
    chosen for each category by forecasting the ``days`` days before those that are asked
    for.  Days without sales count as zero.

    Returns ``forecast_units`` next to the ``actual_units`` of the day, for every store and
    category with an earlier sale.  Sales of unknown stores or products are left out.
    """
    first = cfg.end_date - dt.timedelta(days=days)
    held_out = first - dt.timedelta(days=days)
    day = F.col("day")
    categories = products.where(F.col("category").isNotNull()).select("product_id", "category")
    units = (
        stg_sales.join(categories, "product_id")
        .join(stores.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id", "category", F.col("transaction_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .checkpoint()
    )
    known = units.where(day < F.lit(first))

    # A factor for each category and day, learned from sales per weekday.
    by_weekday = known.groupBy("category", F.dayofweek("day").alias("weekday")).agg(F.sum("units").alias("units"))
    totals = by_weekday.groupBy("category").agg(F.sum("units").alias("total"))
    calendar = F.explode(F.sequence(F.lit(cfg.start_date), F.lit(cfg.end_date - dt.timedelta(days=1)))).alias("day")
    dates = totals.select("category", "total", calendar).withColumn("weekday", F.dayofweek("day"))
    factor = (F.coalesce("units", F.lit(0)) + FLAT_UNITS) / (F.col("total") / 7 + FLAT_UNITS)
    factors = dates.join(by_weekday, ["category", "weekday"], "left").select("category", "day", factor.alias("factor"))

    # Levels as of both dates and for each half-life; the sums over the calendar are the same for all stores.
    spans = [(name, until, i, half) for name, until in (("test", held_out), ("level", first)) for i, half in enumerate(HALF_LIVES)]
    weights = factors.groupBy("category").agg(
        *[_faded("factor", until, half).alias(f"{name}_weight{i}") for name, until, i, half in spans],
        F.sum(F.when(day.between(F.lit(held_out), F.lit(first - dt.timedelta(days=1))), F.col("factor") ** 2)).alias("squares"),
    )
    is_test = day >= F.lit(held_out)
    levels = (
        known.join(factors, ["category", "day"])
        .groupBy("store_id", "category")
        .agg(
            *[_faded("units", until, half).alias(f"{name}{i}") for name, until, i, half in spans],
            F.sum(F.when(is_test, F.col("units") * F.col("factor")).otherwise(0)).alias("product"),
        )
        .join(weights, "category")
        .select("store_id", "category", "squares", "product", *[F.coalesce(F.col(f"{name}{i}") / F.col(f"{name}_weight{i}"), F.lit(0.0)).alias(f"{name}{i}") for name, _, i, _ in spans])
    )
    # Squared error of the test forecasts, without the part that is the same for all half-lives.
    errors = [F.sum(F.col(f"test{i}") ** 2 * F.col("squares") - 2 * F.col(f"test{i}") * F.col("product")) for i in range(len(HALF_LIVES))]
    best = F.array_min(F.array(*[F.struct(error.alias("error"), F.lit(i).alias("i")) for i, error in enumerate(errors)]))
    chosen = levels.groupBy("category").agg(best["i"].alias("chosen"))
    level = F.element_at(F.array(*[F.col(f"level{i}") for i in range(len(HALF_LIVES))]), F.col("chosen") + 1)
    return (
        levels.join(chosen, "category")
        .select("store_id", "category", level.alias("level"))
        .join(factors.where(day >= F.lit(first)), "category")
        .join(units, ["store_id", "category", "day"], "left")
        .select(
            "store_id",
            "category",
            day.alias("forecast_date"),
            (F.col("level") * F.col("factor")).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
        )
    )
