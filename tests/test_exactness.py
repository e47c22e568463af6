"""Measures whose last digit needs exact arithmetic, and plans that must split a hot customer."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.config import AS_OF_SETTING
from shelfline.operators import analysis, facts, marts
from shelfline.plans.layers import Layers


def test_average_discount_rate_is_rounded_once(spark):
    # 110 / 16 = 6.875 percent; averaged as doubles it would come out just below.
    discounts = [30, 30, 30, 5, 15] + [0] * 11
    rows = [(dt.date(2024, 1, 1), "S", str(i), "k", 1, Decimal(100), Decimal(d), Decimal(100 - d), d > 0, "Morning", "Cash") for i, d in enumerate(discounts)]
    names = "transaction_date date, store_id string, transaction_id string, customer_key string, quantity bigint, total_amount decimal(18,2), discount_amount decimal(18,2), net_revenue decimal(18,2), had_discount boolean, time_of_day string, payment_method string"
    assert marts.daily_sales_summary(spark.createDataFrame(rows, names)).first().avg_discount_rate == 6.88


def test_roi_is_rounded_once(spark):
    # (187388.91 - 46705.36) / 46705.36 = 301.21499... percent.
    row = [("online", Decimal("187388.91"), Decimal("46705.36"), 1, 1, 1, 1, 1, 1)]
    names = "channel_category string, attributed_revenue decimal(38,2), budget decimal(18,2), attributed_transactions bigint, unique_visitors bigint, cart_events bigint, attributed_customers bigint, campaign_duration_days bigint, x int"
    campaign = spark.createDataFrame(row, names)
    assert marts.campaign_measures(campaign).first().roi_percentage == 301.21
    assert analysis.campaign_channel_summary(campaign).first().roi_percentage == 301.21


def test_joins_on_a_hot_customer_are_split(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        i = F.col("id")
        sales = spark.range(0, 40000, 1, 8).select(
            F.when(i % 3 > 0, "hot").otherwise(i.cast("string")).alias("customer_id"),
            F.when(i % 3 > 0, "rice").otherwise((i % 50).cast("string")).alias("product_id"),
            i.cast("string").alias("transaction_id"), i.alias("quantity"), F.lit(1.5).alias("unit_price"), F.lit(0.0).alias("discount_rate"),
        )
        dim = lambda name: spark.range(2000).select(F.when(i == 0, "hot").when(i == 1, "rice").otherwise(i.cast("string")).alias(f"{name}_id"), i.alias(f"{name}_key"), F.lit(True).alias("is_current"))
        fact = facts.fact_sales(sales, dim("customer"), dim("product"))
        assert len(fact.collect()) == 40000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_session_run_date_moves_the_reporting_period(spark, tiny):
    spark.conf.set(AS_OF_SETTING, "2024-03-01")
    try:
        last = Layers(spark, tiny).stg_sales.agg(F.max("transaction_date")).first()[0]
    finally:
        spark.conf.unset(AS_OF_SETTING)
    assert dt.date(2024, 2, 1) < last < dt.date(2024, 3, 1)
