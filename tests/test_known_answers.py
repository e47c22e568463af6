"""Analyses over a few made-up sales, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfline.operators import analysis as A
from shelfline.operators import marts as M

SALES = "transaction_id string, store_id string, product_id string, product_key string, customer_key string, transaction_date date, quantity long, net_revenue decimal(19,2)"


def january(day):
    return dt.date(2024, 1, day)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("t1", "S1", "p1", "k1", "c1", january(6), 1, D("10.00")),
        ("t1", "S1", "p2", "k2", "c1", january(6), 2, D("5.50")),
        ("t2", "S1", "p1", "k1", "c1", january(7), 1, D("10.00")),
        # A repeated row: both count.
        ("t3", "S1", "p1", "k1", None, january(13), 3, D("30.00")),
        ("t3", "S1", "p1", "k1", None, january(13), 3, D("30.00")),
        ("t4", None, "p9", None, "c2", january(1), 1, None),
    ]
    return spark.createDataFrame(rows, SALES).selectExpr("*", "CAST(transaction_date AS timestamp) AS transaction_timestamp")


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_weeks_start_on_sunday(sales):
    got = A.weekly_store_sales(sales)
    assert got.count() == 3
    assert rows(got, "store_id", "total_transactions", "lines", "net_revenue") == {("S1", 1, 2, D("15.50")), ("S1", 2, 3, D("70.00")), (None, 1, 1, None)}


def test_unknown_products_share_the_null_category(spark, sales):
    products = spark.createDataFrame([("k1", "Fruit"), ("k2", None)], "product_key string, category string")
    got = A.monthly_category_sales(sales, products)
    assert rows(got, "month", "category", "units", "net_revenue", "total_transactions", "lines") == {
        (january(1), "Fruit", 8, D("80.00"), 3, 4),
        (january(1), None, 3, D("5.50"), 2, 2),
    }


def test_sales_without_a_store_have_no_store_type(spark, sales):
    stores = spark.createDataFrame([("S1", "Mall"), ("S2", "Mall")], "store_id string, store_type string")
    got = A.store_type_monthly_sales(sales, stores)
    assert rows(got, "store_type", "stores", "total_transactions", "net_revenue") == {("Mall", 1, 3, D("85.50")), (None, 0, 1, None)}


def test_holidays_average_over_days_with_sales(spark, sales):
    days = [(january(1), True, False), (january(2), False, False), *[(january(d), False, True) for d in (6, 7, 13, 14)]]
    calendar = spark.createDataFrame(days, "date_day date, is_thai_holiday boolean, is_weekend boolean")
    got = A.holiday_sales_comparison(sales, calendar)
    assert rows(got, "is_thai_holiday", "is_weekend", "sales_days", "net_revenue", "avg_daily_revenue", "total_transactions") == {
        (True, False, 1, None, None, 1),
        (False, True, 3, D("85.50"), D("28.50"), 3),
    }


def test_holiday_flags_per_sales_day(sales):
    got = A.flag_sales_holidays(sales)
    assert rows(got, "sale_date", "is_thai_holiday", "lines") == {(january(1), True, 1), (january(6), False, 2), (january(7), False, 1), (january(13), False, 2)}


def test_baskets_count_repeated_lines(sales):
    got = A.basket_summary(sales)
    assert rows(got, "transaction_id", "lines", "distinct_products", "items", "net_revenue") == {
        ("t1", 2, 2, 3, D("15.50")),
        ("t2", 1, 1, 1, D("10.00")),
        ("t3", 2, 1, 6, D("60.00")),
        ("t4", 1, 1, 1, None),
    }


def test_top_products_break_ties_by_product(spark, sales):
    tie = spark.createDataFrame([("t5", "S1", "p0", "k0", None, january(8), 1, D("5.50"))], SALES)
    got = A.top_products_by_store(sales.unionByName(tie, allowMissingColumns=True), k=2)
    assert rows(got, "store_id", "rank", "product_id", "net_revenue") == {("S1", 1, "p1", D("80.00")), ("S1", 2, "p0", D("5.50"))}


def test_campaigns_count_each_visitor_once_per_period(spark, sales):
    events = [("s1", january(6)), ("s1", january(7)), ("s2", january(7)), (None, january(7)), ("s1", january(13)), ("s3", None)]
    web = spark.createDataFrame(events, "session_id string, event_date date").selectExpr("*", "'page_view' AS event_type")
    periods = [("a", january(6), january(7)), ("b", january(7), january(13)), ("reversed", january(13), january(6)), ("open", january(6), None)]
    campaigns = spark.createDataFrame(periods, "campaign_id string, start_date date, end_date date").selectExpr(
        "*", "'n' AS campaign_name", "'c' AS channel", "'cc' AS channel_category", "CAST(100 AS decimal(18,2)) AS budget",
        "7L AS campaign_duration_days", "1.0D AS daily_budget", "'s' AS campaign_status", "'t' AS budget_tier",
    )
    got = M.campaign_performance_by_campaign(campaigns, web, sales)
    assert rows(got, "campaign_id", "total_web_events", "unique_visitors", "attributed_transactions", "attributed_revenue", "attributed_customers") == {
        ("a", 4, 2, 2, D("25.50"), 1),
        ("b", 4, 2, 2, D("70.00"), 1),
        ("reversed", 0, 0, 0, D("0.00"), 0),
        ("open", 0, 0, 0, D("0.00"), 0),
    }


def test_distinct_counts_leave_out_nulls_but_keep_their_group(sales):
    counts = {"transactions": "transaction_id", "customers": "customer_key", "products": "product_key"}
    got = M.with_distinct_counts(sales, ["store_id"], counts, F.sum("quantity").alias("units"))
    assert rows(got, "store_id", "transactions", "customers", "products", "units") == {("S1", 3, 1, 2, 10), (None, 1, 1, 0, 1)}
