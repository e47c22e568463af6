"""Planning and customer analyses over a few made-up rows, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfline.config import dated
from shelfline.operators import baskets, customers, supply
from shelfline.operators.forecast import store_demand_forecast

SALES = "transaction_id string, customer_id string, store_id string, product_id string, transaction_date date, quantity long, net_revenue decimal(19,2), payment_method string"


def day(month, number):
    return dt.date(2024, month, number)


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def sold(spark, *lines):
    """Sales lines given as transaction, customer, store, product, day, quantity, revenue and payment."""
    return spark.createDataFrame(list(lines), SALES)


@pytest.fixture(scope="module")
def lines(spark):
    return sold(
        spark,
        ("t1", "c1", "s1", "a", day(1, 5), 1, D("10.00"), "Cash"),
        ("t1", "c1", "s1", "b", day(1, 5), 1, D("10.00"), "Credit Card"),
        ("t1", "c1", "s1", "b", day(1, 5), 1, D("10.00"), "Credit Card"),  # a repeated row
        ("t2", "c1", "s2", "b", day(3, 1), 4, None, "cash"),
        ("t2", "c1", "s1", "a", day(2, 29), 7, D("5.00"), None),
        ("t2", "c1", None, None, day(3, 1), 1, D("1.00"), None),
        ("t3", "c2", None, "b", day(3, 9), 3, D("2.00"), "Mobile Payment"),
        ("t3", "c2", None, "c", day(3, 9), 1, None, "Mobile Payment"),
        ("t4", "nobody", "s1", "c", day(1, 1), 1, D("99.00"), "Voucher"),
        ("t5", None, "s1", "b", day(1, 1), 1, D("99.00"), "Cash"),
    )


@pytest.mark.parametrize("slice_products", [1, 2, 1000])
def test_pairs_found_together_twice(lines, monkeypatch, slice_products):
    monkeypatch.setattr(baskets, "SLICE_PRODUCTS", slice_products)
    got = baskets.products_bought_together(lines)
    assert rows(got, *got.columns) == {("a", "b", 2, 2, 4, 1.0, 0.5, 2 * 5 / (2 * 4))}


def test_a_basket_counts_once(lines):
    got = baskets.store_daily_basket_mix(lines)
    assert rows(got, *got.columns) == {
        ("s1", day(1, 5), "Small", "Cash", 1, 3),
        ("s1", day(2, 29), "Large", "Other", 1, 12),
        (None, day(3, 9), "Medium", "Mobile Payment", 1, 4),
        ("s1", day(1, 1), "Small", "Other", 1, 1),
        ("s1", day(1, 1), "Small", "Cash", 1, 1),
    }


def test_cohorts_have_months_without_buyers(spark, lines):
    known = spark.createDataFrame([("c1",), ("c2",), ("c3",)], "customer_id string")
    got = customers.customer_cohort_retention(known, lines, dated(day(5, 1)))
    assert rows(got, *got.columns) == {
        (day(1, 1), 0, 1, 1, 1.0, D("30.00")),
        (day(1, 1), 1, 1, 1, 1.0, D("5.00")),
        (day(1, 1), 2, 1, 1, 1.0, D("1.00")),
        (day(1, 1), 3, 1, 0, 0.0, None),
        (day(3, 1), 0, 1, 1, 1.0, D("2.00")),
        (day(3, 1), 1, 1, 0, 0.0, None),
    }


def test_segments_of_one_month_are_the_previous_ones_of_the_next(spark, lines):
    known = spark.createDataFrame([("c1",), ("c2",), ("c3",)], "customer_id string")
    got = customers.customer_segment_migration(known, lines, dated(day(4, 1)))
    # c1 has one transaction by February, and two from March on: t2 counts from its first day.
    assert rows(got, *got.columns) == {
        (day(3, 1), "New Customers", "New Customers", 1, D("35.00")),
        (day(3, 1), "Others", "Others", 2, None),
        (day(4, 1), "New Customers", "Others", 1, D("36.00")),
        (day(4, 1), "Others", "New Customers", 1, D("2.00")),
        (day(4, 1), "Others", "Others", 1, None),
    }


def test_a_removal_at_the_same_instant_wins(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    events = [
        ("s1", None, "a", "add_to_cart", at(1)),
        ("s1", None, "a", "add_to_cart", at(3)),
        ("s1", None, "a", "add_to_cart", at(3)),
        ("s1", "c1", "a", "purchase", at(2)),
        ("s1", None, "b", "add_to_cart", at(4)),
        ("s1", None, "b", "remove_from_cart", at(4)),
        ("s2", None, "z", "add_to_cart", at(4)),
        ("s2", None, "z", "page_view", at(5)),
        (None, None, "a", "add_to_cart", at(4)),
        ("s3", None, "a", "add_to_cart", None),
    ]
    web = spark.createDataFrame(events, "session_id string, customer_id string, product_id string, event_type string, timestamp timestamp")
    prices = spark.createDataFrame([("a", D("2.50"))], "product_id string, selling_price decimal(18,2)")
    got = baskets.abandoned_carts(web, prices)
    assert rows(got, "session_id", "product_id", "customer_id", "selling_price") == {("s1", "a", "c1", D("2.50")), ("s2", "z", None, None)}
    assert got.where("session_id = 's1' AND added_at = timestamp '2024-01-01 03:00:00'").count() == 1


def test_orders_count_once_and_only_if_all_their_rows_are_open(spark):
    stock = [("s1", "a", 10, 20), ("s2", "a", 25, 20), ("s3", "a", None, 20), ("s1", "b", 0, 1), ("s1", "c", 9, 1)]
    positions = spark.createDataFrame(stock, "store_id string, product_id string, current_stock long, reorder_point long")
    trailing = spark.createDataFrame([("a", "s1", 1), ("a", "s2", 30)], "product_id string, store_id string, units_sold_30d long")
    sent = [
        ("o1", "a", 4, "On Track", "Pending"),
        ("o1", "a", 5, "On Track", "Pending"),
        ("o2", "a", 100, "On Track", "Pending"),
        ("o2", "a", 100, "On Track", "Cancelled"),
        ("o3", "a", 100, "Overdue", "Pending"),
        ("o4", "b", 3, "On Track", "Shipped"),
    ]
    orders = spark.createDataFrame(sent, "order_id string, product_id string, quantity_ordered long, delivery_status string, status string")
    products = spark.createDataFrame([("a", "x", D("2.00"))], "product_id string, supplier_id string, unit_cost decimal(18,2)")
    got = supply.replenishment_plan(positions, trailing, orders, products)
    # a needs ceil(10 + 7/30) = 11 units in s1, and 7 - 5 = 2 in s2.
    assert rows(got, *got.columns) == {("a", "x", 13, 5, 8, D("2.00"), D("16.00")), ("b", None, 1, 3, 0, None, None)}


def test_missing_deliveries_are_late_once_expected(spark):
    sent = [
        ("x", "o1", day(12, 10), "Delivered"),
        ("x", "o1", day(12, 12), "Delivered"),
        ("x", "o2", day(12, 10), "Pending"),
        ("x", "o3", day(12, 10), "Cancelled"),
        ("x", "o4", None, "Delivered"),
        ("x", "o5", dt.date(2025, 1, 1), "Pending"),
        (None, "o6", day(12, 10), "Delivered"),
        ("y", "o7", None, None),
    ]
    orders = spark.createDataFrame(sent, "supplier_id string, order_id string, expected_delivery_date date, status string")
    came = spark.createDataFrame([("o1", day(12, 11)), ("o4", day(12, 1)), ("o6", day(12, 7)), ("o9", day(1, 1))], "order_id string, delivered_date date")
    got = supply.supplier_lead_time_reliability(orders, came)
    assert rows(got, *got.columns) == {("x", 5, 0, 2, 0.0, 1.0), (None, 1, 1, 0, 1.0, -3.0), ("y", 1, 0, 0, None, None)}


def test_profit_leaves_out_sales_without_a_cost(spark):
    sales = [(day(1, 1), "a", 2, D("9.00"), D("3.00")), (day(1, 1), "a", 2, D("9.00"), D("3.00")), (day(1, 2), "a", 1, None, D("3.00")), (day(1, 3), "b", 1, D("5.00"), None)]
    costed = spark.createDataFrame(sales, "transaction_date date, product_id string, quantity long, net_revenue decimal(19,2), unit_cost decimal(18,2)")
    got = supply.monthly_gross_profit(costed, spark.createDataFrame([("a", "Fruit")], "product_id string, category string"))
    assert rows(got, *got.columns) == {(day(1, 1), "Fruit", D("18.00"), D("12.00"), D("6.00"), 1), (day(1, 1), None, D("5.00"), None, None, 1)}


def test_campaign_days_reach_a_week_beyond_the_campaign(spark):
    at = lambda month, number: dt.datetime(2024, month, number, 23, 59, tzinfo=dt.timezone.utc)
    events = [("s1", "page_view", at(3, 1)), ("s1", "purchase", at(3, 2)), ("s2", "page_view", at(3, 1)), ("s3", "search", at(3, 1)), ("s4", "purchase", None), (None, "purchase", at(3, 1))]
    web = spark.createDataFrame(events, "session_id string, event_type string, timestamp timestamp").selectExpr("*", "CAST(NULL AS string) AS customer_id")
    periods = [("a", day(3, 1), day(3, 2)), ("reversed", day(3, 2), day(3, 1)), ("open", day(3, 1), None)]
    got = baskets.session_conversion_by_campaign_day(spark.createDataFrame(periods, "campaign_id string, start_date date, end_date date"), web)
    found = rows(got, *got.columns)
    assert len(found) == 16 and {r[0] for r in found} == {"a"} and {r[1] for r in found if r[2] == "During"} == {day(3, 1), day(3, 2)}
    assert ("a", day(3, 1), "During", 3, 1, 33.33) in found and ("a", day(3, 9), "After", 0, 0, 0.0) in found and ("a", day(2, 23), "Before", 0, 0, 0.0) in found


def test_forecasts_follow_level_and_weekday_and_ignore_later_sales(spark):
    cfg = dated(day(7, 1))
    first = day(6, 17)
    # Made-up sales: 20 units a day in s1 and 2 in s2, double on Sundays.
    units = {"s1": 20, "s2": 2}
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(182)]
    known = [("t", None, s, "a", d, n * (2 if d.weekday() == 6 else 1), None, None) for d in days if d < first for s, n in units.items()]
    strangers = [("t", None, "unknown", "a", days[0], 5, None, None), ("t", None, "s1", "unknown", days[0], 5, None, None), ("t", None, "s1", "none", days[0], 5, None, None)]
    products = spark.createDataFrame([("a", "Fruit"), ("none", None)], "product_id string, category string")
    stores = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "store_id string")

    def forecast(*later):
        return {(r.store_id, r.forecast_date): r for r in store_demand_forecast(sold(spark, *known, *strangers, *later), products, stores, cfg).collect()}

    got = forecast()
    assert len(got) == 28 and all(r.category == "Fruit" and r.actual_units == 0 for r in got.values())
    for (store, date), r in got.items():
        assert r.forecast_units == pytest.approx(units[store] * (2 if date.weekday() == 6 else 1), rel=0.2)
    again = forecast(("u", None, "s1", "a", first, 999, None, None), ("u", None, "s3", "a", first, 999, None, None))
    assert {k: r.forecast_units for k, r in again.items()} == pytest.approx({k: r.forecast_units for k, r in got.items()})
    assert again["s1", first].actual_units == 999


def test_forecasts_beat_last_weeks_sales(spark, sf001):
    from shelfline.plans import queries

    got = queries.store_demand_forecast(spark, sf001).collect()
    sales = queries.stage_sales_transactions(spark, sf001).join(queries.dim_products(spark, sf001).select("product_id", "category"), "product_id")
    week = sales.where("transaction_date BETWEEN '2024-12-11' AND '2024-12-17'").groupBy("store_id", "category", "transaction_date").sum("quantity")
    last = {(s, c, d.weekday()): n for s, c, d, n in week.collect()}
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in got)
    assert error < 0.7 * sum((last.get((r.store_id, r.category, r.forecast_date.weekday()), 0) - r.actual_units) ** 2 for r in got)
