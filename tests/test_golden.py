"""Golden cases under a fixed clock (as_of 2024-07-01): made-up rows with known answers
through staging, facts, marts and history."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shelfline.config import RunConfig
from shelfline.operators import history as H
from shelfline.operators import marts as M
from shelfline.plans.layers import Layers
from shelfline.sources.schemas import CUSTOMER_ATTRIBUTES, RAW_SCHEMAS

UTC = dt.timezone.utc
CFG = RunConfig(as_of=dt.date(2024, 7, 1), run_ts=dt.datetime(2024, 7, 1, tzinfo=UTC))
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ts(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def money(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="module")
def golden(spark):
    """Write the made-up raw tables and return their layers."""
    root = tempfile.mkdtemp(prefix="shelfline-golden-")
    tables = {
        "customers": [
            ("c1", "alice@example.com", "0812345678", "Premium", "Gold", dt.date(2024, 6, 1), T0, T0),
            ("c2", "a@x.test", "12", "Regular", None, dt.date(2024, 5, 31), T0, T0),
            ("c3", None, None, "Budget", "Silver", dt.date(2023, 7, 2), T0, T0),
            ("c4", "no-at-sign", "0899990000", None, "Bronze", dt.date(2023, 7, 1), T0, T0),
        ],
        "products": [
            ("p1", "s", "n", "Fresh Produce", "x", "b", money(100), money(200), T0, T0),
            ("p2", "s", "n", "Dairy", "x", "b", money(70), money(100), T0, T0),
            ("p3", "s", "n", None, "x", "b", money(80), money("99.99"), T0, T0),
        ],
        "sales_transactions": [
            (tid, c, s, p, q, money(pr), money(tot), money(dis), pay, when, when)
            for tid, c, s, p, q, pr, tot, dis, pay, when in [
                ("t1", "c1", "STR001", "p1", 2, 200, 400, 40, "Cash", ts(2024, 6, 29, 6)),
                ("t2", "c1", "STR001", "p2", 1, 100, 100, 0, "Credit Card", ts(2024, 6, 29, 22, 59, 59)),
                ("t3", "c9", "STR001", "p1", 1, 200, 200, 200, "Mobile Payment", ts(2024, 6, 29, 23)),
                ("t4", "c2", "STR002", "p2", 3, 100, 300, 0, "Cash", ts(2024, 5, 31, 12)),
                ("t5", "c1", "STR001", "p1", 1, 200, 200, 0, "Cash", ts(2024, 7, 1)),
                ("t6", "c1", "STR001", "p1", 0, 200, 200, 0, "Cash", ts(2024, 6, 10, 10)),
                ("t7", "c1", "STR001", "p1", 1, 200, 200, 0, "Cash", ts(2023, 12, 31, 23, 59, 59)),
            ]
        ],
        "inventory_levels": [
            ("STR001", "p1", -2, 10, 100, dt.date(2024, 6, 1), ts(2024, 6, 30)),
            ("STR001", "p2", 10, 10, 100, dt.date(2024, 6, 1), ts(2024, 6, 30)),
            ("STR002", "p2", 95, 10, 100, dt.date(2024, 6, 1), ts(2024, 6, 30)),
            ("STR002", "p3", 5, None, 0, dt.date(2024, 6, 1), ts(2024, 6, 30)),
        ],
        "supply_orders": [
            ("o1", "s", "p1", 1, money(1), dt.date(2024, 6, 1), dt.date(2024, 6, 10), "Delivered"),
            ("o2", "s", "p1", 1, money(1), dt.date(2024, 4, 2), dt.date(2024, 6, 30), "Pending"),
            ("o3", "s", "p1", 1, money(1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), "Pending"),
            ("o4", "s", "p1", 1, money(1), dt.date(2024, 6, 30), dt.date(2024, 7, 5), None),
        ],
        "web_events": [
            ("s1", "c1", None, "page_view", "/", ts(2024, 6, 28, 10)),
            ("s1", "c1", "p1", "add_to_cart", "/cart", ts(2024, 6, 28, 10, 5)),
            ("s2", None, "p2", "product_view", "/products/p2", ts(2024, 6, 29, 23, 55)),
            ("s2", None, None, "search", "/search?q=x", ts(2024, 6, 30, 0, 10)),
        ],
        "marketing_campaigns": [
            ("k1", "n", "Email", dt.date(2024, 5, 31), dt.date(2024, 7, 1), money(320), "a"),
            ("k2", "n", "In-store", dt.date(2024, 8, 1), dt.date(2024, 8, 1), money(50000), "a"),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return Layers(spark, root, CFG)


def test_customers(golden):
    got = {r.customer_id: r for r in golden.stg_customers.collect()}
    assert [(got[c].masked_email, got[c].masked_phone, got[c].days_since_registration, got[c].customer_tenure, got[c].segment_priority)
            for c in ("c1", "c2", "c3", "c4")] == [
        ("ali***@example.com", "081-***-5678", 30, "New", 1),
        ("a@x***@x.test", "12-***-12", 31, "Active", 2),
        (None, None, 365, "Active", 3),
        (None, "089-***-0000", 366, "Established", 4),
    ]


def test_products(golden):
    got = {r.product_id: r for r in golden.dim_products.collect()}
    assert [(got[p].gross_margin, got[p].margin_percentage, got[p].is_seasonal, got[p].price_tier, got[p].margin_category)
            for p in ("p1", "p2", "p3")] == [
        (Decimal("100.00"), 50.0, True, "Premium", "High Margin"),
        (Decimal("30.00"), 30.0, False, "Mid-range", "Medium Margin"),
        (Decimal("19.99"), 19.99, False, "Budget", "Low Margin"),
    ]


def test_sales_and_daily_mart(golden):
    fact = {r.transaction_id: r for r in golden.fct_sales.collect()}
    assert sorted(fact) == ["t1", "t2", "t3", "t4"]
    assert (fact["t1"].day_type, fact["t1"].time_of_day, fact["t1"].net_revenue, fact["t1"].discount_rate) == ("Weekend", "Morning", Decimal("360.00"), 0.1)
    assert (fact["t2"].time_of_day, fact["t3"].time_of_day, fact["t3"].customer_key) == ("Evening", "Night", None)
    assert (fact["t4"].day_type, fact["t4"].time_of_day) == ("Weekday", "Afternoon")
    rows = M.daily_sales_summary(golden.fct_sales).collect()
    assert len(rows) == 2
    r = [x for x in rows if x.store_id == "STR001"][0]
    assert (r.total_transactions, r.unique_customers, r.total_items_sold) == (3, 1, 4)
    assert (r.gross_revenue, r.total_discounts, r.net_revenue) == (Decimal("700.00"), Decimal("240.00"), Decimal("460.00"))
    assert (r.avg_transaction_value, r.revenue_per_customer, r.items_per_transaction) == (Decimal("153.33"), Decimal("460.00"), 1.33)
    assert (r.avg_discount_rate, r.discounted_transactions, r.discount_penetration) == (36.67, 2, 66.67)
    assert (r.morning_transactions, r.afternoon_transactions, r.evening_transactions) == (1, 0, 1)
    assert (r.cash_transactions, r.card_transactions, r.mobile_transactions) == (1, 1, 1)


def test_customer_mart(golden):
    profile = M.customer_purchase_profile(golden.dim_customers, golden.fct_sales, CFG)
    got = {r.customer_id: r for r in M.customer_analytics(profile, CFG).collect()}
    def view(c):
        r = got[c]
        return (r.total_transactions, r.lifetime_value, r.days_since_last_purchase, r.rfm_segment, r.value_tier,
                r.activity_level, r.weekend_purchase_rate, r.evening_purchase_rate)
    assert view("c1") == (2, Decimal("460.00"), 2, "New Customers", "Very Low Value", "Highly Active", 100.0, 50.0)
    assert view("c2") == (1, Decimal("300.00"), 31, "Others", "Very Low Value", "Moderately Active", 0.0, 0.0)
    assert view("c3") == view("c4") == (0, None, None, "Others", "Very Low Value", "Inactive", 0.0, 0.0)


def test_inventory_mart(golden):
    health = M.inventory_health(golden.fct_inventory, golden.dim_products, M.trailing_sales(golden.fct_sales, CFG))
    fact = {(r.store_id, r.product_id): r for r in golden.fct_inventory.collect()}
    got = {(r.store_id, r.product_id): r for r in health.collect()}
    expect = {
        ("STR001", "p1"): ("Out of Stock", -2.0, 12, 2, 0.0, 3, 0.0, 999.0, "Stockout Risk"),
        ("STR001", "p2"): ("Needs Reorder", 10.0, 0, 0, 0.0, 1, 3.0, 300.0, "Reorder Alert"),
        ("STR002", "p2"): ("Overstocked", 95.0, 0, 0, 5.0, 0, 0.0, 999.0, "Slow Moving"),
        ("STR002", "p3"): ("Overstocked", None, None, 0, 5.0, 0, 0.0, 999.0, "Slow Moving"),
    }
    for k, e in expect.items():
        f, h = fact[k], got[k]
        assert (f.stock_status, f.stock_fill_rate, f.suggested_reorder_quantity, f.stock_deficit, f.excess_stock,
                h.units_sold_30d, h.daily_turnover_rate, h.days_of_inventory, h.inventory_alert) == e, k


def test_supply_orders(golden):
    got = {r.order_id: (r.lead_time_days, r.days_overdue, r.delivery_status, r.order_recency) for r in golden.stg_supply_orders.collect()}
    assert got == {"o1": (9, 21, "On Time", "Recent"), "o2": (89, 1, "Overdue", "Current"),
                   "o3": (91, 0, "On Track", "Historical"), "o4": (5, -4, "Unknown", "Recent")}


def test_web_events(golden):
    got = sorted((r.session_id, r.event_sequence, r.page_category, r.user_type, r.event_category) for r in golden.fct_web_events.collect())
    assert got == [("s1", 1, "Homepage", "Registered", "Engagement"), ("s1", 2, "Cart", "Registered", "Conversion"),
                   ("s2", 1, "Product Page", "Anonymous", "Engagement"), ("s2", 2, "Other", "Anonymous", "Discovery")]


def test_campaigns(golden):
    attribution = M.campaign_attribution(golden.stg_campaigns, M.daily_web_traffic(golden.fct_web_events), M.daily_sales_totals(golden.fct_sales))
    perf = M.campaign_performance(attribution).collect()
    k1 = [r for r in perf if r.campaign_id == "k1"]
    assert len(k1) == 6 and k1[0].campaign_duration_days == 32 and k1[0].daily_budget == 10.0 and k1[0].campaign_status == "Active"
    row = [r for r in k1 if r.total_web_events == 2 and r.attributed_transactions == 3][0]
    assert (row.unique_visitors, row.attributed_revenue, row.conversion_rate, row.cost_per_transaction) == (1, Decimal("460.00"), 300.0, 106.67)
    assert (row.roi_percentage, row.performance_rating, row.daily_revenue) == (43.75, "Below Average", 14.38)
    k2 = [r for r in perf if r.campaign_id == "k2"]
    assert len(k2) == 1 and (k2[0].roi_percentage, k2[0].net_profit, k2[0].performance_rating) == (-100.0, -50000.0, "Poor")
    one = {r.campaign_id: r for r in M.campaign_performance_by_campaign(golden.stg_campaigns, golden.fct_web_events, golden.fct_sales).collect()}
    k1 = one["k1"]
    assert (k1.total_web_events, k1.unique_visitors, k1.attributed_transactions, k1.attributed_revenue) == (4, 2, 4, Decimal("760.00"))
    assert (k1.roi_percentage, k1.performance_rating) == (137.5, "Good")


def test_snapshot_versions(spark):
    def load(i, tier, updated):
        return (i, ts(2024, 1, i), "cX", None, None, "Regular", tier, None, T0, updated)

    loads = [load(1, "Silver", ts(2024, 1, 1)), load(2, "Gold", ts(2024, 3, 1)), load(3, "Gold", ts(2024, 3, 1)),
             load(4, "Bronze", ts(2024, 2, 1))]
    df = spark.createDataFrame(loads, RAW_SCHEMAS["customer_loads"])
    by_created = H.scd2_replay(df, "customer_id", "created_at", CUSTOMER_ATTRIBUTES).collect()
    assert [(r.loyalty_tier, r.valid_to) for r in by_created] == [("Silver", None)]
    by_updated = sorted(H.scd2_replay(df, "customer_id", "updated_at", CUSTOMER_ATTRIBUTES).collect(), key=lambda r: r.valid_from)
    assert [(r.loyalty_tier, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in by_updated] == [
        ("Silver", 1, 3), ("Gold", 3, None)]
