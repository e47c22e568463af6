"""Staging rules on small made-up rows: period edges, NULLs, exact rounding."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from shelfline.operators import staging as S
from shelfline.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def sale(tid, when, qty=1, total="10.00", discount="0.00"):
    d = None if discount is None else Decimal(discount)
    t = None if total is None else Decimal(total)
    return (tid, "C1", "STR001", "P1", qty, Decimal("10.00"), t, d, "Cash", when, when)


def test_sales_period_and_validity(spark):
    rows = [
        sale("start", ts(2024, 1, 1)),
        sale("before", ts(2023, 12, 31, 23, 59, 59)),
        sale("last", ts(2024, 12, 31, 23, 59, 59)),
        sale("end", ts(2025, 1, 1)),
        sale("zero_qty", ts(2024, 5, 1), qty=0),
        sale("neg_qty", ts(2024, 5, 1), qty=-2),
        sale("null_qty", ts(2024, 5, 1), qty=None),
        sale("zero_total", ts(2024, 5, 1), total="0.00"),
        sale("null_ts", None),
    ]
    df = S.stage_sales(spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"]))
    assert sorted(r.transaction_id for r in df.collect()) == ["last", "start"]


def test_sales_revenue_fields(spark):
    rows = [
        sale("plain", ts(2024, 3, 2, 18, 30), discount="0.00"),
        sale("half", ts(2024, 3, 3, 6), discount="5.00"),
        sale("over", ts(2024, 3, 4), discount="12.00"),
        sale("none", ts(2024, 3, 5, 23), discount=None),
    ]
    out = {r.transaction_id: r for r in S.stage_sales(spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"])).collect()}
    assert out["plain"].net_revenue == Decimal("10.00") and out["plain"].discount_rate == 0.0
    assert out["plain"].time_of_day == "Evening" and out["plain"].day_type == "Weekend" and out["plain"].day_of_week == 7
    assert out["half"].discount_rate == 0.5 and out["half"].time_of_day == "Morning" and out["half"].day_of_week == 1
    assert out["over"].net_revenue == Decimal("-2.00")
    assert out["none"].net_revenue is None and out["none"].discount_rate == 0.0 and out["none"].time_of_day == "Night"


def test_margin_percentage_rounds_exactly(spark):
    prices = [("3.00", "1.99"), ("0.00", "1.00"), (None, "1.00"), ("7.00", None), ("200.00", "100.00"), ("99.99", "50.00")]
    rows = [(f"P{i}", "S", "n", "Fresh Produce", "x", "b", None if c is None else Decimal(c),
             None if p is None else Decimal(p), None, None) for i, (p, c) in enumerate(prices)]
    out = S.stage_products(spark.createDataFrame(rows, RAW_SCHEMAS["products"])).orderBy("product_id").collect()
    for (p, c), r in zip(prices, out):
        if p is None or c is None or Decimal(p) == 0:
            assert r.margin_percentage is None
        else:
            exact = ((Decimal(p) - Decimal(c)) * 100 / Decimal(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert r.margin_percentage == float(exact)
    assert [r.price_tier for r in out] == ["Budget", "Budget", "Budget", "Budget", "Premium", "Budget"]
    assert all(r.is_seasonal for r in out)


def test_campaign_status_and_zero_duration(spark):
    rows = [
        ("future", "n", "Email", dt.date(2025, 2, 1), dt.date(2025, 3, 1), Decimal("60000"), "a"),
        ("active", "n", "Facebook", dt.date(2024, 12, 1), dt.date(2025, 1, 1), Decimal("20000"), "a"),
        ("done", "n", "TikTok", dt.date(2024, 1, 1), dt.date(2024, 1, 31), None, "a"),
        ("reversed", "n", None, dt.date(2024, 5, 2), dt.date(2024, 5, 1), Decimal("100"), "a"),
        ("open", "n", "sms", None, None, Decimal("5"), "a"),
    ]
    out = {r.campaign_id: r for r in S.stage_campaigns(spark.createDataFrame(rows, RAW_SCHEMAS["marketing_campaigns"])).collect()}
    assert out["future"].campaign_status == "Scheduled" and out["future"].budget_tier == "Large"
    assert out["active"].campaign_status == "Active" and out["active"].channel_category == "Digital"
    assert out["done"].campaign_status == "Completed" and out["done"].daily_budget is None and out["done"].budget_tier == "Small"
    assert out["reversed"].campaign_duration_days == 0 and out["reversed"].daily_budget is None
    assert out["open"].campaign_status == "Unknown" and out["open"].channel_category == "Other"
