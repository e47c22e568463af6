"""Staging: clean and enrich each raw table, one input each.

Staging results stay lazy (views, not stored tables); Catalyst inlines them into
whatever reads them.  Only the sales model drops rows, and none deduplicates:
re-sent rows stay so that later layers can decide how to count them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.functions import rules as R


def in_period(cfg: RunConfig = DEFAULT) -> F.Column:
    """Whether a sale is inside [start_date, as_of).

    The raw timestamp is compared with literals, so the filter reaches the Parquet scan.
    """
    ts = F.col("transaction_timestamp")
    return ts.isNotNull() & (ts >= F.lit(cfg.start_ts)) & (ts < F.lit(cfg.end_ts))


def stage_sales(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Valid sales of the reporting period with calendar, time-of-day and revenue fields."""
    return enrich_sales(raw.where(in_period(cfg)))


def valid_sales(raw: DataFrame) -> DataFrame:
    """Sales with a time, and with a positive quantity and amount."""
    quantity, amount = F.col("quantity"), F.col("total_amount")
    return raw.where(F.col("transaction_timestamp").isNotNull() & quantity.isNotNull() & (quantity > 0) & amount.isNotNull() & (amount > 0))


def enrich_sales(raw: DataFrame) -> DataFrame:
    """Valid sales of any date with the fields of staged sales.

    Loads that add to what earlier runs stored keep these, and apply the period of a run
    when they read: a later run date then brings in sales that an earlier one left out.
    """
    ts = F.col("transaction_timestamp")
    dow = F.dayofweek(ts).cast("bigint")
    hour = F.hour(ts).cast("bigint")
    discount = F.col("discount_amount")
    return valid_sales(raw).select(
        *raw.columns,
        F.to_date(ts).alias("transaction_date"),
        hour.alias("transaction_hour"),
        dow.alias("day_of_week"),
        R.day_type(dow).alias("day_type"),
        R.time_of_day(hour).alias("time_of_day"),
        (F.col("total_amount") - discount).alias("net_revenue"),
        F.when(discount > 0, discount.cast("double") / F.col("total_amount").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("discount_rate"),
    )


def segment_priority(segment) -> F.Column:
    seg = R.col(segment)
    return (
        F.when(seg == "Premium", 1).when(seg == "Regular", 2).when(seg == "Budget", 3).otherwise(4)
    ).cast("bigint")


def stage_customers(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Masked contacts, days since registration, tenure and segment priority."""
    days = R.days_since("registration_date", cfg.as_of)
    return raw.select(
        "customer_id",
        R.mask_email("email").alias("masked_email"),
        R.mask_phone("phone").alias("masked_phone"),
        "customer_segment",
        "loyalty_tier",
        "registration_date",
        "created_at",
        days.alias("days_since_registration"),
        R.tenure_label(days).alias("customer_tenure"),
        segment_priority("customer_segment").alias("segment_priority"),
    )


def stage_products(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Gross margin, margin percentage (exact, 2 places), seasonality and price tier."""
    price = F.col("selling_price")
    margin = price - F.col("unit_cost")
    pct = R.ratio(margin.cast("decimal(21,2)") * F.lit(Decimal(100)), price)
    return raw.select(
        "product_id",
        "supplier_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_cost",
        "selling_price",
        "created_at",
        margin.alias("gross_margin"),
        R.round_half_up(pct, 2).cast("double").alias("margin_percentage"),
        F.coalesce(F.col("category").isin(list(cfg.seasonal_categories)), F.lit(False)).alias(
            "is_seasonal"
        ),
        F.when(price >= 200, "Premium").when(price >= 100, "Mid-range").otherwise("Budget").alias(
            "price_tier"
        ),
    )


def stage_inventory(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Stock status, fill rate, spare capacity and reorder advice per reading."""
    stock, reorder, max_stock = F.col("current_stock"), F.col("reorder_point"), F.col("max_stock")
    fill = R.ratio(R.exact(stock, 22) * 100, R.exact(max_stock))
    return raw.select(
        *raw.columns,
        R.days_since("last_restock_date", cfg.as_of).alias("days_since_restock"),
        R.stock_status(stock, reorder, max_stock).alias("stock_status"),
        R.round_half_up(fill, 1).cast("double").alias("stock_fill_rate"),
        (max_stock - stock).alias("available_capacity"),
        F.when(
            reorder.isNotNull() & stock.isNotNull(), F.greatest(reorder - stock, F.lit(0).cast("bigint"))
        ).alias("suggested_reorder_quantity"),
        F.coalesce(stock <= reorder, F.lit(False)).alias("needs_reorder"),
    )


def stage_supply_orders(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Order value, lead time, signed days overdue, delivery status and recency."""
    status, expected = F.col("status"), F.col("expected_delivery_date")
    as_of = F.lit(cfg.as_of)
    return raw.select(
        *raw.columns,
        (F.col("quantity_ordered") * F.col("unit_cost")).alias("total_order_value"),
        F.datediff(expected, F.col("order_date")).cast("bigint").alias("lead_time_days"),
        F.datediff(as_of, expected).cast("bigint").alias("days_overdue"),
        F.when(status == "Delivered", "On Time")
        .when(status.isNotNull() & (as_of > expected), "Overdue")
        .when(status.isNotNull() & (as_of <= expected), "On Track")
        .otherwise("Unknown")
        .alias("delivery_status"),
        F.when(F.col("order_date") >= F.date_sub(as_of, 30), "Recent")
        .when(F.col("order_date") >= F.date_sub(as_of, 90), "Current")
        .otherwise("Historical")
        .alias("order_recency"),
    )


def page_category(url) -> F.Column:
    url = R.col(url)
    return (
        F.when(url == "/", "Homepage")
        .when(url.startswith("/products"), "Product Page")
        .when(url.startswith("/categories"), "Category Page")
        .when(url == "/cart", "Cart")
        .when(url == "/checkout", "Checkout")
        .when(url == "/search", "Search")
        .otherwise("Other")
    )


def event_category(event_type) -> F.Column:
    et = R.col(event_type)
    return (
        F.when(et.isin("add_to_cart", "purchase"), "Conversion")
        .when(et.isin("product_view", "page_view"), "Engagement")
        .when(et == "search", "Discovery")
        .otherwise("Other")
    )


def event_fields(is_registered: F.Column) -> list[F.Column]:
    """Calendar fields of an event's ``timestamp`` (UTC), and its page, visitor and event classes."""
    ts = F.col("timestamp")
    dow = F.dayofweek(ts).cast("bigint")
    return [
        ts.alias("event_timestamp"),
        F.to_date(ts).alias("event_date"),
        F.hour(ts).cast("bigint").alias("event_hour"),
        dow.alias("day_of_week"),
        R.day_type(dow).alias("day_type"),
        page_category("page_url").alias("page_category"),
        F.when(is_registered, "Registered").otherwise("Anonymous").alias("user_type"),
        event_category("event_type").alias("event_category"),
    ]


def stage_web_events(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Page, visitor and event classes plus UTC calendar fields; no date filter."""
    return raw.select(
        "session_id",
        "customer_id",
        "product_id",
        "event_type",
        "page_url",
        *event_fields(F.col("customer_id").isNotNull()),
    )


def channel_category(channel) -> F.Column:
    ch = R.col(channel)
    return (
        F.when(ch.isin("Facebook", "Google Ads"), "Digital")
        .when(ch.isin("Email", "SMS", "Line Official"), "Direct Marketing")
        .when(ch == "In-store", "Traditional")
        .otherwise("Other")
    )


def stage_campaigns(raw: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Duration, daily budget, status on the run date, channel category and budget tier."""
    start, end, budget = F.col("start_date"), F.col("end_date"), F.col("budget")
    duration = (F.datediff(end, start) + 1).cast("bigint")
    as_of = F.lit(cfg.as_of)
    return raw.select(
        *raw.columns,
        duration.alias("campaign_duration_days"),
        F.when(duration != 0, budget.cast("double") / duration.cast("double")).alias("daily_budget"),
        F.when(as_of < start, "Scheduled")
        .when(as_of.between(start, end), "Active")
        .when(as_of > end, "Completed")
        .otherwise("Unknown")
        .alias("campaign_status"),
        channel_category("channel").alias("channel_category"),
        F.when(budget >= 50000, "Large").when(budget >= 20000, "Medium").otherwise("Small").alias(
            "budget_tier"
        ),
    )
