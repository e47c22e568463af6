"""Analyses over the facts and raw tables: calendar roll-ups, baskets, sessions,
rankings, supplier delivery and stock positions, and the stand-alone labelling
jobs that apply one business rule to a whole raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.functions import rules as R

SUM_MONEY = "decimal(38,2)"


def _count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _net_sum() -> Column:
    return F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue")


# --- calendar roll-ups ---------------------------------------------------------------

def weekly_store_sales(fct_sales: DataFrame) -> DataFrame:
    """Distinct transactions, lines and net revenue per (year, Sunday-based week, store).

    Year and week are the calendar dimension's columns, computed from the date by
    the same expression rather than by joining the calendar.
    """
    d = F.col("transaction_date")
    return (
        fct_sales.withColumn("year", F.year(d).cast("bigint"))
        .withColumn("week", R.sunday_week(d))
        .groupBy("year", "week", "store_id")
        .agg(
            F.countDistinct("transaction_id").alias("total_transactions"),
            F.count(F.lit(1)).alias("lines"),
            _net_sum(),
        )
    )


def monthly_category_sales(fct_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units, net revenue, distinct transactions and lines per (month, product category)."""
    categories = dim_products.select("product_key", "category")
    return (
        fct_sales.join(categories, "product_key", "left")
        .withColumn("month", F.trunc("transaction_date", "month"))
        .groupBy("month", "category")
        .agg(
            F.sum("quantity").alias("units"),
            _net_sum(),
            F.countDistinct("transaction_id").alias("total_transactions"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def store_type_monthly_sales(fct_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Stores with sales, distinct transactions and net revenue per (month, store type).

    Sales whose store id matches no store (NULL, lower-case or padded ids) get a
    NULL store type.  The store lookup has one row per physical store, a bounded
    size, so it is broadcast.
    """
    types = dim_stores.select("store_id", "store_type")
    return (
        fct_sales.join(F.broadcast(types), "store_id", "left")
        .withColumn("month", F.trunc("transaction_date", "month"))
        .groupBy("month", "store_type")
        .agg(
            F.countDistinct("store_id").alias("stores"),
            F.countDistinct("transaction_id").alias("total_transactions"),
            _net_sum(),
        )
    )


def holiday_sales_comparison(fct_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily net revenue on holidays versus other days, by weekday/weekend.

    The calendar (one row per day, a fixed size) is broadcast into the join.
    """
    calendar = dim_date.select(
        F.col("date_day").alias("transaction_date"), "is_thai_holiday", "is_weekend"
    )
    grouped = (
        fct_sales.join(F.broadcast(calendar), "transaction_date", "inner")
        .groupBy("is_thai_holiday", "is_weekend")
        .agg(
            F.countDistinct("transaction_date").alias("sales_days"),
            F.sum("net_revenue").cast("decimal(30,2)").alias("_net"),
            F.countDistinct("transaction_id").alias("total_transactions"),
        )
    )
    return grouped.select(
        "is_thai_holiday",
        "is_weekend",
        "sales_days",
        F.col("_net").cast(SUM_MONEY).alias("net_revenue"),
        R.round_half_up(R.ratio(F.col("_net"), R.exact("sales_days")), 2).cast(SUM_MONEY).alias("avg_daily_revenue"),
        "total_transactions",
    )


def flag_sales_holidays(raw_sales: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each UTC date with raw sales, its holiday flag and its line count."""
    return (
        raw_sales.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(F.to_date("transaction_timestamp").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("sale_date", R.is_holiday("sale_date", cfg.holiday_month_days).alias("is_thai_holiday"), "lines")
    )


# --- baskets and rankings ---------------------------------------------------------------

def basket_summary(fct_sales: DataFrame) -> DataFrame:
    """Lines, distinct products, items, net revenue and first line time per transaction id."""
    return fct_sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.sum("quantity").alias("items"),
        _net_sum(),
        F.min("transaction_timestamp").alias("first_line_at"),
    )


def top_products_by_store(fct_sales: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k products with the highest net revenue in each store (ties by product id).

    Revenue is summed per (store, product) first.  Ranking then runs in two steps
    so that a store with very many products is not ranked by one task: products
    are split into buckets by a hash of their id, the top k of every bucket is
    kept, and only those (at most k * buckets per store) are ranked per store.
    """
    per_product = (
        fct_sales.where(
            F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("net_revenue").isNotNull()
        )
        .groupBy("store_id", "product_id")
        .agg(F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue"))
    )
    order = [F.col("net_revenue").desc(), F.col("product_id").asc()]
    bucketed = per_product.withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("store_id", "_bucket").orderBy(*order)))
    ranked = local.where(F.col("_r") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("store_id").orderBy(*order)).cast("bigint")
    )
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "product_id", "net_revenue")


# --- web ------------------------------------------------------------------------------------

def web_funnel_by_page_category(stg_web_events: DataFrame) -> DataFrame:
    """Events, sessions, registered events, cart adds and purchases per (date, page category)."""
    return stg_web_events.groupBy("event_date", "page_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        _count_when(F.col("user_type") == "Registered").alias("registered_events"),
        _count_when(F.col("event_type") == "add_to_cart").alias("cart_events"),
        _count_when(F.col("event_type") == "purchase").alias("purchase_events"),
    )


def session_summary(raw_web_events: DataFrame) -> DataFrame:
    """One row per session: first and last event, events, first known customer, funnel reach.

    The session's customer is the customer id of its earliest row that has one
    (NULL times last, ties to the smallest id), found with a min over a struct so
    that it aggregates partially on every task, however large the session.
    """
    ts, et, cust = F.col("timestamp"), F.col("event_type"), F.col("customer_id")
    first_customer = F.min(F.when(cust.isNotNull(), F.struct(ts.isNull().alias("n"), ts.alias("t"), cust.alias("c"))))
    return (
        raw_web_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(ts).alias("first_event_at"),
            F.max(ts).alias("last_event_at"),
            F.count(F.lit(1)).alias("events"),
            first_customer.alias("_first"),
            F.coalesce(F.bool_or(et == "add_to_cart"), F.lit(False)).alias("reached_cart"),
            F.coalesce(F.bool_or(et == "purchase"), F.lit(False)).alias("reached_purchase"),
        )
        .select(
            "session_id",
            "first_event_at",
            "last_event_at",
            "events",
            F.col("_first.c").alias("customer_id"),
            "reached_cart",
            "reached_purchase",
        )
    )


def customer_web_and_sales_activity(
    dim_customers: DataFrame, fct_web_events: DataFrame, fct_sales: DataFrame
) -> DataFrame:
    """Web sessions, events and purchases next to store transactions and revenue per customer.

    Both facts are aggregated per customer_key before joining the dimension.
    """
    web = (
        fct_web_events.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("session_id").alias("web_sessions"),
            F.count(F.lit(1)).alias("web_events"),
            F.sum("purchase_event").alias("web_purchases"),
        )
    )
    sales = (
        fct_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.countDistinct("transaction_id").alias("store_transactions"), _net_sum())
    )
    zero = F.lit(0).cast("bigint")
    return (
        dim_customers.where(F.col("is_current"))
        .select("customer_id", "customer_key")
        .join(web, "customer_key", "left")
        .join(sales, "customer_key", "left")
        .select(
            "customer_id",
            F.coalesce("web_sessions", zero).alias("web_sessions"),
            F.coalesce("web_events", zero).alias("web_events"),
            F.coalesce("web_purchases", zero).alias("web_purchases"),
            F.coalesce("store_transactions", zero).alias("store_transactions"),
            "net_revenue",
        )
    )


# --- supply and stock --------------------------------------------------------------------

def supplier_delivery_summary(stg_supply_orders: DataFrame) -> DataFrame:
    """Order rows, distinct orders, value, average lead time and delivery status counts per supplier."""
    status = F.col("delivery_status")
    return stg_supply_orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("total_order_value").cast(SUM_MONEY).alias("total_order_value"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        _count_when(status == "On Time").alias("on_time"),
        _count_when(status == "Overdue").alias("overdue"),
        _count_when(status == "On Track").alias("on_track"),
        _count_when(status == "Unknown").alias("unknown"),
    )


POSITION_COLUMNS = (
    "current_stock",
    "reorder_point",
    "max_stock",
    "stock_status",
    "needs_reorder",
    "suggested_reorder_quantity",
)


def current_inventory_position(stg_inventory: DataFrame) -> DataFrame:
    """The latest reading per (store, product) with its status and reorder advice.

    A max over a struct led by the snapshot time picks the latest reading in one
    partially-aggregated pass (exact copies of a reading are identical).
    """
    latest = F.max(F.struct("snapshot_timestamp", *POSITION_COLUMNS)).alias("_latest")
    return (
        stg_inventory.groupBy("store_id", "product_id")
        .agg(latest)
        .select("store_id", "product_id", "_latest.snapshot_timestamp", *[F.col(f"_latest.{c}") for c in POSITION_COLUMNS])
    )


# --- labelling jobs over raw tables -------------------------------------------------------

def mask_customer_emails(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select("customer_id", R.mask_email("email").alias("masked_email"))


def mask_customer_phones(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select("customer_id", R.mask_phone("phone").alias("masked_phone"))


def label_customer_tenure(raw_customers: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    days = R.days_since("registration_date", cfg.as_of)
    return raw_customers.select(
        "customer_id", days.alias("days_since_registration"), R.tenure_label(days).alias("customer_tenure")
    )


def label_sales_time_of_day(raw_sales: DataFrame) -> DataFrame:
    hour = F.hour("transaction_timestamp").cast("bigint")
    return raw_sales.select(
        "transaction_id", "transaction_timestamp", hour.alias("transaction_hour"), R.time_of_day(hour).alias("time_of_day")
    )


def label_inventory_stock_status(raw_inventory: DataFrame) -> DataFrame:
    return raw_inventory.select(
        "store_id",
        "product_id",
        "snapshot_timestamp",
        R.stock_status("current_stock", "reorder_point", "max_stock").alias("stock_status"),
    )


# --- summaries of the marts ---------------------------------------------------------------

def rfm_segment_summary(customer_mart: DataFrame) -> DataFrame:
    """Customers, buyers, lifetime value and average recency per RFM segment."""
    return customer_mart.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        _count_when(F.col("total_transactions") > 0).alias("buyers"),
        F.sum("lifetime_value").cast(SUM_MONEY).alias("lifetime_value"),
        F.avg("days_since_last_purchase").alias("avg_days_since_last_purchase"),
    )


def inventory_alert_summary(inventory_mart: DataFrame) -> DataFrame:
    """Stock readings, units short and retail value at stake per (store, inventory alert)."""
    return inventory_mart.groupBy("store_id", "inventory_alert").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("suggested_reorder_quantity").alias("suggested_reorder_units"),
        F.sum("inventory_retail_value").cast(SUM_MONEY).alias("retail_value"),
    )


def campaign_channel_summary(campaigns: DataFrame) -> DataFrame:
    """Campaigns, budget, attributed revenue and ROI per channel category, from the
    one-row-per-campaign measures (so no day is counted twice)."""
    grouped = campaigns.groupBy("channel_category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("budget").cast("decimal(30,2)").alias("_budget"),
        F.sum("attributed_revenue").cast("decimal(30,2)").alias("_revenue"),
    )
    return grouped.select(
        "channel_category",
        "campaigns",
        F.col("_budget").cast(SUM_MONEY).alias("budget"),
        F.col("_revenue").cast(SUM_MONEY).alias("attributed_revenue"),
        F.when(
            F.col("_budget") > 0,
            R.round_half_up(R.ratio(R.exact((F.col("_revenue") - F.col("_budget")) * 100, 24, 2), R.exact("_budget", 20, 2)), 2),
        )
        .cast("double")
        .alias("roi_percentage"),
    )
