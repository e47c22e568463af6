"""Marts: daily store sales, customer value and RFM, inventory health, campaigns.

Aggregations group the fact first and join dimensions to the (much smaller)
aggregate afterwards.  Money, rates and ratios that are rounded are computed in
decimal arithmetic and rounded half away from zero from the exact value; a
result typed double is cast only after rounding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.functions import rules as R

SUM_MONEY = "decimal(38,2)"


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def _mean_exact(c: str | Column, total: str = "decimal(30,2)") -> Column:
    """Average of a decimal column as an exact quotient (NULLs ignored).

    Spark's ``avg`` on decimals keeps only 4 extra digits, which could round twice;
    sum / count keeps at least 10.
    """
    return R.ratio(F.sum(c).cast(total), R.exact(F.count(c), 12))


def _div_round(num: Column, den: Column, places: int) -> Column:
    """Round(num / den, places) from the exact quotient; NULL when den is 0."""
    return R.round_half_up(R.ratio(num, den), places)


def _count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def with_distinct_counts(rows: DataFrame, by: list[str], distinct: dict[str, str], *measures: Column) -> DataFrame:
    """Measures of each group, and under each name in ``distinct`` how many values its column has.

    NULLs form a group but aren't counted as values.  Each column's values are told apart
    on their own: counted in one aggregation with the measures, every row would be taken
    several times, and each distinct value would carry room for all measures through
    memory and the shuffle.
    """
    counts = [rows.select(*by, column).distinct().groupBy(*by).agg(F.count(column).alias(name)) for name, column in distinct.items()]
    parts = [rows.groupBy(*by).agg(*measures), *counts]
    # Each part has one row per group and columns of its own, which the others leave NULL.
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy(*by).agg(*[F.max(c).alias(c) for c in every.columns if c not in by])


# --- daily store sales -------------------------------------------------------------

def daily_sales_summary(fct_sales: DataFrame) -> DataFrame:
    """18 measures per (transaction_date, store_id), newest date first.

    Transaction measures count distinct transaction ids; other counts count fact
    rows (a basket of several lines counts once in the former, per line in the
    latter).
    """
    pm = F.col("payment_method")
    discount = F.col("discount_amount")
    discount_percent = F.when(discount > 0, R.ratio(discount * 100, F.col("total_amount"))).otherwise(0).cast("decimal(28,14)")
    grouped = with_distinct_counts(
        fct_sales,
        ["transaction_date", "store_id"],
        {"total_transactions": "transaction_id", "unique_customers": "customer_key"},
        F.sum("quantity").alias("total_items_sold"),
        _sum_money("total_amount").alias("gross_revenue"),
        _sum_money("discount_amount").alias("total_discounts"),
        F.sum("net_revenue").cast("decimal(30,2)").alias("_net"),
        _mean_exact("net_revenue").alias("_avg_net"),
        _mean_exact(discount_percent, "decimal(34,14)").alias("_avg_rate"),
        _count_when(F.col("had_discount")).alias("discounted_transactions"),
        F.count(F.lit(1)).alias("_rows"),
        _count_when(F.col("time_of_day") == "Morning").alias("morning_transactions"),
        _count_when(F.col("time_of_day") == "Afternoon").alias("afternoon_transactions"),
        _count_when(F.col("time_of_day") == "Evening").alias("evening_transactions"),
        _count_when(pm == "Cash").alias("cash_transactions"),
        _count_when(pm == "Credit Card").alias("card_transactions"),
        _count_when(pm == "Mobile Payment").alias("mobile_transactions"),
    )
    return grouped.select(
        "transaction_date",
        "store_id",
        "total_transactions",
        "unique_customers",
        "total_items_sold",
        "gross_revenue",
        "total_discounts",
        F.col("_net").cast(SUM_MONEY).alias("net_revenue"),
        R.round_half_up("_avg_net", 2).cast(SUM_MONEY).alias("avg_transaction_value"),
        _div_round(F.col("_net"), R.exact("unique_customers"), 2).cast(SUM_MONEY).alias("revenue_per_customer"),
        _div_round(R.exact("total_items_sold"), R.exact("total_transactions"), 2)
        .cast("double")
        .alias("items_per_transaction"),
        R.round_half_up("_avg_rate", 2).cast("double").alias("avg_discount_rate"),
        "discounted_transactions",
        _div_round(R.exact("discounted_transactions", 22) * 100, R.exact("_rows"), 2)
        .cast("double")
        .alias("discount_penetration"),
        "morning_transactions",
        "afternoon_transactions",
        "evening_transactions",
        "cash_transactions",
        "card_transactions",
        "mobile_transactions",
    )


def daily_sales_totals(fct_sales: DataFrame) -> DataFrame:
    """Chain-wide distinct transactions, revenue and distinct customers per day."""
    totals = with_distinct_counts(
        fct_sales,
        ["transaction_date"],
        {"total_transactions": "transaction_id", "customers": "customer_key"},
        _sum_money("net_revenue").alias("revenue"),
    )
    return totals.select("transaction_date", "total_transactions", "revenue", "customers")


# --- customers -----------------------------------------------------------------------

def customer_purchase_profile(dim_customers: DataFrame, fct_sales: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Value, recency, frequency and habits per current customer, non-buyers included.

    Sales are aggregated per customer_key before the join, so the join sees one
    row per buying customer instead of one per sale.
    """
    per_customer = with_distinct_counts(
        fct_sales.where(F.col("customer_key").isNotNull()),
        ["customer_key"],
        {"total_transactions": "transaction_id", "days_active": "transaction_date"},
        _sum_money("net_revenue").alias("lifetime_value"),
        _mean_exact("net_revenue").cast("double").alias("avg_transaction_value"),
        F.sum("quantity").alias("total_items_purchased"),
        F.max("transaction_date").alias("last_purchase_date"),
        _count_when(F.col("had_discount")).alias("discounted_purchases"),
        F.avg("discount_rate").alias("avg_discount_rate"),
        _count_when(F.col("day_type") == "Weekend").alias("weekend_purchases"),
        _count_when(F.col("time_of_day") == "Evening").alias("evening_purchases"),
    )
    current = dim_customers.where(F.col("is_current")).select(
        "customer_id", "customer_key", "customer_segment", "loyalty_tier", "customer_tenure", "days_since_registration"
    )
    j = current.join(per_customer, "customer_key", "left")
    zero = F.lit(0).cast("bigint")
    tx = F.coalesce(F.col("total_transactions"), zero)
    days = F.coalesce(F.col("days_active"), zero)
    return j.select(
        "customer_id",
        "customer_key",
        "customer_segment",
        "loyalty_tier",
        "customer_tenure",
        "days_since_registration",
        tx.alias("total_transactions"),
        days.alias("days_active"),
        "lifetime_value",
        "avg_transaction_value",
        "total_items_purchased",
        "last_purchase_date",
        R.days_since("last_purchase_date", cfg.as_of).alias("days_since_last_purchase"),
        (tx.cast("double") / F.greatest(days, F.lit(1)).cast("double")).alias("transactions_per_active_day"),
        F.coalesce(F.col("discounted_purchases"), zero).alias("discounted_purchases"),
        "avg_discount_rate",
        F.coalesce(F.col("weekend_purchases"), zero).alias("weekend_purchases"),
        F.coalesce(F.col("evening_purchases"), zero).alias("evening_purchases"),
    )


def rfm_segment(r: Column, f: Column, v: Column, cfg: RunConfig = DEFAULT) -> Column:
    """A customer's segment from recency in days, transactions and lifetime value."""
    return (
        F.when((r <= 30) & (f >= 10) & (v >= R.money(cfg.high_value_threshold)), "Champions")
        .when((r <= 30) & (f >= 5) & (v >= 5000), "Loyal Customers")
        .when((r <= 60) & (f >= 3), "Potential Loyalists")
        .when((r <= 30) & (f <= 2), "New Customers")
        .when(r.between(61, 120), "At Risk")
        .when(r > 120, "Lost")
        .otherwise("Others")
    )


def rfm_labels(cfg: RunConfig = DEFAULT) -> list[Column]:
    """rfm_segment, value_tier and activity_level from recency R, frequency F, value V."""
    r, f, v = F.col("days_since_last_purchase"), F.col("total_transactions"), F.col("lifetime_value")
    t = R.money(cfg.high_value_threshold)
    tier = (
        F.when(v >= t, "High Value")
        .when(v >= 5000, "Medium Value")
        .when(v >= 1000, "Low Value")
        .otherwise("Very Low Value")
    )
    activity = (
        F.when(r <= 7, "Highly Active").when(r <= 30, "Active").when(r <= 90, "Moderately Active").otherwise("Inactive")
    )
    return [rfm_segment(r, f, v, cfg).alias("rfm_segment"), tier.alias("value_tier"), activity.alias("activity_level")]


def customer_rfm_segments(profile: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """RFM segment, value tier and activity level per customer."""
    return profile.select(
        "customer_id", "days_since_last_purchase", "total_transactions", "lifetime_value", *rfm_labels(cfg)
    )


def customer_analytics(profile: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The stored customer mart: profile, RFM labels and purchase rates."""
    per = F.greatest(F.col("total_transactions"), F.lit(1))
    return profile.select(
        *profile.columns,
        *rfm_labels(cfg),
        _div_round(F.col("lifetime_value").cast("decimal(30,2)"), R.exact(per), 2)
        .cast(SUM_MONEY)
        .alias("calculated_avg_transaction_value"),
        _div_round(R.exact("weekend_purchases", 22) * 100, R.exact(per), 1).cast("double").alias("weekend_purchase_rate"),
        _div_round(R.exact("evening_purchases", 22) * 100, R.exact(per), 1).cast("double").alias("evening_purchase_rate"),
    )


# --- inventory -------------------------------------------------------------------------

def trailing_sales(fct_sales: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Units, revenue and distinct transactions of the trailing days per product and store.

    The date filter is on the fact's partition column, so a written fact is
    pruned to the trailing partitions at planning time.
    """
    recent = fct_sales.where(F.col("transaction_date") >= F.date_sub(F.lit(cfg.as_of), cfg.trailing_days))
    return recent.groupBy("product_id", "store_id").agg(
        F.sum("quantity").alias("units_sold_30d"),
        _sum_money("net_revenue").alias("revenue_30d"),
        F.countDistinct("transaction_id").alias("transactions_30d"),
    )


def inventory_health(fct_inventory: DataFrame, dim_products: DataFrame, trailing: DataFrame) -> DataFrame:
    """Product details, trailing sales, turnover, cover, valuation and an alert per reading."""
    details = dim_products.where(F.col("is_current")).select(
        "product_id", "product_name", "category", "subcategory", "brand", "unit_cost", "selling_price", "margin_percentage"
    )
    j = fct_inventory.join(details, "product_id", "left").join(trailing, ["product_id", "store_id"], "left")
    k = F.col("current_stock")
    u = F.coalesce(F.col("units_sold_30d"), F.lit(0).cast("bigint"))
    rev = F.coalesce(F.col("revenue_30d"), F.lit(0).cast(SUM_MONEY))
    tx = F.coalesce(F.col("transactions_30d"), F.lit(0).cast("bigint"))
    reorder, max_stock = F.col("reorder_point"), F.col("max_stock")
    both = (u > 0) & (k > 0)
    alert = (
        F.when((F.col("stock_status") == "Out of Stock") & (u > 0), "Stockout Risk")
        .when((k <= reorder) & (u > 0), "Reorder Alert")
        .when((u == 0) & (k * 10 > max_stock * 8), "Slow Moving")
        .when((u > 0) & (k * 10 > max_stock * 9), "Overstock")
        .when((u > reorder * 2) & (k * 10 < max_stock * 3), "High Demand")
        .otherwise("Normal")
    )
    return j.select(
        "store_id",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_cost",
        "selling_price",
        "margin_percentage",
        "current_stock",
        "reorder_point",
        "max_stock",
        "stock_status",
        "needs_reorder",
        "days_since_restock",
        "stock_fill_rate",
        "suggested_reorder_quantity",
        u.alias("units_sold_30d"),
        rev.alias("revenue_30d"),
        tx.alias("transactions_30d"),
        _div_round(R.exact(u), F.lit(30).cast("decimal(20,0)"), 2).cast("double").alias("avg_daily_sales"),
        _div_round(rev.cast("decimal(30,2)"), F.lit(30).cast("decimal(20,0)"), 2).cast("double").alias("avg_daily_revenue"),
        F.when(both, _div_round(R.exact(u, 22) * 30, R.exact(k), 2)).otherwise(0).cast("double").alias("daily_turnover_rate"),
        F.when(both, _div_round(R.exact(k, 22) * 30, R.exact(u), 1)).otherwise(999).cast("double").alias("days_of_inventory"),
        (k * F.col("unit_cost")).cast(SUM_MONEY).alias("inventory_cost_value"),
        (k * F.col("selling_price")).cast(SUM_MONEY).alias("inventory_retail_value"),
        alert.alias("inventory_alert"),
    )


def inventory_performance(health: DataFrame) -> DataFrame:
    """The stored inventory mart: health plus movement class and value tier."""
    turnover, retail = F.col("daily_turnover_rate"), F.col("inventory_retail_value")
    return health.select(
        *health.columns,
        F.when(turnover >= 0.1, "Fast Moving")
        .when(turnover >= 0.05, "Medium Moving")
        .when(turnover > 0, "Slow Moving")
        .otherwise("No Movement")
        .alias("movement_category"),
        F.when(retail >= 10000, "High Value").when(retail >= 5000, "Medium Value").otherwise("Low Value").alias(
            "inventory_value_tier"
        ),
    )


# --- web traffic and campaigns ---------------------------------------------------------

def _funnel_counts() -> list[Column]:
    et = F.col("event_type")
    return [
        _count_when(et == "page_view").alias("page_views"),
        _count_when(et == "product_view").alias("product_views"),
        _count_when(et == "add_to_cart").alias("cart_events"),
    ]


def daily_web_traffic(fct_web_events: DataFrame) -> DataFrame:
    """Events, distinct sessions and funnel counts per UTC event date."""
    return fct_web_events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("session_id").alias("unique_visitors"),
        *_funnel_counts(),
    )


CAMPAIGN_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "channel_category",
    "budget",
    "start_date",
    "end_date",
    "campaign_duration_days",
    "daily_budget",
    "campaign_status",
    "budget_tier",
)
WEB_MEASURES = ("total_web_events", "unique_visitors", "page_views", "product_views", "cart_events")
SALES_MEASURES = ("attributed_transactions", "attributed_revenue", "attributed_customers")


def _zero_filled(c: str) -> Column:
    zero = F.lit(0).cast(SUM_MONEY) if c == "attributed_revenue" else F.lit(0).cast("bigint")
    return F.coalesce(F.col(c), zero).alias(c)


def campaign_attribution(stg_campaigns: DataFrame, web_daily: DataFrame, sales_daily: DataFrame) -> DataFrame:
    """Each campaign paired with every web day and every sales day inside its period.

    A campaign with W web days and S sales days gets max(W,1) * max(S,1) rows.
    The daily tables hold one row per calendar day, a size bound independent of
    data volume, so they are broadcast into the two range joins; campaigns are
    never range-joined to raw facts.
    """
    campaigns = stg_campaigns.select(*CAMPAIGN_COLUMNS)
    web = web_daily.select(
        "event_date",
        F.col("total_events").alias("total_web_events"),
        "unique_visitors",
        "page_views",
        "product_views",
        "cart_events",
    )
    sales = sales_daily.select(
        "transaction_date",
        F.col("total_transactions").alias("attributed_transactions"),
        F.col("revenue").alias("attributed_revenue"),
        F.col("customers").alias("attributed_customers"),
    )
    with_web = campaigns.join(
        F.broadcast(web), F.col("event_date").between(F.col("start_date"), F.col("end_date")), "left"
    ).drop("event_date")
    periods = campaigns.select(F.col("campaign_id").alias("_cid"), F.col("start_date").alias("_s"), F.col("end_date").alias("_e"))
    with_sales = periods.join(
        F.broadcast(sales), F.col("transaction_date").between(F.col("_s"), F.col("_e")), "left"
    ).select("_cid", *SALES_MEASURES)
    paired = with_web.join(with_sales, with_web["campaign_id"] == with_sales["_cid"], "inner")
    return paired.select(
        *CAMPAIGN_COLUMNS,
        *[_zero_filled(c) for c in WEB_MEASURES],
        *[_zero_filled(c) for c in SALES_MEASURES],
    )


def campaign_measures(df: DataFrame) -> DataFrame:
    """Conversion, cost, ROI, rating and daily figures from campaign traffic and sales.

    A dagger measure is 0 unless its divisor is > 0.  A NULL budget or duration
    makes the values it enters NULL and the rating Poor.
    """
    x = R.exact("attributed_transactions", 22)
    v = F.col("attributed_revenue").cast("decimal(30,2)")
    b = F.col("budget")
    uv, cart, ac = F.col("unique_visitors"), F.col("cart_events"), F.col("attributed_customers")
    dur = F.col("campaign_duration_days")

    def dagger(num: Column, den: Column, places: int = 2) -> Column:
        return F.when(den > 0, _div_round(num, R.exact(den), places)).otherwise(0).cast("double")

    per_day = F.when(dur.isNotNull(), F.greatest(dur, F.lit(1)))
    rating = (
        F.when(v >= b * 3, "Excellent")
        .when(v >= b * 2, "Good")
        .when(v >= b * R.money("1.5"), "Average")
        .when(v >= b, "Below Average")
        .otherwise("Poor")
    )
    return df.select(
        *df.columns,
        dagger(x * 100, uv).alias("conversion_rate"),
        dagger(x * 100, cart).alias("cart_conversion_rate"),
        dagger(v, F.col("attributed_transactions")).alias("avg_order_value"),
        dagger(b, ac).alias("customer_acquisition_cost"),
        dagger(b, uv).alias("cost_per_visitor"),
        dagger(b, F.col("attributed_transactions")).alias("cost_per_transaction"),
        F.when(b > 0, _div_round(R.exact((v - b) * 100, 24, 2), b, 2)).otherwise(0).cast("double").alias("roi_percentage"),
        R.round_half_up(v - b, 2).cast("double").alias("net_profit"),
        rating.alias("performance_rating"),
        _div_round(v, R.exact(per_day), 2).cast("double").alias("daily_revenue"),
        _div_round(x, R.exact(per_day), 2).cast("double").alias("daily_transactions"),
    )


def campaign_performance(attribution: DataFrame) -> DataFrame:
    """The stored campaign mart: measures for every attribution row."""
    return campaign_measures(attribution)


PERIOD = ["start_date", "end_date"]


def period_days(stg_campaigns: DataFrame) -> DataFrame:
    """(start_date, end_date, day) for every day of each distinct campaign period;
    empty for NULL or reversed periods."""
    periods = stg_campaigns.where(F.col("start_date") <= F.col("end_date")).select(*PERIOD).distinct()
    return periods.select(*PERIOD, F.explode(F.sequence("start_date", "end_date")).alias("day"))


def returning_ids(rows: DataFrame, day: str, id_column: str) -> DataFrame:
    """Ids active on each day, counted by the day they were last active before (NULL: never).

    Distinct ids of a period are those whose previous day lies before its start, summed
    over its days.  The table holds at most one row per pair of calendar days, however
    many ids there are, and an id has at most one row per day in the window.
    """
    active = rows.select(F.col(day).alias("day"), F.col(id_column).alias("id")).where("day IS NOT NULL AND id IS NOT NULL").distinct()
    previous = F.lag("day").over(Window.partitionBy("id").orderBy("day"))
    return active.select("day", previous.alias("previous")).groupBy("day", "previous").agg(F.count(F.lit(1)).alias("ids"))


def campaign_performance_by_campaign(
    stg_campaigns: DataFrame, fct_web_events: DataFrame, fct_sales: DataFrame
) -> DataFrame:
    """One row per campaign over its whole period, with the campaign measures.

    The facts are first reduced to calendar-sized tables: totals per day, and ids per
    day and previous day.  Only these meet the campaigns' periods.
    """
    days = period_days(stg_campaigns)

    def distinct_ids(facts: DataFrame, day: str, id_column: str, name: str) -> DataFrame:
        first_in_period = F.col("previous").isNull() | (F.col("previous") < F.col("start_date"))
        return (
            days.join(returning_ids(facts, day, id_column), "day")
            .where(first_in_period)
            .groupBy(*PERIOD)
            .agg(F.sum("ids").alias(name))
        )

    web_daily = fct_web_events.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("total_web_events"), *_funnel_counts()
    )
    web_sums = [F.sum(c).alias(c) for c in ("total_web_events", "page_views", "product_views", "cart_events")]
    revenue_daily = fct_sales.groupBy(F.col("transaction_date").alias("day")).agg(F.sum("net_revenue").alias("revenue"))
    parts = (
        days.join(web_daily, "day").groupBy(*PERIOD).agg(*web_sums),
        days.join(revenue_daily, "day").groupBy(*PERIOD).agg(_sum_money("revenue").alias("attributed_revenue")),
        distinct_ids(fct_web_events, "event_date", "session_id", "unique_visitors"),
        distinct_ids(fct_sales, "transaction_date", "transaction_id", "attributed_transactions"),
        distinct_ids(fct_sales, "transaction_date", "customer_key", "attributed_customers"),
    )
    out = stg_campaigns.select(*CAMPAIGN_COLUMNS)
    for part in parts:
        out = out.join(part, PERIOD, "left")
    out = out.select(
        *CAMPAIGN_COLUMNS,
        *[_zero_filled(c) for c in WEB_MEASURES],
        *[_zero_filled(c) for c in SALES_MEASURES],
    )
    return campaign_measures(out)
