"""Analyses of baskets: what sells together, basket sizes, and carts left behind online."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.analysis import session_summary

# Baskets of more products are paired in slices of so many.
SLICE_PRODUCTS = 1000


def products_bought_together(stg_sales: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products found together in two or more baskets.

    Products of a single basket can't be in such a pair and are dropped before baskets are
    paired with themselves.  A very large basket is cut into slices, each of which meets the
    whole basket in a task of its own.
    """
    lines = stg_sales.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id").distinct()
    baskets = lines.groupBy("product_id").agg(F.count("*").alias("baskets")).where("baskets > 1")
    kept = lines.join(baskets, "product_id", "left_semi")
    slices = F.ceil(F.count("*") / SLICE_PRODUCTS).cast("int")
    sizes = kept.groupBy("transaction_id").agg(F.count("*").alias("n"), slices.alias("slices")).where("n > 1").drop("n")
    kept = kept.join(sizes, "transaction_id")
    first = kept.select("transaction_id", F.pmod(F.xxhash64("product_id"), "slices").cast("int").alias("slice"), F.col("product_id").alias("product_a"))
    every = kept.select("transaction_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_id").alias("product_b"))
    pairs = first.join(every, ["transaction_id", "slice"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")).where("baskets_together > 1")
    for side in ("a", "b"):
        pairs = pairs.join(baskets.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    together, a, b = (F.col(c).cast("double") for c in ("baskets_together", "baskets_a", "baskets_b"))
    every_basket = lines.select(F.countDistinct("transaction_id")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_together",
        "baskets_a",
        "baskets_b",
        (together / a).alias("confidence_a_to_b"),
        (together / b).alias("confidence_b_to_a"),
        (together * every_basket / (a * b)).alias("lift"),
    )


def store_daily_basket_mix(stg_sales: DataFrame) -> DataFrame:
    """Baskets and their items per store, day, size band and payment method.

    A basket counts once even if its rows differ: it belongs to the first of its stores
    and days, and to the first known method of payment that one of its rows has.
    """
    has = lambda method: F.coalesce(F.bool_or(F.col("payment_method") == method), F.lit(False))
    method = F.when(has("Cash"), "Cash").when(has("Credit Card"), "Credit Card").when(has("Mobile Payment"), "Mobile Payment").otherwise("Other")
    baskets = stg_sales.groupBy("transaction_id").agg(
        F.min("store_id").alias("store_id"),
        F.min("transaction_date").alias("transaction_date"),
        F.sum("quantity").alias("items"),
        method.alias("payment_method"),
    )
    band = F.when(F.col("items") <= 3, "Small").when(F.col("items") <= 10, "Medium").otherwise("Large")
    return baskets.groupBy("store_id", "transaction_date", band.alias("size_band"), "payment_method").agg(
        F.count("*").alias("baskets"), F.sum("items").alias("items")
    )


def abandoned_carts(web_events: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose latest cart event in a session is that they were added.

    A removal or purchase at the same instant wins.  One maximum per session and product
    finds the latest event, so neither order nor repeated rows matter.
    """
    known = F.col("session_id").isNotNull() & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull()
    moves = web_events.where(known & F.col("event_type").isin("add_to_cart", "remove_from_cart", "purchase"))
    latest = F.max(F.struct("timestamp", (F.col("event_type") != "add_to_cart").alias("gone"))).alias("latest")
    left = moves.groupBy("session_id", "product_id").agg(latest).where("NOT latest.gone")
    customers = session_summary(web_events).select("session_id", "customer_id")
    prices = products.select("product_id", "selling_price")
    return left.join(customers, "session_id").join(prices, "product_id", "left").select(
        "session_id", "product_id", "customer_id", F.col("latest.timestamp").alias("added_at"), "selling_price"
    )


def session_conversion_by_campaign_day(campaigns: DataFrame, web_events: DataFrame, margin_days: int = 7) -> DataFrame:
    """Sessions and those that reached a purchase, on each day of a campaign and of the weeks around it.

    Sessions are counted per day first, so campaigns only meet a calendar-sized table.
    """
    sessions = session_summary(web_events).where(F.col("first_event_at").isNotNull())
    daily = sessions.groupBy(F.to_date("first_event_at").alias("day")).agg(
        F.count("*").alias("sessions"), F.count(F.when(F.col("reached_purchase"), 1)).alias("purchase_sessions")
    )
    start, end, day = F.col("start_date"), F.col("end_date"), F.col("day")
    days = campaigns.where(start <= end).select(
        "campaign_id", start, end, F.explode(F.sequence(F.date_sub(start, margin_days), F.date_add(end, margin_days))).alias("day")
    )
    found, bought = (F.coalesce(c, F.lit(0)) for c in ("sessions", "purchase_sessions"))
    rate = F.round(F.try_divide((bought * 100).cast("decimal(20,0)"), found.cast("decimal(20,0)")), 2)
    return days.join(daily, "day", "left").select(
        "campaign_id",
        "day",
        F.when(day < start, "Before").when(day <= end, "During").otherwise("After").alias("period"),
        found.alias("sessions"),
        bought.alias("purchase_sessions"),
        F.coalesce(rate.cast("double"), F.lit(0.0)).alias("conversion_rate"),
    )
