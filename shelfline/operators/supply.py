"""Planning supply: what to order, how reliable suppliers are, and what sales earn after cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig

SUM_MONEY = "decimal(38,2)"


def replenishment_plan(
    positions: DataFrame, trailing: DataFrame, orders: DataFrame, products: DataFrame, cfg: RunConfig = DEFAULT, buffer_days: int = 7
) -> DataFrame:
    """Units to order per product: what stores need for the buffer, less what is on order.

    positions: the current stock of each store and product; trailing: their sales of the
    trailing days; orders: staged supply orders.  An order counts once however often it was
    sent, and only if all its rows say that it is on track and not cancelled.
    """
    zero = F.lit(0)
    days = cfg.trailing_days
    sold = F.coalesce("units_sold_30d", zero)
    # In whole units times the trailing days, so that rounding up is exact.
    short = (F.col("reorder_point") - F.col("current_stock")) * days + sold * buffer_days
    needed = F.greatest(F.coalesce(F.ceil(short / days), zero), zero)
    needs = (
        positions.join(trailing.select("store_id", "product_id", "units_sold_30d"), ["store_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(F.sum(needed).alias("units_needed"))
        .where("units_needed > 0")
    )
    is_open = F.coalesce((F.col("delivery_status") == "On Track") & (F.col("status") != "Cancelled"), F.lit(False))
    on_order = (
        orders.groupBy("order_id", "product_id")
        .agg(F.bool_and(is_open).alias("is_open"), F.max("quantity_ordered").alias("units"))
        .where("is_open")
        .groupBy("product_id")
        .agg(F.sum("units").alias("units_on_order"))
    )
    units_on_order = F.coalesce("units_on_order", zero)
    to_order = F.greatest(F.col("units_needed") - units_on_order, zero)
    return (
        needs.join(on_order, "product_id", "left")
        .join(products.select("product_id", "supplier_id", "unit_cost"), "product_id", "left")
        .select(
            "product_id",
            "supplier_id",
            "units_needed",
            units_on_order.alias("units_on_order"),
            to_order.alias("units_to_order"),
            "unit_cost",
            (to_order * F.col("unit_cost")).cast(SUM_MONEY).alias("order_value"),
        )
    )


def supplier_lead_time_reliability(supply_orders: DataFrame, deliveries: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per supplier, how many orders came by the expected date and how late they were.

    Orders without a delivery are late once their expected date has passed, unless they
    were cancelled.  Orders that were sent repeatedly count once.
    """
    orders = supply_orders.groupBy("supplier_id", "order_id").agg(
        F.min("expected_delivery_date").alias("expected"), F.coalesce(F.bool_or(F.col("status") == "Cancelled"), F.lit(False)).alias("cancelled")
    )
    expected, actual = F.col("expected"), F.col("delivered_date")
    missing = actual.isNull() & (expected < F.lit(cfg.as_of)) & ~F.col("cancelled")
    on_time, late = F.col("on_time"), F.col("late")
    return (
        orders.join(deliveries.select("order_id", "delivered_date"), "order_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("orders"),
            F.count(F.when(actual <= expected, 1)).alias("on_time"),
            F.count(F.when((actual > expected) | missing, 1)).alias("late"),
            F.avg(F.datediff(actual, expected)).alias("avg_days_late"),
        )
        .select("supplier_id", "orders", "on_time", "late", F.try_divide(on_time, on_time + late).alias("on_time_share"), "avg_days_late")
    )


def monthly_gross_profit(costed_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and gross profit per month and category.

    costed_sales: sales with the ``unit_cost`` that was valid when they were made.  Sales
    without a known cost or revenue count as ``uncosted_rows`` and not towards the profit.
    """
    cost = F.col("quantity") * F.col("unit_cost")
    costed = cost.isNotNull() & F.col("net_revenue").isNotNull()
    # Months, products and sums first, so that no product is too large for the join.
    by_product = costed_sales.groupBy(F.trunc("transaction_date", "month").alias("month"), "product_id").agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(F.when(costed, cost)).alias("cost"),
        F.sum(F.when(costed, F.col("net_revenue"))).alias("costed_revenue"),
        F.count(F.when(~costed, 1)).alias("uncosted_rows"),
    )
    return (
        by_product.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("month", "category")
        .agg(
            F.sum("net_revenue").cast(SUM_MONEY).alias("net_revenue"),
            F.sum("cost").cast(SUM_MONEY).alias("cost_of_goods"),
            (F.sum("costed_revenue") - F.sum("cost")).cast(SUM_MONEY).alias("gross_profit"),
            F.sum("uncosted_rows").alias("uncosted_rows"),
        )
    )
