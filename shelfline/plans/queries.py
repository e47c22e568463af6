"""One job per analysis: ``job(spark, root) -> DataFrame`` over the raw tables in ``root``.

Jobs whose result is a stored warehouse table (facts and the four marts) write
it as a committed version under the session's shared folder and return what
was written.  The rest return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import RunConfig
from shelfline.operators import analysis as A
from shelfline.operators import baskets as B
from shelfline.operators import customers as C
from shelfline.operators import marts as M
from shelfline.operators import operations as O
from shelfline.operators import supply as SU
from shelfline.operators.forecast import store_demand_forecast as forecast
from shelfline.plans import publish as P
from shelfline.plans.layers import Layers
from shelfline.session import shared_dir


def _layers(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> Layers:
    return Layers(spark, root, cfg)


# --- staging -------------------------------------------------------------------------

def stage_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_sales


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_customers


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_products


def stage_inventory_levels(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_inventory


def stage_supply_orders(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_supply_orders


def stage_web_events(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_web_events


def stage_marketing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).stg_campaigns


# --- dimensions ---------------------------------------------------------------------

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_products


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_stores


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension (generated from the run settings; written by the warehouse build)."""
    return _layers(spark, root).dim_date


# --- facts (written with their layouts) -------------------------------------------------

def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact, written partitioned by transaction_date and clustered by store and customer."""
    w = _layers(spark, root)
    return P.publish(spark, w.packed_sales, w.output_root, "warehouse/fct_sales", w.cfg, P.FACT_SALES)


def fct_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory fact, written range-clustered by store and stock status."""
    w = _layers(spark, root)
    return P.publish(spark, w.fct_inventory, w.output_root, "warehouse/fct_inventory", w.cfg, P.FACT_INVENTORY)


def fct_web_events(spark: SparkSession, root: str) -> DataFrame:
    """The web events fact, written partitioned by event_date and clustered by session and type."""
    w = _layers(spark, root)
    return P.publish(spark, w.packed_web_events, w.output_root, "warehouse/fct_web_events", w.cfg, P.FACT_WEB)


# --- marts -----------------------------------------------------------------------------

def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily store sales mart, written as a table ordered by date (newest first) and store."""
    w = _layers(spark, root)
    return P.publish(spark, M.daily_sales_summary(w.fct_sales), w.output_root, "marts/daily_sales_summary", w.cfg, P.DAILY_SALES)


def daily_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_sales_totals(_layers(spark, root).fct_sales)


def daily_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic; the web fact keeps every staged event, so counting staged events
    gives the same figures without numbering events within sessions."""
    return M.daily_web_traffic(_layers(spark, root).stg_web_events)


def customer_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return M.customer_purchase_profile(w.dim_customers, w.fct_sales, w.cfg)


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return M.customer_rfm_segments(M.customer_purchase_profile(w.dim_customers, w.fct_sales, w.cfg), w.cfg)


def customer_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer mart, written as a full replacement stamped with the run time."""
    w = _layers(spark, root)
    mart = M.customer_analytics(M.customer_purchase_profile(w.dim_customers, w.fct_sales, w.cfg), w.cfg)
    return P.publish(spark, mart, w.output_root, "marts/customer_analytics", w.cfg)


def trailing_sales_30d(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return M.trailing_sales(w.fct_sales, w.cfg)


def _inventory_health(w: Layers) -> DataFrame:
    return M.inventory_health(w.fct_inventory, w.dim_products, M.trailing_sales(w.fct_sales, w.cfg))


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    return _inventory_health(_layers(spark, root))


def inventory_performance(spark: SparkSession, root: str) -> DataFrame:
    """The stored inventory mart, written as a full replacement stamped with the run time."""
    w = _layers(spark, root)
    mart = M.inventory_performance(_inventory_health(w))
    return P.publish(spark, mart, w.output_root, "marts/inventory_performance", w.cfg)


def _campaign_attribution(w: Layers) -> DataFrame:
    return M.campaign_attribution(
        w.stg_campaigns, M.daily_web_traffic(w.stg_web_events), M.daily_sales_totals(w.fct_sales)
    )


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _campaign_attribution(_layers(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """The stored campaign mart, written as a full replacement stamped with the run time."""
    w = _layers(spark, root)
    mart = M.campaign_performance(_campaign_attribution(w))
    return P.publish(spark, mart, w.output_root, "marts/campaign_performance", w.cfg)


def campaign_performance_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return M.campaign_performance_by_campaign(w.stg_campaigns, w.stg_web_events, w.fct_sales)


# --- analyses ----------------------------------------------------------------------------

def weekly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_store_sales(_layers(spark, root).fct_sales)


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.monthly_category_sales(w.fct_sales, w.dim_products)


def store_type_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.store_type_monthly_sales(w.fct_sales, w.dim_stores)


def holiday_sales_comparison(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.holiday_sales_comparison(w.fct_sales, w.dim_date)


def supplier_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.supplier_delivery_summary(_layers(spark, root).stg_supply_orders)


def current_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    return A.current_inventory_position(_layers(spark, root).stg_inventory)


def web_funnel_by_page_category(spark: SparkSession, root: str) -> DataFrame:
    return A.web_funnel_by_page_category(_layers(spark, root).stg_web_events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.session_summary(_layers(spark, root).raw("web_events"))


def customer_web_and_sales_activity(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.customer_web_and_sales_activity(w.dim_customers, w.fct_web_events, w.fct_sales)


def top_products_by_store(spark: SparkSession, root: str) -> DataFrame:
    return A.top_products_by_store(_layers(spark, root).fct_sales)


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.basket_summary(_layers(spark, root).fct_sales)


def flag_sales_holidays(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.flag_sales_holidays(w.raw("sales_transactions"), w.cfg)


def mask_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return A.mask_customer_emails(_layers(spark, root).raw("customers"))


def mask_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    return A.mask_customer_phones(_layers(spark, root).raw("customers"))


def label_customer_tenure(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.label_customer_tenure(w.raw("customers"), w.cfg)


def label_sales_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return A.label_sales_time_of_day(_layers(spark, root).raw("sales_transactions"))


def label_inventory_stock_status(spark: SparkSession, root: str) -> DataFrame:
    return A.label_inventory_stock_status(_layers(spark, root).raw("inventory_levels"))


# --- approximate -------------------------------------------------------------------------


# --- operational ---------------------------------------------------------------------------

def referential_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return O.referential_integrity(_layers(spark, root).raw_tables())


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return O.freshness(w.raw_tables(), w.cfg)


# --- planning and customer behaviour ----------------------------------------------------------

def store_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual units per store, category and day of the last two weeks of the period."""
    w = _layers(spark, root)
    shared_dir(spark)
    return forecast(w.stg_sales, w.raw("products"), w.raw("stores"), w.cfg)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return B.products_bought_together(_layers(spark, root).stg_sales)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return C.customer_segment_migration(w.raw("customers"), w.stg_sales, w.cfg)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return C.customer_cohort_retention(w.raw("customers"), w.stg_sales, w.cfg)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    positions = A.current_inventory_position(w.stg_inventory)
    return SU.replenishment_plan(positions, M.trailing_sales(w.stg_sales, w.cfg), w.stg_supply_orders, w.raw("products"), w.cfg)


def supplier_lead_time_reliability(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return SU.supplier_lead_time_reliability(w.raw("supply_orders"), w.raw("supply_deliveries"), w.cfg)


def store_daily_basket_mix(spark: SparkSession, root: str) -> DataFrame:
    return B.store_daily_basket_mix(_layers(spark, root).stg_sales)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return B.abandoned_carts(w.raw("web_events"), w.raw("products"))


def session_conversion_by_campaign_day(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return B.session_conversion_by_campaign_day(w.raw("marketing_campaigns"), w.raw("web_events"))


# --- summaries of the marts -------------------------------------------------------------------

def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    mart = M.customer_analytics(M.customer_purchase_profile(w.dim_customers, w.fct_sales, w.cfg), w.cfg)
    return A.rfm_segment_summary(mart)


def inventory_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.inventory_alert_summary(M.inventory_performance(_inventory_health(_layers(spark, root))))


def campaign_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return A.campaign_channel_summary(M.campaign_performance_by_campaign(w.stg_campaigns, w.stg_web_events, w.fct_sales))


def unmatched_store_ids(spark: SparkSession, root: str) -> DataFrame:
    w = _layers(spark, root)
    return O.unmatched_store_ids(w.raw("sales_transactions"), w.raw("stores"))
