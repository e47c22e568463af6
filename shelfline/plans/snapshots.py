"""Type-2 history jobs over the successive extracts of the customer and product masters.

``apply_loads`` replays extracts one load at a time, writing every resulting
history as a complete new version and committing it with the load it applied;
after a stop it resumes from the last committed version, and loads already
applied are skipped (applying one again would change nothing anyway).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import history as H
from shelfline.operators import staging as S
from shelfline.operators.supply import monthly_gross_profit as monthly_profit
from shelfline.plans import publish as P
from shelfline.plans.layers import Layers
from shelfline.sources import storage
from shelfline.sources.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES

SNAPSHOTS = {
    "customers_snapshot": ("customer_loads", "customer_id", "created_at", CUSTOMER_ATTRIBUTES),
    "products_snapshot": ("product_loads", "product_id", "created_at", PRODUCT_ATTRIBUTES),
}


def _applied_load(run_id: str) -> int:
    return int(run_id.split("-", 1)[0].removeprefix("load="))


def apply_loads(
    spark: SparkSession,
    loads: DataFrame,
    key: str,
    version_col: str,
    attributes: tuple[str, ...],
    root: str,
    name: str,
) -> DataFrame:
    """Apply every load not yet applied, in ascending load_id, and return the history."""
    last = storage.latest_entry(spark, root, name)
    history = spark.read.parquet(last.path) if last is not None else None
    applied = _applied_load(last.run_id) if last is not None else None
    load_ids = [r.load_id for r in loads.select("load_id").distinct().orderBy("load_id").collect()]
    for load_id in load_ids:
        if applied is not None and load_id <= applied:
            continue
        extract = loads.where(F.col("load_id") == load_id)
        nxt = H.scd2_merge(history, extract, key, version_col, attributes)
        run_id = f"load={load_id:012d}-{storage.new_run_id()}"
        path, count = storage.write_version(nxt, root, name, run_id)
        storage.commit(spark, root, [(name, path, count)], run_id)
        history, applied = spark.read.parquet(path), load_id
    if history is None:
        raise ValueError(f"no loads to apply for {name}")
    return history


def _run(spark: SparkSession, root: str, name: str) -> DataFrame:
    w = Layers(spark, root)
    table, key, version_col, attributes = SNAPSHOTS[name]
    return apply_loads(spark, w.raw(table), key, version_col, attributes, f"{w.output_root}/history", name)


def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer history versioned by created_at, replayed load by load into stored versions."""
    return _run(spark, root, "customers_snapshot")


def snapshot_products(spark: SparkSession, root: str) -> DataFrame:
    """Product history versioned by created_at, replayed load by load into stored versions."""
    return _run(spark, root, "products_snapshot")


def snapshot_customers_by_updated_at(spark: SparkSession, root: str) -> DataFrame:
    """Customer history versioned by updated_at, so ordinary updates are recorded."""
    w = Layers(spark, root)
    return H.scd2_replay(w.raw("customer_loads"), "customer_id", "updated_at", CUSTOMER_ATTRIBUTES)


def masked_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """The created_at customer history with email and phone masked."""
    w = Layers(spark, root)
    history = H.scd2_replay(w.raw("customer_loads"), "customer_id", "created_at", CUSTOMER_ATTRIBUTES)
    return H.mask_history_contacts(history)


def point_in_time_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each staged sale with the customer's segment and tier valid at the time of sale.

    The history is stored first: a join on stored rows can be split where one customer
    has very many sales, a join on the result of a window can't.
    """
    w = Layers(spark, root)
    history = H.scd2_replay(w.raw("customer_loads"), "customer_id", "updated_at", CUSTOMER_ATTRIBUTES)
    history = P.publish(spark, history, f"{w.output_root}/history", "customers_by_updated_at", w.cfg)
    sales = S.stage_sales(w.raw("sales_transactions"), w.cfg).select(
        "transaction_id", "product_id", "customer_id", "transaction_timestamp"
    )
    return H.as_of_join(sales, history, "customer_id", "transaction_timestamp", ["customer_segment", "loyalty_tier"])


def monthly_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit per month and category, with each sale at the product cost valid at its time."""
    w = Layers(spark, root)
    history = H.scd2_replay(w.raw("product_loads"), "product_id", "created_at", PRODUCT_ATTRIBUTES)
    history = P.publish(spark, history, f"{w.output_root}/history", "products_by_created_at", w.cfg)
    return monthly_profit(H.as_of_join(w.stg_sales, history, "product_id", "transaction_timestamp", ["unit_cost"]), w.raw("products"))


def snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    """Bring both histories up to date and report their total and open row counts."""
    parts = []
    for name in SNAPSHOTS:
        history = _run(spark, root, name)
        parts.append(
            history.agg(
                F.count(F.lit(1)).alias("history_rows"),
                F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open_rows"),
            ).select(F.lit(name).alias("snapshot_name"), "history_rows", "open_rows")
        )
    return reduce(DataFrame.unionByName, parts)
