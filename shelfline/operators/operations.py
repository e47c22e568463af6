"""Operational checks on the raw tables: orphan ids, freshness and row-count drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig

# (child table, id column, parent table): foreign ids that should name a master row.
RELATIONS = (
    ("sales_transactions", "customer_id", "customers"),
    ("sales_transactions", "product_id", "products"),
    ("sales_transactions", "store_id", "stores"),
    ("inventory_levels", "product_id", "products"),
    ("inventory_levels", "store_id", "stores"),
    ("supply_orders", "product_id", "products"),
    ("web_events", "customer_id", "customers"),
    ("web_events", "product_id", "products"),
)

# (table, column) whose newest value tells how fresh a raw table is.
FRESHNESS_COLUMNS = (
    ("sales_transactions", "created_at"),
    ("customers", "updated_at"),
    ("products", "updated_at"),
    ("inventory_levels", "snapshot_timestamp"),
    ("web_events", "timestamp"),
)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child ids that match no parent id, with their ``rows``.

    Rows are counted per id first, so an id that many rows share is one row of the join.
    """
    ids = parent.select(F.col(parent_column).alias(column))
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(ids, column, "left_anti")


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relation 'child.column->parent' with its orphan row count."""
    parts = []
    for child, column, parent in RELATIONS:
        name = f"{child}.{column}->{parent}"
        counted = orphan_rows(tables[child].select(column), column, tables[parent], column).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows")
        )
        parts.append(counted.select(F.lit(name).alias("relation"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def freshness(tables: dict[str, DataFrame], cfg: RunConfig = DEFAULT) -> DataFrame:
    """Newest record time of each raw table and its age in hours at the run time."""
    run_micros = F.unix_micros(F.lit(cfg.run_ts))
    parts = []
    for name, column in FRESHNESS_COLUMNS:
        latest = tables[name].agg(F.max(column).alias("latest_at"))
        parts.append(
            latest.select(
                F.lit(name).alias("table_name"),
                "latest_at",
                ((run_micros - F.unix_micros("latest_at")).cast("double") / 3.6e9).alias("age_hours"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def row_count_drift(current: DataFrame, previous: DataFrame | None, threshold_pct: float = 20.0) -> DataFrame:
    """Compare (table_name, row_count) with the previous run's counts.

    change_pct is the relative change in percent (NULL without a previous count);
    flagged is true when its size exceeds ``threshold_pct`` or a table appears
    or disappears.
    """
    prev = (
        previous.select("table_name", F.col("row_count").alias("previous_row_count"))
        if previous is not None
        else current.select("table_name", F.lit(None).cast("bigint").alias("previous_row_count")).limit(0)
    )
    j = current.join(prev, "table_name", "full")
    change = F.when(
        F.col("previous_row_count") > 0,
        (F.col("row_count") - F.col("previous_row_count")).cast("double") * 100.0 / F.col("previous_row_count"),
    )
    return j.select(
        "table_name",
        "row_count",
        "previous_row_count",
        change.alias("change_pct"),
        (
            F.coalesce(F.abs(change) > threshold_pct, F.lit(False))
            | (F.col("previous_row_count").isNull() & (previous is not None))
            | F.col("row_count").isNull()
        ).alias("flagged"),
    )


def unmatched_store_ids(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each non-NULL sales store id that names no store exactly, with its row count and
    whether trimming and upper-casing it would name one (a fix-list for the feed).

    Ids are first counted per raw value (one row per distinct id), so the joins with
    the store list see the distinct ids only.
    """
    store_ids = stores.select(F.col("store_id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    counted = sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"))
    unmatched = counted.join(store_ids, counted["store_id"] == store_ids["_sid"], "left_anti")
    normalized = unmatched.withColumn("normalized_id", F.upper(F.trim("store_id")))
    fixable = normalized.join(store_ids, normalized["normalized_id"] == store_ids["_sid"], "left")
    return fixable.select(
        "store_id", "normalized_id", F.col("_sid").isNotNull().alias("matches_after_normalizing"), "rows"
    )
