"""Scheduled rebuilds: the nightly warehouse build, the staging, warehouse and
mart refreshes, and the data-quality run.

Each writes complete new versions of its tables and commits them together in
one append to the commit log; a run that stops part-way commits nothing, so
readers keep seeing the previous complete build, and a rerun commits anew.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import dated
from shelfline.operators import marts as M
from shelfline.operators import operations as O
from shelfline.plans import checks as C
from shelfline.plans import publish as P
from shelfline.plans.layers import Layers
from shelfline.sources import storage

DIMENSIONS = ("dim_customers", "dim_products", "dim_stores", "dim_date")
FACT_LAYOUTS = {"fct_sales": P.FACT_SALES, "fct_inventory": P.FACT_INVENTORY, "fct_web_events": P.FACT_WEB}
# What a fact is written from, if not from itself.
PACKED = {"fct_sales": "packed_sales", "fct_web_events": "packed_web_events"}


def _write_warehouse(w: Layers, run_id: str) -> tuple[list[tuple[str, str, int]], dict[str, DataFrame]]:
    """Write dimensions and facts of one run.

    Facts and marts use the dimensions as written, so every key they hold is there even
    if a raw master changes meanwhile.  Facts are read back for the marts so their joins
    are computed once.
    """
    entries = P.write_layer(w, "warehouse", run_id, {name: (getattr(w, name), P.PLAIN) for name in DIMENSIONS})
    for name, (_, path, _) in zip(DIMENSIONS, entries):
        setattr(w, name, P.read_version(w.spark, path, getattr(w, name).schema))
    facts = P.write_layer(w, "warehouse", run_id, {name: (getattr(w, PACKED.get(name, name)), layout) for name, layout in FACT_LAYOUTS.items()})
    written = {name: P.read_version(w.spark, path, getattr(w, name).schema) for name, (_, path, _) in zip(FACT_LAYOUTS, facts)}
    return entries + facts, written


def _write_marts(w: Layers, run_id: str, facts: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    sales, web, inventory = facts["fct_sales"], facts["fct_web_events"], facts["fct_inventory"]
    profile = M.customer_purchase_profile(w.dim_customers, sales, w.cfg)
    marts = {
        "daily_sales_summary": (M.daily_sales_summary(sales), P.DAILY_SALES),
        "customer_analytics": (M.customer_analytics(profile, w.cfg), P.PLAIN),
        "inventory_performance": (
            M.inventory_performance(M.inventory_health(inventory, w.dim_products, M.trailing_sales(sales, w.cfg))),
            P.PLAIN,
        ),
        "campaign_performance": (
            M.campaign_performance(
                M.campaign_attribution(w.stg_campaigns, M.daily_web_traffic(web), M.daily_sales_totals(sales))
            ),
            P.PLAIN,
        ),
    }
    return P.write_layer(w, "marts", run_id, marts)


def _publish_staging(w: Layers) -> list[str]:
    views = w.staging_views()
    for name, df in views.items():
        storage.publish_view(df, name)
    return list(views)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild: staging views, dimensions, facts and the four stored marts.

    Returns the manifest (table_name, row_count) of the eleven written tables.
    """
    w = Layers(spark, root)
    _publish_staging(w)
    run_id = storage.new_run_id()
    entries, _ = _build(w, run_id)
    return P.manifest(spark, entries)


def _build(w: Layers, run_id: str) -> tuple[list[tuple[str, str, int]], dict[str, DataFrame]]:
    """Write and commit the eleven tables; returns their entries and the facts as written."""
    entries, facts = _write_warehouse(w, run_id)
    entries += _write_marts(w, run_id, facts)
    storage.commit(w.spark, w.output_root, entries, run_id)
    return entries, facts


def build_environment(spark: SparkSession, root: str, environment: str, run_date: dt.date) -> DataFrame:
    """Build and check one environment's warehouse as of a run date.

    Writes the eleven tables, then runs all 36 assertions on the raw tables and on what was
    written, and returns what the environment then holds of this run: a row for each table,
    with its rows counted anew.  Other environments aren't touched.
    """
    w = Layers(spark, root, dated(run_date), environment)
    run_id = storage.new_run_id()
    _, facts = _build(w, run_id)
    checks = C.all_checks(w, facts["fct_sales"])
    C.run_suite(spark, w, checks, run_id)
    check_names = {C.result_table(check.name): check.name for check in checks}
    tables = [r.table_name.split("/") for r in storage.of_run(spark, w.output_root, run_id).collect()]
    names = spark.createDataFrame([(layer, name, check_names.get(name, name)) for layer, name in tables], "layer string, folder string, table_name string")
    counts = storage.count_rows(spark, w.output_root, run_id).withColumnRenamed("table_name", "folder")
    return names.join(counts, ["layer", "folder"], "left").select(
        F.lit(environment).alias("environment"),
        "layer",
        "table_name",
        F.lit(run_date).alias("run_date"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
    )


def environment_builds(spark: SparkSession, root: str) -> DataFrame:
    """Production as of 2025-01-01 and, after it, development as of a month earlier."""
    production = build_environment(spark, root, "prod", dt.date(2025, 1, 1))
    return production.unionByName(build_environment(spark, root, "dev", dt.date(2024, 12, 1)))


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seven staging results as session views and report their row counts.

    Views store nothing: reading one re-reads the raw table.  The counts run as
    one job with one branch per view.
    """
    w = Layers(spark, root)
    names = _publish_staging(w)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild dimensions and facts together so that fact keys match dimension keys."""
    w = Layers(spark, root)
    run_id = storage.new_run_id()
    entries, _ = _write_warehouse(w, run_id)
    storage.commit(spark, w.output_root, entries, run_id)
    return P.manifest(spark, entries)


def marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four stored marts, each as a full replacement stamped with the run time.

    The campaign mart counts web events per day, for which staged events (the
    rows of the web fact) suffice.  Three marts read the sales fact, so it is written
    once for this run, outside the committed tables.
    """
    w = Layers(spark, root)
    run_id = storage.new_run_id()
    path, _ = P.write_table(w.fct_sales, w.output_root, "intermediate/fct_sales", run_id, w.cfg)
    sales = P.read_version(spark, path, w.fct_sales.schema)
    facts = {"fct_sales": sales, "fct_web_events": w.stg_web_events, "fct_inventory": w.fct_inventory}
    entries = _write_marts(w, run_id, facts)
    storage.commit(spark, w.output_root, entries, run_id)
    return P.manifest(spark, entries)


def data_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """All 36 assertions: violations stored per check, failure counts returned."""
    w = Layers(spark, root)
    return C.run_suite(spark, w, C.all_checks(w))


def row_count_drift(spark: SparkSession, root: str, threshold_pct: float = 20.0) -> DataFrame:
    """Each raw table's row count next to the previous run's, with large changes flagged.

    Counts come from Parquet footers.  This run's counts are committed afterwards
    so that the next run compares against them.
    """
    w = Layers(spark, root)
    log_root = f"{w.output_root}/row_counts"
    previous_entry = storage.latest_entry(spark, log_root, "counts")
    previous = spark.read.parquet(previous_entry.path) if previous_entry is not None else None
    tables = w.raw_tables()
    current = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()],
    )
    run_id = storage.new_run_id()
    path, count = storage.write_version(current, log_root, "counts", run_id)
    result = O.row_count_drift(spark.read.parquet(path), previous, threshold_pct)
    storage.commit(spark, log_root, [("counts", path, count)], run_id)
    return result
