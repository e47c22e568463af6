"""The nightly build: committed tables read back, facts are partitioned, and a build
stopped part-way leaves the previous complete build in force."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from shelfline.config import dated
from shelfline.plans import builds
from shelfline.plans import publish as P
from shelfline.plans.layers import RAW_TABLES, Layers
from shelfline.sources import storage


def test_build_commits_all_tables_and_survives_a_stop(spark, tiny, monkeypatch):
    w = Layers(spark, tiny)
    target = w.output_root
    manifest = {r.table_name: r.row_count for r in builds.warehouse_build(spark, tiny).collect()}
    committed = storage.latest_versions(spark, target)
    for name, count in manifest.items():
        path, rows = committed.get(f"warehouse/{name}") or committed[f"marts/{name}"]
        assert spark.read.parquet(path).count() == count == rows
    fact_dirs = os.listdir(committed["warehouse/fct_sales"][0].removeprefix("file:"))
    assert any(d.startswith("transaction_date=") for d in fact_dirs)
    assert "refreshed_at" in spark.read.parquet(committed["marts/customer_analytics"][0]).columns

    real_write = P.write_table

    def failing_write(df, root, name, *args, **kwargs):
        if name == "marts/campaign_performance":
            raise RuntimeError("stopped part-way")  # made-up failure for the test
        return real_write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(P, "write_table", failing_write)
    with pytest.raises(RuntimeError):
        builds.warehouse_build(spark, tiny)
    assert storage.latest_versions(spark, target) == committed
    last = spark.read.parquet(f"{target}/build_log").where("error IS NOT NULL").collect()
    assert [(r.layer, r.table_name, r.error) for r in last] == [("marts", "campaign_performance", "stopped part-way")]


def test_facts_use_the_dimensions_just_written(spark, tiny, tmp_path, monkeypatch):
    for name in RAW_TABLES:
        shutil.copyfile(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    w = Layers(spark, str(tmp_path))
    real_write = P.write_layer

    def write_then_change_master(layers, layer, run_id, tables):
        entries = real_write(layers, layer, run_id, tables)
        if "dim_customers" in tables:
            # Made-up change: the customer master is emptied between the two writes.
            master = tmp_path / "customers.parquet"
            pq.write_table(pq.read_table(master).slice(0, 0), master)
        return entries

    monkeypatch.setattr(P, "write_layer", write_then_change_master)
    entries, facts = builds._write_warehouse(w, storage.new_run_id())
    customers = spark.read.parquet({name: path for name, path, _ in entries}["warehouse/dim_customers"])
    keys = facts["fct_sales"].where("customer_key IS NOT NULL").select("customer_key")
    assert not keys.isEmpty()
    assert keys.join(customers, "customer_key", "left_anti").isEmpty()


def test_namespaces_keep_outputs_apart(spark, tiny):
    production = Layers(spark, tiny).output_root
    spark.conf.set("spark.shelfline.namespace", "dev")
    try:
        assert Layers(spark, tiny).output_root != production
    finally:
        spark.conf.unset("spark.shelfline.namespace")


def test_environments_have_their_own_run_date_and_tables(spark, tiny):
    made = {(r.environment, r.layer, r.table_name): r for r in builds.environment_builds(spark, tiny).collect()}
    assert len(made) == 94 and {r.run_date for r in made.values() if r.environment == "dev"} == {dt.date(2024, 12, 1)}
    for environment, run_date in (("prod", dt.date(2025, 1, 1)), ("dev", dt.date(2024, 12, 1))):
        w = Layers(spark, tiny, dated(run_date), environment)
        rows = lambda layer, name: made[environment, layer, name].row_count
        assert rows("warehouse", "fct_sales") == w.stg_sales.count() and rows("warehouse", "dim_date") == 1095
        assert rows("test_results", "positive_revenue:fct_sales") == w.stg_sales.where("net_revenue <= 0").count()
        assert rows("test_results", "not_null:dim_customers.customer_key") == 0
        stored = storage.read_committed(spark, w.output_root, "warehouse/fct_sales")
        assert stored.count() == rows("warehouse", "fct_sales") and stored.where("refreshed_at > transaction_timestamp").count() == stored.count()
        log = spark.read.parquet(f"{w.output_root}/build_log").where(f"run_date = '{run_date}' AND error IS NULL")
        assert {r.layer for r in log.collect()} == {"warehouse", "marts", "test_results"} and log.where("seconds > 0").count() == log.count()
