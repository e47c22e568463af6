"""Invariants over the sample tables: row counts kept, totals preserved, sequences
dense, histories non-overlapping."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators import history as H
from shelfline.operators import marts as M
from shelfline.plans.layers import Layers
from shelfline.sources.schemas import CUSTOMER_ATTRIBUTES


def test_facts_keep_staging_rows_and_marts_keep_revenue(spark, sf001):
    w = Layers(spark, sf001)
    assert w.fct_sales.count() == w.stg_sales.count()
    assert w.fct_inventory.count() == w.stg_inventory.count()
    assert w.fct_web_events.count() == w.stg_web_events.count()
    fact_total = w.fct_sales.agg(F.sum("net_revenue")).first()[0]
    mart_total = M.daily_sales_summary(w.fct_sales).agg(F.sum("net_revenue")).first()[0]
    assert mart_total == fact_total


def test_event_sequence_is_dense_per_session(spark, sf001):
    w = Layers(spark, sf001)
    per = w.fct_web_events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_sequence").alias("lo"),
        F.max("event_sequence").alias("hi"), F.countDistinct("event_sequence").alias("d"),
    )
    assert per.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_histories_have_one_open_row_and_no_overlaps(spark, sf001):
    loads = Layers(spark, sf001).raw("customer_loads")
    for version in ("created_at", "updated_at"):
        hist = H.scd2_replay(loads, "customer_id", version, CUSTOMER_ATTRIBUTES)
        assert hist.where("valid_to IS NULL").count() == hist.select("customer_id").distinct().count()
        nxt = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
        gaps = hist.withColumn("next_from", nxt).where(
            "(next_from IS NOT NULL AND valid_to != next_from) OR valid_to <= valid_from"
        )
        assert gaps.count() == 0
