"""Incremental and streaming loads on small made-up feeds: restarts, reruns and late rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.config import dated
from shelfline.operators import staging as S
from shelfline.plans import incremental
from shelfline.plans.layers import Layers
from shelfline.sources import storage
from shelfline.sources.schemas import RAW_SCHEMAS
from shelfline.streaming import jobs as streams

UTC = dt.timezone.utc


def made_up_tables(spark, root, sales_rows):
    """Write made-up raw tables (a few customers and products, the given sales)."""
    customers = [("C1", "a@b.test", "0812345678", "Premium", "Gold", dt.date(2020, 1, 1), None, None),
                 ("C2", None, None, "Regular", None, None, None, None)]
    products = [("P1", "S1", "Rice", "Grains", "x", "b", Decimal("10.00"), Decimal("15.00"), None, None)]
    spark.createDataFrame(customers, RAW_SCHEMAS["customers"]).write.parquet(f"{root}/customers.parquet")
    spark.createDataFrame(products, RAW_SCHEMAS["products"]).write.parquet(f"{root}/products.parquet")
    spark.createDataFrame(sales_rows, RAW_SCHEMAS["sales_transactions"]).write.parquet(f"{root}/sales_transactions.parquet")


def sale(tid, sold, recorded, qty=1, customer="C1", store="STR001"):
    return (tid, customer, store, "P1", qty, Decimal("15.00"), Decimal(15 * qty), Decimal("1.00"), "Cash", sold, recorded)


def t(day, hour=10):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


SALES = [
    sale("a", t(1), t(1, 11)),
    sale("b", t(1), t(3)),            # late: lands in an existing partition
    sale("b", t(1), t(3)),            # re-sent copy
    sale("c", t(2), t(2, 12), qty=2),
    sale("d", t(3), t(3, 13), customer=None),
    sale("e", t(3), t(5)),            # late by two days
    sale("f", t(4), None),            # no arrival date: last batch
    sale("g", t(4), t(4), qty=0),     # rejected by staging
]


def test_incremental_load_equals_full_build_and_reruns_cleanly(spark):
    root = tempfile.mkdtemp(prefix="shelfline-inc-")
    made_up_tables(spark, root, SALES)
    w = Layers(spark, root)
    target = f"{root}/out"
    fact = incremental.load_incrementally(spark, w, target, batches_per_write=1)
    full = w.fct_sales
    cols = full.columns
    assert sorted(map(tuple, fact.select(*cols).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    batches = {r.table_name for r in storage.read_log(spark, target).collect() if r.table_name.startswith("batch=")}
    assert len(batches) == 6  # five arrival days and the NULL arrival batch
    again = incremental.load_incrementally(spark, w, target, batches_per_write=2)
    assert again.count() == full.count()


def test_rows_recorded_later_on_an_applied_date_are_loaded(spark):
    root = tempfile.mkdtemp(prefix="shelfline-inc-")
    made_up_tables(spark, root, SALES)
    incremental.load_incrementally(spark, Layers(spark, root), f"{root}/out")
    later = [sale("h", t(1), t(3, 18)), sale("i", t(9), t(3, 19))]
    spark.createDataFrame(later, RAW_SCHEMAS["sales_transactions"]).write.mode("append").parquet(f"{root}/sales_transactions.parquet")
    w = Layers(spark, root)
    loaded = incremental.load_incrementally(spark, w, f"{root}/out")
    columns = w.fct_sales.columns
    assert sorted(map(tuple, loaded.select(*columns).collect()), key=str) == sorted(map(tuple, w.fct_sales.collect()), key=str)
    assert {"h", "i"} <= {r.transaction_id for r in loaded.collect()}


def test_streams_survive_restart_and_count_late_rows(spark):
    root = tempfile.mkdtemp(prefix="shelfline-stream-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    # The feed arrives as several files; a restart then sees the rest.
    first, second = SALES[:4], SALES[4:]
    spark.createDataFrame(first, RAW_SCHEMAS["sales_transactions"]).coalesce(1).write.parquet(f"{feed}/part1")
    checkpoint, sink_root = f"{root}/ck", f"{root}/sink"
    from shelfline.streaming.sinks import EpochSink, latest_per_key

    def run():
        src = spark.readStream.schema(RAW_SCHEMAS["sales_transactions"]).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
        agg = streams.daily_store_sales_stream(src)
        sink = EpochSink(spark, sink_root)
        q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, e: sink.write(e, {"daily": df})).trigger(availableNow=True).start())
        q.awaitTermination()
        return latest_per_key(sink.read("daily", agg.schema), ["transaction_date", "store_id"])

    run()
    spark.createDataFrame(second, RAW_SCHEMAS["sales_transactions"]).coalesce(1).write.parquet(f"{feed}/part2")
    result = run()
    run()  # nothing new: nothing changes
    batch = (
        S.stage_sales(spark.createDataFrame(SALES, RAW_SCHEMAS["sales_transactions"]))
        .groupBy("transaction_date", "store_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items"), F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"))
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_uncommitted_versions_stay_invisible(spark):
    root = tempfile.mkdtemp(prefix="shelfline-store-")
    df = spark.range(5).withColumnRenamed("id", "x")
    run1 = storage.new_run_id()
    path1, n1 = storage.write_version(df, root, "t", run1)
    storage.commit(spark, root, [("t", path1, n1)], run1)
    storage.write_version(df.union(df), root, "t", storage.new_run_id())  # written, never committed
    assert storage.read_committed(spark, root, "t").count() == 5 == n1


def test_validation_stream_writes_each_row_once_across_reruns(spark, tiny):
    total = Layers(spark, tiny).raw("sales_transactions").count()
    first = streams.stream_sales_validation(spark, tiny)
    assert first.count() == total
    again = streams.stream_sales_validation(spark, tiny)  # resumes: nothing new arrives
    assert again.count() == total
    staged = Layers(spark, tiny).stg_sales.count()
    assert again.where("reject_reason IS NULL").count() == staged


def test_traffic_stream_counts_late_and_null_time_events_across_restarts(spark):
    from shelfline.operators import marts as M
    from shelfline.streaming.sinks import EpochSink, latest_per_key

    root = tempfile.mkdtemp(prefix="shelfline-traffic-")
    feed = os.path.join(root, "feed")

    def ev(session, kind, when):
        return (session, None, None, kind, "/", when)

    # Made-up clickstream, including a late event, a NULL session and a NULL time.
    first = [ev("s1", "page_view", t(1)), ev("s1", "add_to_cart", t(1, 11)), ev(None, "page_view", t(1)),
             ev("s2", "product_view", t(2)), ev("s2", "product_view", t(2))]
    second = [ev("s3", "page_view", None), ev("s1", "page_view", t(1, 20)), ev("s4", "search", t(3))]
    schema = RAW_SCHEMAS["web_events"]
    checkpoint, sink_root = f"{root}/ck", f"{root}/sink"

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
        per = streams.session_day_stream(src)
        sink = EpochSink(spark, sink_root)
        q = (per.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, e: sink.write(e, {"session_days": df})).trigger(availableNow=True).start())
        q.awaitTermination()
        cur = latest_per_key(sink.read("session_days", per.schema), ["event_date", "session_id"])
        return cur.groupBy("event_date").agg(
            F.sum("events").alias("total_events"), F.count("session_id").alias("unique_visitors"),
            F.sum("page_views").alias("page_views"), F.sum("product_views").alias("product_views"),
            F.sum("cart_events").alias("cart_events"))

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{feed}/part1")
    run()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{feed}/part2")
    run()
    result = run()
    batch = M.daily_web_traffic(S.stage_web_events(spark.createDataFrame(first + second, schema)))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_a_later_run_date_brings_in_what_an_earlier_run_left_out(spark):
    """Both loads and the validation, as of two dates, equal what a full build gives then."""
    root = tempfile.mkdtemp(prefix="shelfline-dates-")
    undated = list(sale("n", t(1), t(1)))
    undated[9] = None
    made_up_tables(spark, root, [*SALES, tuple(undated)])
    try:
        for day in ("2024-03-03", "2024-03-05", "2024-03-02"):
            spark.conf.set("spark.shelfline.as_of", day)
            staged = Layers(spark, root, dated(dt.date.fromisoformat(day))).stg_sales
            ids = sorted(r.transaction_id for r in staged.collect())
            loaded = {r.transaction_date: r.row_count for r in incremental.incremental_sales_load(spark, root).collect()}
            assert loaded == {r.transaction_date: r["count"] for r in staged.groupBy("transaction_date").count().collect()}
            assert sum(r.lines for r in streams.stream_daily_store_sales(spark, root).collect()) == len(ids)
            reasons = streams.stream_sales_validation(spark, root).collect()
            assert sorted(r.transaction_id for r in reasons if r.reject_reason is None) == ids and len(reasons) == 9
            assert {r.transaction_id: r.reject_reason for r in reasons}["n"] == "missing_timestamp"
    finally:
        spark.conf.unset("spark.shelfline.as_of")
