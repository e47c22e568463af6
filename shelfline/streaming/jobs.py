"""Streaming jobs: daily store sales, daily web traffic and sales validation.

Raw files are read with Spark's file stream source.  Progress (source offsets and aggregation state)
lives in a checkpoint folder under the session's shared folder, so a restart
resumes where the previous run stopped.  Each job runs until the available input
is processed (``availableNow``) and returns the maintained result.

No watermark is set: late rows must never be dropped, and the state kept is
bounded by the result itself (one entry per day and store; per day and session
for traffic, the minimum an exact distinct count needs).

A stream reads each file once, so it keeps sales of all dates, and the reporting period
is applied to its result: a run as of a later date then shows what earlier ones left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DEFAULT, RunConfig
from shelfline.operators import staging as S
from shelfline.plans.layers import Layers
from shelfline.sources.readers import stream_glob
from shelfline.sources.schemas import RAW_SCHEMAS
from shelfline.streaming.sinks import EpochSink, latest_per_key


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .parquet(stream_glob(root, name))
    )


def _run(query_df: DataFrame, mode: str, handler, checkpoint: str) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def daily_store_sales_stream(source: DataFrame) -> DataFrame:
    """Running lines, items and net revenue per (transaction_date, store_id) of valid sales of any date."""
    return (
        S.enrich_sales(source)
        .groupBy("transaction_date", "store_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("items"),
            F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
        )
    )


def stream_daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per store maintained from the sales feed; late rows update their day."""
    w = Layers(spark, root)
    out = f"{w.output_root}/streams/daily_store_sales"
    sink = EpochSink(spark, f"{out}/sink")
    agg = daily_store_sales_stream(read_stream(spark, root, "sales_transactions"))
    _run(agg, "update", lambda df, epoch: sink.write(epoch, {"daily_store_sales": df}), f"{out}/checkpoint")
    day = F.col("transaction_date")
    in_period = (day >= F.lit(w.cfg.start_date)) & (day < F.lit(w.cfg.end_date))
    return latest_per_key(sink.read("daily_store_sales", agg.schema).where(in_period), ["transaction_date", "store_id"])


def session_day_stream(source: DataFrame) -> DataFrame:
    """Running event counts per (UTC event date, session id)."""
    et = F.col("event_type")
    return source.groupBy(F.to_date("timestamp").alias("event_date"), "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(et == "page_view", 1)).alias("page_views"),
        F.count(F.when(et == "product_view", 1)).alias("product_views"),
        F.count(F.when(et == "add_to_cart", 1)).alias("cart_events"),
    )


def stream_daily_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic maintained from the clickstream; late events update their day.

    The stream keeps per-(day, session) counts; the daily figures sum them, and a
    day's distinct visitors are its non-NULL sessions.
    """
    w = Layers(spark, root)
    out = f"{w.output_root}/streams/daily_web_traffic"
    sink = EpochSink(spark, f"{out}/sink")
    per_session = session_day_stream(read_stream(spark, root, "web_events"))
    _run(per_session, "update", lambda df, epoch: sink.write(epoch, {"session_days": df}), f"{out}/checkpoint")
    current = latest_per_key(sink.read("session_days", per_session.schema), ["event_date", "session_id"])
    return current.groupBy("event_date").agg(
        F.sum("events").alias("total_events"),
        F.count("session_id").alias("unique_visitors"),
        F.sum("page_views").alias("page_views"),
        F.sum("product_views").alias("product_views"),
        F.sum("cart_events").alias("cart_events"),
    )


def reject_reason(cfg: RunConfig = DEFAULT) -> F.Column:
    """Why a raw sale is not staged (first match), or NULL for a valid row."""
    ts, qty, amount = F.col("transaction_timestamp"), F.col("quantity"), F.col("total_amount")
    return (
        F.when(ts.isNull(), "missing_timestamp")
        .when((ts < F.lit(cfg.start_ts)) | (ts >= F.lit(cfg.end_ts)), "out_of_period")
        .when(qty.isNull() | (qty <= 0), "bad_quantity")
        .when(amount.isNull() | (amount <= 0), "bad_amount")
    )


def stream_sales_validation(spark: SparkSession, root: str) -> DataFrame:
    """Route every incoming sale: valid rows to the staged table, the rest to quarantine.

    Whether a sale is inside the reporting period depends on the run date, so that reason
    is found when the tables are read; staged rows outside the period have it too.
    """
    w = Layers(spark, root)
    out = f"{w.output_root}/streams/sales_validation"
    sink = EpochSink(spark, f"{out}/sink")
    schema = RAW_SCHEMAS["sales_transactions"]

    def route(batch: DataFrame, epoch: int) -> None:
        valid = F.col("transaction_timestamp").isNotNull() & (F.col("quantity") > 0) & (F.col("total_amount") > 0)
        sink.write(epoch, {"staged_sales": S.enrich_sales(batch), "quarantine": batch.where(~F.coalesce(valid, F.lit(False)))})

    _run(read_stream(spark, root, "sales_transactions"), "append", route, f"{out}/checkpoint")
    routed = sink.read("staged_sales", schema).unionByName(sink.read("quarantine", schema))
    return routed.select("transaction_id", "created_at", reject_reason(w.cfg).alias("reject_reason"))
