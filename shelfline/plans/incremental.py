"""Loading the sales fact incrementally, one arrival batch at a time.

A batch is the set of raw sales recorded on one UTC date (``created_at``); NULL
arrival dates form a last batch.  A late row belongs to the date partition of its
sale, which may already exist.  Applying a batch writes new copies of exactly the
date partitions it touches (old rows of those dates plus the batch's rows) and
then commits, in one log append, the new partition locations together with a
record that the batch is applied.  Untouched partitions are never rewritten.

Valid sales of any date are stored; the reporting period of a run only decides which
date partitions it reads.

Re-applying a batch is harmless: rows are tagged with their batch, and a batch's
own earlier rows are replaced rather than added.  That is also how rows recorded
later on an applied date get in: each batch is logged with its number of raw rows,
and is applied again when there are more.  A stop before the commit
leaves the previous partitions in force; applied batches are skipped on rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators import facts as FT
from shelfline.operators import staging as S
from shelfline.plans.layers import Layers
from shelfline.session import shared_dir
from shelfline.sources import storage

NULL_BATCH = "none"


def _batch_key(day: dt.date | None) -> str:
    return day.isoformat() if day is not None else NULL_BATCH


def _batch_key_column() -> F.Column:
    """The batch of a raw row: its UTC arrival date as text, or the NULL batch."""
    return F.coalesce(F.date_format(F.to_date("created_at"), "yyyy-MM-dd"), F.lit(NULL_BATCH))


def _group_rows(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Raw rows of the given batches, read with one scan; the arrival-time range
    reaches the Parquet scan, and the exact batch list then selects the rows."""
    days = sorted(dt.date.fromisoformat(k) for k in keys if k != NULL_BATCH)
    created = F.col("created_at")
    cond = F.lit(False)
    if days:
        start = dt.datetime.combine(days[0], dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cond = (created >= F.lit(start)) & (created < F.lit(end)) & F.to_date(created).isin(days)
    if NULL_BATCH in keys:
        cond = cond | created.isNull()
    return raw.where(cond)


def _state(spark: SparkSession, root: str) -> tuple[dict[str, int | None], dict[str, str]]:
    """Rows applied of every batch and the current folder of every date partition.

    Only the newest log entry of each is read: one per arrival date and one per sale date.
    """
    applied, current = {}, {}
    for name, (path, rows) in storage.latest_versions(spark, root).items():
        kind, _, value = name.partition("=")
        if kind == "batch":
            applied[value] = rows
        elif kind == "date":
            current[value] = path
    return applied, current


def load_incrementally(spark: SparkSession, w: Layers, root: str, batches_per_write: int = 1) -> DataFrame:
    """Apply every pending batch in arrival order and return the loaded fact.

    batches_per_write  consecutive pending batches applied by one write (each is
                       still recorded as applied on its own); 1 applies them one
                       by one, larger values trade partition rewrites for fewer jobs.
    """
    raw = w.raw("sales_transactions")
    schema = FT.fact_sales(w.stg_sales, w.dim_customers, w.dim_products).withColumn("load_batch", F.lit("")).schema
    applied, current = _state(spark, root)
    # A batch is applied again, replacing its rows, once more rows have been recorded on its date.
    arrived = {r.batch: r["count"] for r in raw.groupBy(_batch_key_column().alias("batch")).count().collect()}
    pending = sorted((k for k, rows in arrived.items() if applied.get(k) != rows), key=lambda k: (k == NULL_BATCH, k))
    if pending:
        _apply(spark, w, root, raw, schema, pending, arrived, current, batches_per_write)
    start, end = w.cfg.start_date.isoformat(), w.cfg.end_date.isoformat()
    paths = [current[d] for d in sorted(current) if start <= d < end]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _apply(
    spark: SparkSession,
    w: Layers,
    root: str,
    raw: DataFrame,
    schema: StructType,
    pending: list[str],
    arrived: dict[str, int],
    current: dict[str, str],
    batches_per_write: int,
) -> None:
    """Write and commit the pending batches; ``current`` follows the date partitions."""
    # Dimension keys are built once per run and stored (a reliable checkpoint in the
    # shared folder), so every batch looks up the same keys without recomputing them.
    shared_dir(spark)
    dims = (
        w.dim_customers.select("customer_id", "customer_key", "is_current").checkpoint(),
        w.dim_products.select("product_id", "product_key", "is_current").checkpoint(),
    )
    def keyed(rows: DataFrame) -> DataFrame:
        return FT.sales_with_keys(S.valid_sales(rows), *dims)

    touched: dict[str, list[str]] = {}
    pairs = S.enrich_sales(_group_rows(raw, pending)).select(F.to_date("created_at").alias("b"), "transaction_date").distinct()
    for r in pairs.collect():
        touched.setdefault(_batch_key(r.b), []).append(r.transaction_date.isoformat())
    for start in range(0, len(pending), batches_per_write):
        group = pending[start : start + batches_per_write]
        dates = sorted({d for key in group for d in touched.get(key, [])})
        run_id = storage.new_run_id()
        entries: list[tuple[str, str, int | None]] = []
        if dates:
            new_rows = keyed(_group_rows(raw, group)).withColumn("load_batch", _batch_key_column())
            old_paths = [current[d] for d in dates if d in current]
            content = new_rows
            if old_paths:
                old = spark.read.schema(schema).parquet(*old_paths).where(~F.col("load_batch").isin(group))
                content = old.select(new_rows.columns).unionByName(new_rows)
            out = f"{root}/fct_sales/batch={group[0]}-{run_id}"
            (
                FT.unpack_sales(FT.pack_sales(content).hint("rebalance", "transaction_date"))
                .withColumn("partition_date", F.col("transaction_date"))
                .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
                .option("compression", "zstd")
                .partitionBy("partition_date")
                .parquet(out)
            )
            for d in dates:
                entries.append((f"date={d}", f"{out}/partition_date={d}", None))
                current[d] = f"{out}/partition_date={d}"
        entries += [(f"batch={key}", root, arrived[key]) for key in group]
        storage.commit(spark, root, entries, run_id)


def incremental_sales_load(spark: SparkSession, root: str, batches_per_write: int = 30) -> DataFrame:
    """Row count and net revenue per transaction date of the incrementally loaded fact.

    Replaying a whole history applies a month of daily arrival batches per write.
    """
    w = Layers(spark, root)
    fact = load_incrementally(spark, w, f"{w.output_root}/incremental", batches_per_write)
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue")
    )
