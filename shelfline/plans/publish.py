"""Writing warehouse tables as committed versions, stamped with the run time.

A table is named ``layer/table`` and lies in that folder of its environment.  Every attempt
to write one is recorded in the environment's build log.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import RunConfig
from shelfline.operators.facts import unpack_sales, unpack_web_events
from shelfline.plans.layers import Layers
from shelfline.sources import storage

STAMP = "refreshed_at"
# Independent tables written at the same time.
PARALLEL_WRITES = 4
BUILD_LOG = "run_id string, layer string, table_name string, run_date date, started_at timestamp, seconds double, row_count long, error string"


@dataclass(frozen=True)
class Layout:
    """How a table is laid out on disk.

    partition_by  date column to partition by (facts)
    sort_within   clustering columns sorted within each date
    cluster_by    range-clustering columns for an unpartitioned table
    order_by      a total presentation order as (column, descending) pairs (small marts only)
    unpack        makes the table's rows after the shuffle by date (see ``storage.write_version``)
    """

    partition_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    order_by: tuple[tuple[str, bool], ...] = ()
    unpack: Callable[[DataFrame], DataFrame] | None = None

    def order_columns(self) -> list[Column]:
        return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in self.order_by]


FACT_SALES = Layout(partition_by=("transaction_date",), sort_within=("store_id", "customer_id"), unpack=unpack_sales)
FACT_WEB = Layout(partition_by=("event_date",), sort_within=("session_id", "event_type"), unpack=unpack_web_events)
FACT_INVENTORY = Layout(cluster_by=("store_id", "stock_status", "product_id"))
DAILY_SALES = Layout(order_by=(("transaction_date", True), ("store_id", False)))
PLAIN = Layout()


def write_table(
    df: DataFrame, root: str, name: str, run_id: str, cfg: RunConfig | None, layout: Layout = PLAIN
) -> tuple[str, int]:
    """Write one complete version of a table, stamped if ``cfg`` is given; returns (path, row_count).

    Nothing becomes visible to ``read_committed`` until ``storage.commit``.
    """
    stamp = lambda rows: rows.withColumn(STAMP, F.lit(cfg.run_ts)) if cfg else rows
    stamped = df if layout.unpack else stamp(df)
    if layout.order_by:
        stamped = stamped.orderBy(*layout.order_columns())
    return storage.write_version(
        stamped,
        root,
        name,
        run_id,
        partition_by=list(layout.partition_by) or None,
        sort_within=list(layout.sort_within) or None,
        cluster_by=list(layout.cluster_by) or None,
        unpack=(lambda rows: stamp(layout.unpack(rows))) if layout.unpack else None,
    )


def write_layer(
    w: Layers, layer: str, run_id: str, tables: dict[str, tuple[DataFrame, Layout]], stamped: bool = True
) -> list[tuple[str, str, int]]:
    """Write independent tables of one layer; returns (layer/table, path, row_count) of each.

    They run as concurrent Spark jobs (one driver thread each), so that small writes share
    the cluster instead of queueing behind each other.  The build log gets each table's
    build time and row count or its error.  The first error is raised once all have ended.
    """

    def build(name: str, df: DataFrame, layout: Layout) -> tuple[tuple | None, tuple, Exception | None]:
        started, clock = dt.datetime.now(dt.timezone.utc), time.monotonic()
        entry = error = None
        try:
            entry = (f"{layer}/{name}", *write_table(df, w.output_root, f"{layer}/{name}", run_id, w.cfg if stamped else None, layout))
        except Exception as e:
            error = e
        rows, message = (entry[2] if entry else None), (str(error) if error else None)
        return entry, (run_id, layer, name, w.cfg.as_of, started, time.monotonic() - clock, rows, message), error

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        ended = list(pool.map(build, tables, *zip(*tables.values())))
    log = w.spark.createDataFrame([record for _, record, _ in ended], BUILD_LOG)
    log.coalesce(1).write.mode("append").parquet(f"{w.output_root}/build_log")
    for _, _, error in ended:
        if error:
            raise error
    return [entry for entry, _, _ in ended]


def read_version(spark: SparkSession, path: str, schema, layout: Layout = PLAIN) -> DataFrame:
    """Read a written version back with its known schema and column order (stamp dropped)."""
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if layout.order_by:
        df = df.orderBy(*layout.order_columns())
    return df


def publish(
    spark: SparkSession, df: DataFrame, root: str, name: str, cfg: RunConfig, layout: Layout = PLAIN
) -> DataFrame:
    """Write and commit one table on its own and return its read-back contents."""
    run_id = storage.new_run_id()
    path, count = write_table(df, root, name, run_id, cfg, layout)
    storage.commit(spark, root, [(name, path, count)], run_id)
    return read_version(spark, path, (layout.unpack(df) if layout.unpack else df).schema, layout)


def manifest(spark: SparkSession, entries: list[tuple[str, str, int]], name_col: str = "table_name") -> DataFrame:
    """What was written, without the layers in the names."""
    return spark.createDataFrame(
        [(name.rpartition("/")[2], count) for name, _, count in entries], f"{name_col} string, row_count bigint"
    )
