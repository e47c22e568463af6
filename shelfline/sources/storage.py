"""Versioned, append-only table storage.

Jobs never edit or delete what an earlier run wrote.  Each run writes complete
new folders (``.../run=<id>``) and then appends one row per table to a small
commit log.  Readers resolve each table to its newest committed folder, so a run
that stops part-way leaves nothing visible, and a rerun simply commits a newer
version.  The log holds one row per table per run, so it stays tiny.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("run_id", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("commit_seq", LongType(), False),
    ]
)


def new_run_id() -> str:
    """A sortable, unique id for one attempt of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table_name: str, run_id: str) -> str:
    return f"{root}/{table_name}/run={run_id}"


def commit(spark: SparkSession, root: str, entries: list[tuple[str, str, int | None]], run_id: str) -> None:
    """Append (table_name, path, row_count) entries for one run to the commit log.

    The append is a single Spark write job, so all entries of a run become
    visible together.
    """
    now = dt.datetime.now(dt.timezone.utc)
    seq = time.time_ns()
    rows = [(name, path, count, run_id, now, seq) for name, path, count in entries]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def latest_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, int | None]]:
    """Newest committed (path, row_count) of every table under ``root``.

    Only the log is read (one row per table per run), never the tables.
    """
    log = read_log(spark, root)
    if log is None:
        return {}
    newest = Window.partitionBy("table_name").orderBy(F.desc("commit_seq"), F.desc("run_id"))
    rows = (
        log.withColumn("rank", F.row_number().over(newest))
        .where("rank = 1")
        .select("table_name", "path", "row_count")
        .collect()
    )
    return {r.table_name: (r.path, r.row_count) for r in rows}


def of_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The commit-log rows of one run."""
    return read_log(spark, root).where(F.col("run_id") == run_id)


def count_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Count the rows that tables named ``layer/table`` hold of one run: layer, table_name, row_count.

    One scan without columns covers all tables, and empty ones have no row.  Rows are
    counted by file first, so that each path is taken apart once instead of once per row.
    """
    paths = [r.path for r in of_run(spark, root, run_id).collect()]
    files = spark.read.schema(StructType([])).option("recursiveFileLookup", True).parquet(*paths)
    by_file = files.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    part = lambda i: F.regexp_extract("path", "([^/]+)/([^/]+)/run=", i)
    return by_file.groupBy(part(1).alias("layer"), part(2).alias("table_name")).agg(F.sum("rows").alias("row_count"))


def latest_entry(spark: SparkSession, root: str, table_name: str):
    """The newest commit-log row of one table, or None."""
    log = read_log(spark, root)
    if log is None:
        return None
    rows = log.where(F.col("table_name") == table_name).orderBy(F.desc("commit_seq"), F.desc("run_id")).limit(1).collect()
    return rows[0] if rows else None


def read_committed(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read the newest committed version of a table."""
    versions = latest_versions(spark, root)
    if table_name not in versions:
        raise FileNotFoundError(f"no committed version of {table_name} under {root}")
    return spark.read.parquet(versions[table_name][0])


def write_version(
    df: DataFrame,
    root: str,
    table_name: str,
    run_id: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    cluster_by: list[str] | None = None,
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[str, int]:
    """Write one complete version of a table and return (path, row_count).

    partition_by  date columns: a rebalance on the date lets the adaptive planner
                  give each day its own write task, split an oversized day over
                  several tasks (and files) and merge small days, without a
                  sampling pass; rows are then sorted by date and clustering columns.
    cluster_by    without partitioning: range-partition on these columns so that
                  files hold disjoint, sorted key ranges (min/max statistics then
                  let readers skip files).  The number of ranges is the session's
                  shuffle partition count, the knob a deployment sizes to its data.
    unpack        makes the table's rows of those of ``df`` once these are shuffled, so that
                  columns which follow from others don't travel.
    Files are compressed with zstd, which unlike Spark's default halves hex keys.
    Task outputs are committed in place (committer algorithm 2): visibility is
    governed by the commit log, not by the write job's final rename.  The row
    count is observed while writing (no second pass over the data).
    """
    path = version_path(root, table_name, run_id)
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows are counted before they are sorted: the writer would sort them by date once more otherwise.
    observation = Observation(f"rows_{table_name}_{run_id}")
    count = lambda rows: rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        writer_df = count(df.hint("rebalance", *partition_by)).sortWithinPartitions(*(partition_by + (sort_within or [])))
        writer_df = unpack(writer_df) if unpack else writer_df
    elif cluster_by:
        writer_df = count(df.repartitionByRange(tasks, *[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by))
    else:
        writer_df = count(df)
    writer = writer_df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path, int(observation.get["rows"])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result as a session view without storing a copy of it."""
    df.createOrReplaceTempView(name)
    return df
