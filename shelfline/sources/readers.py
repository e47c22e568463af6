"""Scanning the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a folder holding one ``<name>.parquet`` each."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema.

    Stating the schema avoids inference and lets Catalyst prune columns and push
    filters into the Parquet scan.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_glob(root: str, name: str) -> str:
    """A path glob matching exactly the raw table's file, for Spark's file stream
    source (which watches folders or globs, not a bare file)."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"
