"""Session settings every job relies on, and the shared folder for its outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that make results repeatable (UTC clock) and let the adaptive planner
# coalesce small shuffles, convert small joins to broadcasts at run time and split
# skewed join partitions (the walk-in customer alone holds a tenth of all sales).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session (runtime-modifiable SQL settings only)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only when
    that setting is absent (a local session, as in tests) is a fresh local folder
    created and registered as the checkpoint folder for this session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfline-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")
