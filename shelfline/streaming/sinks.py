"""An exactly-once sink for ``foreachBatch``.

Each micro-batch writes its output to a fresh folder and then commits it, with
its epoch id, to an append-only log.  If the query stops after writing but before
Spark records the epoch as done, the epoch is replayed with the same data and
committed again; readers take one commit per epoch (the newest), so no row is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources import storage


class EpochSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, epoch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write one epoch's outputs (table name -> rows) and commit them together."""
        run_id = f"epoch={epoch_id:012d}-{storage.new_run_id()}"
        entries = []
        for table, df in outputs.items():
            path = storage.version_path(self.root, table, run_id)
            df.write.mode("errorifexists").parquet(path)
            entries.append((table, path, None))
        storage.commit(self.spark, self.root, entries, run_id)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All committed epochs of a table, one attempt per epoch, with an ``epoch`` column."""
        log = storage.read_log(self.spark, self.root)
        empty = self.spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("bigint"))
        if log is None:
            return empty
        newest = Window.partitionBy("epoch").orderBy(F.desc("commit_seq"))
        rows = (
            log.where(F.col("table_name") == table)
            .withColumn("epoch", F.regexp_extract("run_id", r"^epoch=(\d+)-", 1).cast("bigint"))
            .withColumn("_r", F.row_number().over(newest))
            .where("_r = 1")
            .select("epoch", "path")
            .collect()
        )
        if not rows:
            return empty
        # One scan over every committed folder; each row's epoch comes from its file path.
        return self.spark.read.schema(schema).parquet(*[r.path for r in rows]).withColumn(
            "epoch", F.regexp_extract(F.col("_metadata.file_path"), r"epoch=(\d+)-", 1).cast("bigint")
        )


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From update-mode outputs of several epochs, keep each key's newest row."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return updates.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "epoch")
