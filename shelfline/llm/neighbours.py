"""Walking through a table in the order of a long column, spread over many tasks."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F


def with_successors(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Deal rows out so that each task can see every row's successor in order of ``key``.

    The rows are cut into ``parts`` ranges of about equal size, several for each task.  The first row of each
    range is also sent to the end of the range before it (to the last range's end for the
    first of all).  Returns the columns of rows plus ``part`` and ``borrowed`` (true for
    these copies), sorted in each task by part, borrowed, key.  Rows with a NULL key are
    left out.  The driver only sees one key per range.
    """
    rows = rows.where(F.col(key).isNotNull())
    cuts = rows.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(cuts) > 2:
        number = Bucketizer(splits=cuts, inputCol="_at", outputCol="_part").transform
        ranged = lambda df: number(df.withColumn("_at", F.col(key).cast("double"))).withColumn("part", F.col("_part").cast("int")).drop("_at", "_part")
    else:
        ranged = lambda df: df.withColumn("part", F.lit(0))
    firsts = sorted(ranged(rows.select(key)).groupBy("part").agg(F.min(key).alias("first")).collect())
    lent = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    lent = rows.sparkSession.createDataFrame(lent, f"`{key}` {dict(rows.dtypes)[key]}, lent_to int")
    once = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    again = F.struct(F.col("lent_to").alias("part"), F.lit(True).alias("borrowed"))
    return (
        ranged(rows)
        .join(F.broadcast(lent), key, "left")
        .withColumn("place", F.explode(F.when(F.col("lent_to").isNull(), F.array(once)).otherwise(F.array(once, again))))
        .select(*rows.columns, "place.*")
        .repartition("part")
        .sortWithinPartitions("part", "borrowed", key)
    )
