"""Numbering rows within groups, some of which may be very large.

A window over a whole group sends it to one task.  Here groups are cut into slices that
follow one another in the order: each slice is numbered on its own, and the sizes of the
group's earlier slices are added.  Only slice sizes are ever gathered per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group: str, slices: list[Column], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group (NULLs form one group).

    slices  columns that never decrease along ``order`` (NULLs first)
    """
    keys = [f"_slice_{i}" for i in range(len(slices))]
    # Arrays make NULLs equal to each other in joins, and unequal to any value.
    sliced = df.withColumn("_group", F.array(group)).withColumns({k: F.array(s) for k, s in zip(keys, slices)})
    earlier = Window.partitionBy("_group").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_group", *keys).count().select("_group", *keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_group", *keys).orderBy(*order))
    return sliced.join(sizes, ["_group", *keys]).withColumn(name, (within + F.col("_before")).cast("bigint")).select(*df.columns, name)
