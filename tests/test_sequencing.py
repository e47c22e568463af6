"""Numbering within groups slice by slice equals a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.sequencing import number_within_groups


def test_sliced_groups_number_like_a_window(spark):
    # Made-up events: one large NULL group, one large named group, several small ones, ties included.
    rows = [(None, i % 7, f"t{i % 3}") for i in range(60)]
    rows += [(None, None, k) for k in ("a", "a", None, "b")]
    rows += [("big", i % 5, "x") for i in range(40)]
    rows += [(f"s{i % 4}", i, None) for i in range(12)]
    df = spark.createDataFrame(rows, "g string, t int, k string").repartition(5)
    order = [F.col("t").asc_nulls_first(), F.col("k").asc_nulls_first()]
    got = number_within_groups(df, "g", [F.col("t"), F.when(F.col("t").isNull(), F.col("k"))], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "t", "k", "n").collect()), key=str) == sorted(
        map(tuple, want.select("g", "t", "k", "n").collect()), key=str
    )
    sizes = {r.g: (r.c, r.lo, r.hi) for r in got.groupBy("g").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi")).collect()}
    assert all(lo == 1 and hi == c for c, lo, hi in sizes.values())
