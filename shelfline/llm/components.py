"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    links: two long columns, ``a`` and ``b``; direction, repeats and links of a node to
    itself do not matter, and links with a NULL end are ignored.  Returns ``node`` and
    ``root``, one row per node that has a link to another; no links give no rows.

    Each round every node points to its smallest neighbour, pointers are followed to
    their ends, and the ends become the nodes of the next round.  At least half of the
    nodes go in each round, so long chains need few rounds.  A node that many others
    point to is only ever the many side of a join, which the adaptive planner can split.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
        while True:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = stored(step.join(further, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
            step = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if found is None:
            found = step
        else:
            ends = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = stored(found.join(ends, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found
