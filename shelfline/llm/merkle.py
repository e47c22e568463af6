"""Merkle trees over a dataset's rows: a digest for each group and for all, and a proof for each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfline.llm.common import without, written

# A level has a row per node: ``tree``, place ``at`` in it from 0, ``digest``, ``size`` (nodes
# in the tree's level) and ``run``, the digests of the nodes below as one text.
DIGEST_CHARS = 64


def hashed(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: each as its number of UTF-8 bytes, a colon and the value; a NULL as ``-``.

    The lengths keep values apart, so rows that differ have different inputs.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def placed(rows: DataFrame, group: str | None, order: Sequence[str]) -> DataFrame:
    """Add ``tree`` (a number for each group, in order of groups, NULL first), ``at`` and ``size`` of the group.

    Rows are sorted across tasks, written, and numbered within the groups from how many
    rows each file holds of them, so that no group has to fit in one task.
    """
    keys = [F.col(c).asc_nulls_first() for c in ([group] if group else []) + list(order)]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()))
    # The task's number is in the upper bits of the row's.
    own = F.array(group).alias("_group") if group else F.array(F.lit(0)).alias("_group")
    ranged = ranged.select("*", own, F.shiftright("_row", 33).alias("_part"))
    counts = ranged.groupBy("_group", "_part").agg(F.count("*").alias("n"), F.min("_row").alias("first"))
    of_group = Window.partitionBy("_group")
    earlier = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_group",
        "_part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(of_group).alias("tree"),
        F.sum("n").over(of_group).alias("size"),
    )
    return ranged.join(starts, ["_group", "_part"]).withColumn("at", F.col("_row") + F.col("shift")).drop("_group", "_part", "_row", "shift")


def parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The next level: each run of ``fan_out`` neighbours becomes the digest of their digests.

    Every node computes the place of its sibling in slot zero (with two to a run, that is
    its own place XOR 1) and is joined with that sibling, which emits the parent.  A node
    that is alone in its tree is carried up as it is.
    """
    slot = F.col("at") % fan_out
    zero = nodes.where((slot == 0) & (F.col("size") > 1)).select("tree", F.col("at").alias("first"), "digest", "size")
    others = nodes.where(slot != 0).select("tree", (F.col("at") - slot).alias("first"), slot.alias("slot"), F.col("digest").alias("sibling"))
    runs = zero.join(others, ["tree", "first"], "left").groupBy("tree", "first", "digest", "size").agg(F.array_sort(F.collect_list(F.struct("slot", "sibling"))).alias("siblings"))
    run = F.concat("digest", F.array_join(F.transform("siblings", lambda s: s["sibling"]), ""))
    made = runs.select("tree", (F.col("first") / fan_out).cast("long").alias("at"), run.alias("run"), F.ceil(F.col("size") / fan_out).alias("size"))
    alone = nodes.where("size = 1").select("tree", "at", "digest", "size", F.lit(None).cast("string").alias("run"))
    return made.select("tree", "at", hashed(F.col("run")).alias("digest"), "size", "run").unionByName(alone)


def levels(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """The nodes and all levels above them, up to where every tree has one node."""
    found = [nodes.withColumn("run", F.lit(None).cast("string"))]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(written(parents(found[-1], fan_out)))
        most = -(-most // fan_out)
    return found


def handed_down(found: list[DataFrame], fan_out: int) -> DataFrame:
    """Give the nodes of the lowest level their ``path``, from that of the highest level.

    A step of the path has the digests ``before`` and ``after`` the node in its run.  What
    else the highest level carries in ``above`` goes down unchanged.
    """
    parent = found[-1]
    for nodes in reversed(found[:-1]):
        start = (F.col("at") % fan_out).cast("int") * DIGEST_CHARS
        step = F.struct(F.left("_run", start).alias("before"), F.substr("_run", start + DIGEST_CHARS + 1).alias("after"))
        path = F.when(F.col("_run").isNull(), F.col("_path")).otherwise(F.concat(F.array(step), "_path"))
        parent = parent.select("tree", F.col("at").alias("_up"), F.col("run").alias("_run"), F.col("path").alias("_path"), "above")
        joined = nodes.withColumn("_up", F.floor(F.col("at") / fan_out)).join(parent, ["tree", "_up"])
        parent = joined.select(*nodes.columns, path.alias("path"), "above")
    return parent


def proofs(leaves: DataFrame, key: str, group: str, fan_out: int = 16) -> DataFrame:
    """Build a tree for each group and one over the groups, and prove every row's place in them.

    leaves: ``leaf`` (a digest as hex digits), ``key``, ``group`` and any other columns.  The
    rows of a group stand in order of key, then leaf, and groups in byte order, NULL first.
    Returns the columns of leaves with ``subroot`` (the group's digest), ``root`` and
    ``path``: for each level up to the root the siblings' digests ``before`` and ``after``.
    These replace given columns of the same names.

    NULL keys come first, repeated rows are leaves of their own, and an empty table gives an
    empty one.  Each level is a stored table with a row for every ``fan_out`` nodes below it.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    row = F.struct(*[F.col(f"`{c}`") for c in without(leaves, "subroot", "root", "path").columns]).alias("row")
    given = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"), row)
    own = levels(placed(given, "group", ["key", "digest"]).select("tree", "at", "digest", "size", "row"), fan_out)
    subroots = own[-1].select(F.col("tree").alias("of"), "digest")
    groups = levels(placed(subroots, None, ["of"]).select("tree", "at", "digest", "size", "of"), fan_out)
    no_steps = F.array().cast("array<struct<before: string, after: string>>").alias("path")
    groups[-1] = groups[-1].select("*", no_steps, F.col("digest").alias("above"))
    of_groups = handed_down(groups, fan_out).select(F.col("of").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root")).alias("above"))
    own[-1] = own[-1].join(of_groups, "tree")
    return handed_down(own, fan_out).select("row.*", "above.subroot", "above.root", "path")


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and its path lead to; equal to the true one only if the leaf is."""
    return F.aggregate(path, F.col(leaf), lambda digest, step: hashed(F.concat(step["before"], digest, step["after"])))


def siblings(path: str = "path") -> Column:
    """All digests of a path, in order."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
