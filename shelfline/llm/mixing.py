"""Mixing documents of many sources into one training order with scheduled weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfline.llm.common import stored, without, word_count

ADDED = ("size", "source_size", "target", "taken", "positions")


@dataclass(frozen=True)
class Phase:
    """Part of the training run in which a source's weight is multiplied by ``factor``."""

    until: float
    factor: float


# A source keeps its weight for the whole run.
STEADY = (Phase(1.0, 1.0),)


def source_targets(sizes: DataFrame, weight: Column, most_repeats: float = 3.0) -> DataFrame:
    """Share the words of all sources among them by weight.

    sizes: ``origin`` and ``source_size``, one row per source.  The targets add up to the
    sum of all sizes.  None exceeds ``most_repeats`` times its source's size; what would
    is shared again among the rest by weight.  Every source that is filled up wants fewer
    words per unit of weight than any that isn't, so one running sum over the sources in
    that order gives the final share.  Returns both columns, ``weight`` and ``target``.
    """
    everything = Window.partitionBy()
    filled = Window.orderBy("ratio", "origin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    most = F.col("source_size") * F.lit(float(most_repeats))
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("ratio", most / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) - F.sum(most).over(filled) + most)
        .withColumn("rest_weight", F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight"))
        # Words per unit of weight, were this source the first not to be filled up.
        .withColumn("level", F.col("rest") / F.col("rest_weight"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "origin", "level"))).over(everything)["level"])
        .withColumn("target", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)))
        .select("origin", "source_size", "weight", "target")
    )


def demand_curve(phases: tuple[Phase, ...]) -> list[tuple[float, float, float, float]]:
    """Integrate a weight schedule: per phase the share of demand and the time, from and to."""
    pieces, start, area = [], 0.0, 0.0
    for phase in phases:
        grown = area + (phase.until - start) * phase.factor
        pieces.append((area, grown, start, phase.until))
        start, area = phase.until, grown
    if start != 1.0 or area <= 0:
        raise ValueError("phases must end at 1 and have a positive factor somewhere")
    return [(a / area, b / area, s, e) for a, b, s, e in pieces if b > a]


def position(share: Column, phases: tuple[Phase, ...]) -> Column:
    """Time in the run (0 to 1) at which a source has met this share of its demand."""
    pieces = demand_curve(phases)
    at = lambda a, b, s, e: F.lit(s) + (share - a) * ((e - s) / (b - a))
    time = at(*pieces[-1])
    for piece in reversed(pieces[:-1]):
        time = F.when(share < piece[1], at(*piece)).otherwise(time)
    return time


def plan_mix(
    docs: DataFrame,
    schedules: dict[float, tuple[Phase, ...]] | None = None,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    most_repeats: float = 3.0,
    slices: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document is taken, and when in the training run.

    Sources are weighted in code-point order of their names, NULL last, with ``weights``
    in turn; ``schedules`` says for a weight how it changes during the run.  Within a
    source documents stand in a fixed random order, repeated as often as needed.  A copy
    is taken if its middle lies within the source's target, and its position is the time
    at which the source's demand reaches that middle.

    Returns the columns of docs plus ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words taken, repeats counted) and ``positions`` (one per copy, 0 to 1);
    columns of these names in docs are replaced.  Texts without words have size 0 and are
    not taken.  Repeated rows each count.  An empty table gives an empty result.

    A source's running total is made of slices of its order, so no source is gathered in
    one task, however large.
    """
    kept = without(docs, *ADDED)
    # Numbered, so that no name clashes, and apart, so that columns nobody reads stay behind.
    carried = {f"_{i}": name for i, name in enumerate(kept.columns)}
    sized = kept.select(
        *[F.col(f"`{name}`").alias(number) for number, name in carried.items()],
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.col("doc_id").alias("id"),
        word_count(F.col("text")).alias("size"),
    ).withColumn("slice", F.pmod("draw", F.lit(slices)))

    per_slice = stored(sized.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size")))
    in_turn = F.row_number().over(Window.orderBy(F.col("origin") == "", "origin")) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod("turn", F.lit(len(weights))) + 1).cast("int"))
    sizes = per_slice.groupBy("origin").agg(F.sum("slice_size").alias("source_size")).withColumn("turn", in_turn)
    targets = source_targets(sizes, weight, most_repeats)

    before = Window.partitionBy("origin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_starts = stored(
        per_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .join(targets, "origin")
        .select("origin", "slice", "slice_start", "source_size", "weight", "target")
    )

    so_far = Window.partitionBy("origin", "slice").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("slice_start") + F.coalesce(F.sum("size").over(so_far), F.lit(0)) + F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.greatest(F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")), F.lit(0))).otherwise(0)
    share = lambda k: (F.col("middle") + k * F.col("source_size")) / F.col("target")

    def placed(k: Column) -> Column:
        time = position(share(k), STEADY)
        for weighted, phases in (schedules or {}).items():
            time = F.when(F.col("weight") == weighted, position(share(k), phases)).otherwise(time)
        return time

    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return (
        sized.join(slice_starts, ["origin", "slice"])
        .withColumn("middle", middle)
        .withColumn("copies", copies)
        .select(
            *[F.col(number).alias(name) for number, name in carried.items()],
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
            F.transform(numbers, placed).alias("positions"),
        )
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The training stream: every copy that plan_mix takes, range-sorted by ``position``.

    Copies at equal positions follow in the order of their doc_ids.
    """
    planned = without(plan_mix(docs, **settings).withColumn("at", F.explode("positions")), "position", *ADDED)
    return planned.withColumnRenamed("at", "position").orderBy("position", "doc_id")
