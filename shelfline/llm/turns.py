"""Repairing the turn structure of conversations by generalised LR parsing with edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.llm.common import written
from shelfline.operators.sequencing import number_within_groups

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# Longer conversations are parsed in parts of so many turns.
PART_TURNS = 1000
ROWS_AT_ONCE = 10_000

# The parser sees one character per turn: the initial of its role, in upper case where the
# text is cut off.  Roles with other initials are ? and, cut off, !; a turn that has to go is -.
#
# Grammar over the initials:  conversation -> nothing | turns | s turns
#                             turns        -> u a | turns u a
# A stack is a chain of cells (state, cells below), which stacks with the same base share.
START = ("start", None)
SHIFT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("turns", "u"): "next user",
    ("system turns", "u"): "next user",
}
# An "a" completes turns: so many cells are taken off, and the state that then goes on top.
REDUCE = {"user": 1, "next user": 2}
GOTO = {"start": "turns", "system": "system turns"}
COMPLETE = ("start", "turns", "system turns")
LEGAL_PAIRS = {"su", "ua", "au"}


def pushed(stack: tuple, initial: str) -> tuple | None:
    """The stack after one more turn, or None where the grammar doesn't allow the turn."""
    if initial == "a" and stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        return GOTO[stack[0]], stack
    state = SHIFT.get((stack[0], initial))
    return (state, stack) if state else None


def merge(tops: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    """Add a way to reach a stack; of ways to the same stack the least (cost, audit) stays."""
    if stack is None or (stack in tops and tops[stack] <= (cost, audit)):
        return False
    tops[stack] = (cost, audit)
    return True


def with_inserts(tops: dict) -> dict:
    """The stacks together with all that added turns can make of them."""
    latest = list(tops)
    while latest:
        reached = []
        for stack in latest:
            cost, audit = tops[stack]
            for following in (pushed(stack, "u"), pushed(stack, "a")):
                if merge(tops, following, cost + COST[INSERT], audit + INSERT):
                    reached.append(following)
        latest = reached
    return tops


@lru_cache(20_000)
def parse(turns: str, start: tuple = START) -> dict[tuple, tuple[int, str]]:
    """Every stack that turns and edits lead to from ``start``, with its least (cost, audit).

    The audit has the initial of every edit in order.  Of two audits of the same turns and
    cost neither starts with the other, so what follows can't change which of them is least.
    """
    tops = with_inserts({start: (0, "")})
    for turn in turns:
        after: dict = {}
        extra = TRUNCATED_COST if turn.isupper() or turn == "!" else 0
        for stack, (cost, audit) in tops.items():
            merge(after, stack, cost + COST[DELETE], audit + DELETE)
            if turn != "-":
                merge(after, pushed(stack, turn.lower()), cost + COST[KEEP] + extra, audit + KEEP)
                merge(after, pushed(stack, "u"), cost + COST[REROLE] + extra, audit + REROLE)
                merge(after, pushed(stack, "a"), cost + COST[REROLE] + extra, audit + REROLE)
        tops = with_inserts(after)
    return tops


# All stacks there are: what can be reached from an empty one by any turns.
STACKS = list(parse("s"))


def routes(part: int, turns: str) -> list[tuple[int, int, int, str]]:
    """How a part of a conversation leads from each stack to others: their numbers, cost and audit."""
    starts = [START] if part == 0 else STACKS
    return [(STACKS.index(start), STACKS.index(end), *way) for start in starts for end, way in parse(turns, start).items()]


def cheapest(parts: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, given the routes of the parts in order."""
    tops = {STACKS.index(START): (0, "")}
    for part in parts:
        after: dict = {}
        for start, end, cost, audit in part:
            if start in tops:
                merge(after, end, tops[start][0] + cost, tops[start][1] + audit)
        tops = after
    return min(way for stack, way in tops.items() if STACKS[stack][0] in COMPLETE)


def edited(turns: str, audit: str) -> Iterator[tuple[int, str, int, str | None]]:
    """Place, edit, number of the turn (for inserts: minus the place) and new role of each turn that a repair leaves."""
    at, expected = 0, "user"
    for place, edit in enumerate(audit, 1):
        at += edit != INSERT
        if edit != DELETE:
            yield place, edit, -place if edit == INSERT else at, None if edit == KEEP else expected
            if edit != KEEP or turns[at - 1] not in "sS":
                expected = "assistant" if expected == "user" else "user"


def classified(turns: DataFrame) -> DataFrame:
    """The turns, numbered ``at`` from 1 within each conversation, with their first ``fault``.

    Turns stand in order of ``turn`` (NULLs first), then role, then text.  A fault is
    ``blank`` (nothing but white space), ``duplicate`` (an earlier turn has the same role and
    text) or ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``).
    """
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    rows = number_within_groups(filled, "conv_id", [F.col("turn")], order, "at").withColumn("said", F.sha2("text", 256))
    rows = written(rows)
    first = rows.groupBy("conv_id", "role", "said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(F.col("at") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
    )
    return written(rows.join(first, ["conv_id", "role", "said"], "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault")))


def mapped(rows: DataFrame, shape: str, made) -> DataFrame:
    """Apply ``made`` to all rows: it takes a row's values but conv_id and yields rows, to which conv_id is added."""
    empty = rows.sparkSession.createDataFrame([], f"conv_id {dict(rows.dtypes)['conv_id']}, {shape}")
    schema = to_arrow_schema(empty.schema)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((conv_id, *row) for conv_id, *values in zip(*(c.to_pylist() for c in batch.columns)) for row in made(*values))
            for some in batched(found, ROWS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return rows.mapInArrow(each, empty.schema)


def joined(characters: Column) -> Column:
    """The characters of a group's turns as one string, in order."""
    in_order = F.array_sort(F.collect_list(F.struct("at", characters.alias("character"))))
    return F.array_join(F.transform(in_order, lambda turn: turn["character"]), "")


def summary(parts: list[dict]) -> Iterator[tuple[int, int, str, str]]:
    """Illegal neighbours, cost, audit and symbols of a conversation, from its parts."""
    initials = "".join(part["initials"] for part in parts)
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))
    yield illegal, *cheapest([[tuple(way.values()) for way in part["routes"]] for part in parts]), "".join(part["symbols"] for part in parts)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every conversation the roles (system?) (user assistant)+, or no turns, by the cheapest edits.

    turns: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  A turn can
    be kept, given the role user or assistant, or deleted, which blank and repeated ones
    have to be; user and assistant turns without text can be inserted.  A turn that is cut
    off costs extra unless it is deleted.  Of equally cheap repairs the one whose audit (the
    edits' initials in order) is least is chosen.

    Returns two tables.  The first has a row per conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``.
    The second has the repaired turns: ``conv_id``, ``place``, ``edit``, ``role``, ``text``.

    NULL roles and texts count as one space.  Rows without a conv_id are left out, repeated
    rows are duplicates, and an empty table gives two empty ones.  Conversations may have
    any number of turns: they are parsed part by part, from every possible stack, and only
    a few characters for each turn are gathered.
    """
    rows = classified(turns)
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    initial = F.when(F.col("role").rlike("^[sua]"), F.left("role", F.lit(1))).otherwise("?")
    cut_off = F.when(initial == "?", "!").otherwise(F.upper(initial))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", cut_off).otherwise(initial)
    part = F.floor((F.col("at") - 1) / PART_TURNS)
    parts = rows.groupBy("conv_id", part.alias("part")).agg(joined(initial).alias("initials"), joined(symbol).alias("symbols"))
    parts = mapped(
        parts,
        "part long, initials string, symbols string, routes array<struct<from: int, to: int, cost: long, audit: string>>",
        lambda part, initials, symbols: [(part, initials, symbols, routes(part, symbols))],
    )
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "initials", "symbols", "routes"))).alias("parts"))
    repairs = written(mapped(whole, "illegal long, cost long, audit string, symbols string", summary))
    made = mapped(repairs.select("conv_id", "symbols", "audit"), "place long, edit string, at long, new_role string", edited)
    repaired = made.join(rows.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return counts.join(repairs.drop("symbols"), "conv_id"), repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (hex) of each conversation's turns, as lines of ``role:text``.

    Turns stream through the hash in order, so a conversation of any length takes little memory.
    """
    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    shape = f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, str]]:
        turns = ((conv_id, line) for batch in batches for conv_id, line in zip(batch.column(0), batch.column(2).to_pylist()))
        for conv_id, of_one in groupby(turns, key=lambda turn: turn[0]):
            digest = hashlib.sha256(next(of_one)[1])
            for _, line in of_one:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(digests(batches), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["conv_id", "sha256"])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(each, shape)
