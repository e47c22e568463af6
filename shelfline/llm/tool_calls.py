"""Formatting tool use in conversations: linked, ordered, validated and in canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.llm.common import stored

KEY = ["conv_id", "call_id"]
# JSON types by what schema_of_variant calls them; the text before any bracket counts.
JSON_TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"], "null": ["VOID"]}


def steps(needs: DataFrame) -> DataFrame:
    """Topological order: how many calls must finish one after another before each call.

    needs: ``conv_id``, ``call_id`` and ``needed``, a call of the same conversation.
    Each round drops the needs that are met by calls which need nothing themselves, so
    the number of rounds is the longest chain.  Calls that wait for each other in a circle
    get a NULL ``step``; calls that need nothing have no row.
    """
    left = stored(needs)
    waiting, count, step = left.count(), None, 1
    rounds = left.select(*KEY).distinct().withColumn("step", F.lit(step))
    while waiting and waiting != count:
        blocked = left.select("conv_id", F.col("call_id").alias("needed")).distinct()
        left, count = stored(left.join(blocked, ["conv_id", "needed"], "left_semi").select(*KEY, "needed")), waiting
        waiting, step = left.count(), step + 1
        rounds = rounds.unionByName(left.select(*KEY).distinct().withColumn("step", F.lit(step)))
    circular = left.select(*KEY).distinct().withColumn("circular", F.lit(True))
    return rounds.groupBy(*KEY).agg(F.max("step").alias("step")).join(circular, KEY, "left").select(*KEY, F.when(F.col("circular").isNull(), F.col("step")).alias("step"))


def format_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its place in the order and what is wrong with it.

    calls: ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments`` (JSON text).
    results: ``conv_id``, ``turn``, ``call_id`` and ``content``.  schemas: ``tool``,
    ``parameter``, ``type`` (a JSON type) and ``required``.  An argument that is the text
    ``$`` and a call_id stands for that call's result, which the call then needs.  Where the
    conversation has no such call it is plain text, and so of the wrong type for a number.

    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (0 for calls that need no other,
    NULL in a circle), ``errors`` (sorted, empty if valid) and ``message``: call and result as JSON
    with keys in order and no spaces.  Within a conversation, order by step, turn and
    call_id to have every call after those it needs.

    Calls without conv_id or call_id can't be linked and are left out.  Of calls or results
    that repeat an identifier the earliest counts.  Calls without a result keep a NULL
    result and are marked, as are arguments that aren't a JSON object, unknown tools and
    parameters, missing and wrongly typed ones.
    """

    def one_each(table: DataFrame, *columns: str) -> DataFrame:
        row = F.struct("turn", *columns)
        return table.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEY).agg(F.min(row).alias("row")).select(*KEY, "row.*")

    answered = one_each(results, "content").select(*KEY, F.col("content").alias("result"), F.lit(True).alias("has_result"))
    parsed = one_each(calls, "tool", "arguments").withColumn("parsed", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("values", F.col("parsed").try_cast("map<string,variant>"))
    texts = F.transform(F.map_values("values"), lambda v: v.try_cast("string"))
    needs = parsed.select(*KEY, F.explode(F.filter(texts, lambda t: t.startswith("$"))).alias("needed")).select(*KEY, F.substr("needed", F.lit(2)).alias("needed")).distinct()
    present = parsed.select("conv_id", F.col("call_id").alias("needed"))
    linked = needs.join(present, ["conv_id", "needed"], "left_semi").select(*KEY, "needed")
    order = steps(linked).join(linked.groupBy(*KEY).agg(F.collect_set("needed").alias("linked")), KEY)

    allowed = F.create_map(*[x for name, kinds in JSON_TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))])
    tools = schemas.groupBy("tool").agg(F.collect_set(F.struct("parameter", F.element_at(allowed, F.col("type")).alias("kinds"), "required")).alias("parameters"))
    given = lambda p: F.map_contains_key("values", p["parameter"])
    kind = lambda p: F.regexp_extract(F.schema_of_variant(F.element_at("values", p["parameter"])), r"^\w+", 0)
    is_reference = lambda p: F.coalesce(F.array_contains(F.transform("linked", lambda call: F.concat(F.lit("$"), call)), F.element_at("values", p["parameter"]).try_cast("string")), F.lit(False))
    named = lambda label, found: F.transform(found, lambda p: F.concat(F.lit(f"{label}: "), p["parameter"]))
    unknown = F.array_except(F.map_keys("values"), F.transform("parameters", lambda p: p["parameter"]))
    when = lambda condition, label: F.when(condition, F.array(F.lit(label))).otherwise(F.array().cast("array<string>"))
    in_arguments = F.concat(
        named("missing", F.filter("parameters", lambda p: p["required"] & ~given(p))),
        named("wrong type", F.filter("parameters", lambda p: F.when(given(p) & ~is_reference(p), ~F.array_contains(p["kinds"], kind(p))).otherwise(False))),
        F.transform(unknown, lambda name: F.concat(F.lit("unknown: "), name)),
    )
    errors = F.concat(
        when(F.col("values").isNull(), "arguments are not a JSON object"),
        when(F.col("parameters").isNull(), "unknown tool"),
        when(F.col("has_result").isNull(), "no result"),
        when(F.col("ordered") & F.col("step").isNull(), "circular"),
        F.coalesce(in_arguments, F.array().cast("array<string>")),
    )
    # to_json leaves out NULL fields; a variant keeps its keys in order.
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), "call_id", "result", "tool"))
    return (
        parsed.join(answered, KEY, "left")
        .join(order.withColumn("was_ordered", F.lit(True)), KEY, "left")
        .withColumn("ordered", F.coalesce("was_ordered", F.lit(False)))
        .join(tools, "tool", "left")
        .select(*KEY, "turn", F.when(F.col("ordered"), F.col("step")).otherwise(0).alias("step"), F.array_sort(errors).alias("errors"), message.alias("message"))
    )
