"""Chats with tool calls as canonical JSON lines.

Calls are joined with their results by identifier, put in an order in which every call follows
the call whose result it uses, and checked against the tools' schemas. Everything stays one row
for each message, call or result, so a conversation of any length is never held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicframe.functions.json import parse_whole
from topicframe.llm.tables import stored

_KEY = ["conv_id", "call_id"]


def canonical(json: Column | str) -> Column:
    """JSON with sorted keys and no spare white space; null if it isn't one JSON value.

    Whole numbers and decimals keep their digits, up to 38. Others are written as doubles.
    """
    return F.to_json(parse_whole(json))


def _steps(calls: DataFrame) -> DataFrame:
    """`conv_id, call_id, step, bound`: how many calls precede each one along `after`.

    Every round doubles how far back a call has looked, so the rounds grow with the logarithm of
    the longest chain. `bound` is false for calls in a circle or behind one.
    """
    now = stored(
        calls.join(calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known")), ["conv_id", "after"], "left")
        .select(*_KEY, F.when(F.col("known"), F.col("after")).alias("after"))
        .withColumn("step", F.col("after").isNotNull().cast("long")),
        "steps",
    )
    left, count = now.agg(F.count("after"), F.count("*")).first()
    for _ in range(count.bit_length() + 1):
        if not left:
            break
        back = now.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("further"), F.col("step").alias("more"))
        now = stored(
            now.join(back, ["conv_id", "after"], "left").select(
                *_KEY, F.col("further").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
            ),
            "steps",
        )
        left = now.agg(F.count("after")).first()[0]
    return now.select(*_KEY, F.when(F.col("after").isNull(), F.col("step")).alias("step"), F.col("after").isNull().alias("bound"))


def _argument_problem(arguments: Column, parameters: Column) -> Column:
    """The first way in which arguments break a schema, by name; null if they keep it."""
    given = F.from_json(arguments, "map<string,variant>")
    kind = F.create_map(
        *(F.lit(x) for pair in (("BIGINT", "integer"), ("STRING", "string"), ("BOOLEAN", "boolean"), ("DOUBLE", "number")) for x in pair)
    )
    names = F.transform(parameters, lambda p: p["name"])
    value_type = lambda v: F.regexp_replace(F.schema_of_variant(v), r"[(<].*", "")
    type_of = lambda v: F.when(value_type(v) == "DECIMAL", "number").when(value_type(v) == "ARRAY", "array").when(
        value_type(v) == "OBJECT", "object").otherwise(F.try_element_at(kind, value_type(v)))
    wrong = lambda p: F.when(
        ~F.array_contains(F.map_keys(given), p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))
    ).when(
        ~F.coalesce((type_of(given[p["name"]]) == p["type"]) | ((p["type"] == "number") & (type_of(given[p["name"]]) == "integer")), F.lit(False)),
        F.concat(F.lit("wrong type of "), p["name"]),
    )
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(given), names)), lambda n: F.concat(F.lit("unknown "), n))
    found = F.filter(F.concat(F.transform(parameters, wrong), unknown), lambda x: x.isNotNull())
    sound = parse_whole(arguments).isNotNull() & F.trim(arguments).startswith("{")
    return F.when(~F.coalesce(sound, F.lit(False)) | given.isNull(), "arguments are not a JSON object").otherwise(F.get(found, 0))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without one.

    `calls` has `conv_id, turn, call_id, name, arguments, after`: JSON arguments, and the id of
    the call whose result this one uses, if any. `results` has `conv_id, turn, call_id, content`.
    `tools` has `name, parameters array<struct<name, type, required>>`. Returned are `conv_id, turn,
    step, call_id, name, arguments` (canonical), `content` and `problem`, null for a sound call.

    Of calls or results that repeat an id in a conversation, the first by turn and text stands.
    Rows without a conversation or a call id can't be linked and keep a row each. A call that uses
    a call unknown to its conversation goes first and says so.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
    results = results.select("conv_id", "turn", "call_id", "content")
    whole = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = lambda *names: F.min(F.struct(*names))
    once = stored(calls.where(whole).groupBy(*_KEY).agg(first("turn", "name", "arguments", "after").alias("c")).select(*_KEY, "c.*"), "calls")
    answered = results.where(whole).groupBy(*_KEY).agg(first("turn", "content").alias("r"))
    known = once.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    schemas = tools.where("name IS NOT NULL").groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = (
        once.join(_steps(once), _KEY)
        .join(known, ["conv_id", "after"], "left")
        .join(schemas, "name", "left")
        .join(answered, _KEY, "full")
    )
    is_call = F.col("bound").isNotNull()
    problem = (
        F.when(~is_call, "result without a call")
        .when(~F.col("bound"), "calls wait for each other")
        .when(F.col("after").isNotNull() & F.col("known").isNull(), "uses an unknown call")
        .when(F.col("parameters").isNull(), "unknown tool")
        .otherwise(F.coalesce(_argument_problem(F.col("arguments"), F.col("parameters")), F.when(F.col("r").isNull(), "no result")))
    )
    out = linked.select(
        "conv_id", F.coalesce("turn", "r.turn").alias("turn"), F.coalesce("step", F.lit(0)).alias("step"), "call_id", "name",
        canonical("arguments").alias("arguments"), F.col("r.content").alias("content"), problem.alias("problem"),
    )
    none = F.lit(None).cast("string")
    loose = calls.where(~whole).select(
        "conv_id", "turn", F.lit(0).cast("long"), "call_id", "name", canonical("arguments"), none, F.lit("no identifier")
    )
    lost = results.where(~whole).select(
        "conv_id", "turn", F.lit(0).cast("long"), "call_id", none, none, "content", F.lit("no identifier")
    )
    return out.union(loose).union(lost)


def chat_lines(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """`conv_id, turn, step, call_id, part, problem, line`: every part of every chat as canonical JSON.

    `messages` has `conv_id, turn, role, text`, and `linked` comes from `link_tool_calls`. Sorted by
    `turn, step, call_id, part`, a conversation's lines put its messages in order, each turn's calls
    after its text, every call after the one it uses, and each result right after its call. Null
    members are left out of a line. Repeated messages keep a line each.
    """
    line = lambda **members: F.to_json(F.struct(*(v.alias(k) for k, v in sorted(members.items()))))
    none = F.lit(None).cast("string")
    said = messages.select(
        "conv_id", "turn", F.lit(-1).cast("long").alias("step"), none.alias("call_id"), F.lit(0).alias("part"), none.alias("problem"),
        line(role=F.col("role"), content=F.col("text")).alias("line"),
    )
    at = ["conv_id", "turn", "step", "call_id"]
    # canonical arguments are an object already, so they are put in as they are
    call = F.concat(
        F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(","),
        F.substring(line(id=F.col("call_id"), name=F.col("name"), type=F.lit("tool_call")), 2, 1 << 30),
    )
    called = linked.where("name IS NOT NULL OR arguments IS NOT NULL").select(*at, F.lit(1), "problem", call)
    result = line(content=F.col("content"), role=F.lit("tool"), tool_call_id=F.col("call_id"))
    returned = linked.where("content IS NOT NULL").select(*at, F.lit(2), "problem", result)
    return said.union(called).union(returned)
