"""Arguments that are not one sound JSON object, and the lines of a chat; all calls are made up."""

from __future__ import annotations

import json

from topicframe.llm.tool_calls import canonical, chat_lines, link_tool_calls

CALL = "conv_id long, turn long, call_id string, name string, arguments string, after string"
RESULT = "conv_id long, turn long, call_id string, content string"
TOOL = "name string, parameters array<struct<name:string,type:string,required:boolean>>"


def test_only_one_whole_object_is_accepted(spark):
    bad = ['{"x":1} junk', '{"x":1}{"x":1}', '{"x":1,"x":2}', "[1]", '{"x":01}', "", None]
    rows = [(1, i, f"c{i}", "add", a, None) for i, a in enumerate([*bad, ' {"x": 1} '])]
    results = [(1, r[1], r[2], "3") for r in rows]
    tools = spark.createDataFrame([("add", [("x", "integer", True)])], TOOL)
    found = link_tool_calls(spark.createDataFrame(rows, CALL), spark.createDataFrame(results, RESULT), tools).collect()
    assert {r.turn: r.problem for r in found} == dict.fromkeys(range(len(bad)), "arguments are not a JSON object") | {len(bad): None}


def test_canonical_numbers_keep_their_digits(spark):
    texts = ['{"b": 12345678901234567890123456789012345678, "a": 0.1}', '{"a":"é\\n"}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(canonical("t").alias("c")).collect()
    assert [r.c for r in rows][0] == '{"a":0.1,"b":12345678901234567890123456789012345678}'
    assert json.loads(rows[1].c) == {"a": "é\n"} and rows[2].c == "{}"


def test_chat_lines_are_json_in_order(spark):
    messages = spark.createDataFrame([(1, 1, "user", 'say "hi"'), (1, 2, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([(1, 2, "b", "add", '{"x": 2}', "a"), (1, 2, "a", "add", '{ "x":1}', None)], CALL)
    results = spark.createDataFrame([(1, 2, "a", "one"), (1, 2, "b", "two")], RESULT)
    linked = link_tool_calls(calls, results, spark.createDataFrame([("add", [("x", "integer", True)])], TOOL))
    lines = chat_lines(messages, linked).orderBy("turn", "step", "call_id", "part").collect()
    assert [json.loads(r.line) for r in lines] == [
        {"role": "user", "content": 'say "hi"'}, {"role": "assistant"},
        {"type": "tool_call", "id": "a", "name": "add", "arguments": {"x": 1}}, {"role": "tool", "tool_call_id": "a", "content": "one"},
        {"type": "tool_call", "id": "b", "name": "add", "arguments": {"x": 2}}, {"role": "tool", "tool_call_id": "b", "content": "two"},
    ]
    none = link_tool_calls(calls.limit(0), results.limit(0), spark.createDataFrame([], TOOL))
    assert none.count() == 0 and chat_lines(messages.limit(0), none).count() == 0
