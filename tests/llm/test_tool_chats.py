"""Tool calls linked to results, in order, checked and written canonically. All chats are made up for the tests."""

from __future__ import annotations

import json

import pytest

from arrearscope.llm.tool_chats import chat_lines

SCHEMA = json.dumps({"properties": {"city": {"type": "string"}, "days": {"type": "integer"}, "share": {"type": "number"}}, "required": ["city"], "additionalProperties": False})
MESSAGES = "conv_id long, turn long, role string, text string, level int"
CALLS = "conv_id long, call_id string, turn long, name string, arguments string, problem string"
RESULTS = "conv_id long, call_id string, content string, turn long"


@pytest.fixture()
def lines(spark):
    def run(messages, calls, results):
        tools = spark.createDataFrame([("weather", SCHEMA), ("any", "{}")], "name string, schema string")
        tables = [spark.createDataFrame(rows, schema) for rows, schema in ((messages, MESSAGES), ([(*c, "x") for c in calls], CALLS), ([(*r, 9) for r in results], RESULTS))]
        return [tuple(r) for r in chat_lines(*tables, tools).orderBy("conv_id", "turn", "level", "part", "call_id").collect()]

    return run


def test_calls_follow_what_they_need(lines):
    calls = [
        (1, "c", 1, "any", '{"b": 1.50, "a": {"z": [1, 2], "$result": "b"}}'), (1, "a", 1, "weather", '{ "days": 2, "city": "Oslo" }'),
        (1, "b", 1, "weather", '{"city": {"$result": "a"}, "share": 1}'), (2, "a", 1, "any", "{}"),
    ]
    got = lines([(1, 1, "user", "Hi \"you\"", 0), (1, 1, "user", "Hi \"you\"", 0)], calls, [(1, "a", "cold"), (1, "b", "é\n"), (1, "c", None), (2, "a", "x")])
    assert got == [
        (1, 1, 0, 0, None, '{"content":"Hi \\"you\\"","role":"user"}', None), (1, 1, 0, 0, None, '{"content":"Hi \\"you\\"","role":"user"}', None),
        (1, 1, 0, 1, "a", '{"arguments":{"city":"Oslo","days":2},"id":"a","name":"weather","type":"function"}', None),
        (1, 1, 0, 2, "a", '{"content":"cold","role":"tool","tool_call_id":"a"}', None),
        (1, 1, 1, 1, "b", '{"arguments":{"city":{"$result":"a"},"share":1},"id":"b","name":"weather","type":"function"}', None),
        (1, 1, 1, 2, "b", '{"content":"é\\n","role":"tool","tool_call_id":"b"}', None),
        (1, 1, 2, 1, "c", '{"arguments":{"a":{"$result":"b","z":[1,2]},"b":1.5},"id":"c","name":"any","type":"function"}', None),
        (1, 1, 2, 2, "c", '{"role":"tool","tool_call_id":"c"}', None),
        (2, 1, 0, 1, "a", '{"arguments":{},"id":"a","name":"any","type":"function"}', None), (2, 1, 0, 2, "a", '{"content":"x","role":"tool","tool_call_id":"a"}', None),
    ]


def test_problems_are_named(lines):
    calls = [
        (1, "a", 1, "weather", '{"days": 2}'), (1, "b", 1, "weather", '{"city": 5}'), (1, "c", 1, "weather", '{"city": "x", "more": 1}'), (1, "d", 1, "weather", "not json"),
        (1, "e", 1, "nothing", "{}"), (1, "f", 1, "any", '{"x": {"$result": "g"}}'), (1, "g", 1, "any", '{"x": {"$result": "f"}}'), (1, "h", 1, "any", '{"x": {"$result": "gone"}}'),
        (1, "i", 1, "any", "[1]"), (1, "j", 1, "any", None), (1, "k", 1, "any", "{}"), (None, None, None, "any", "{}"), (1, "l", 1, "any", "{}"), (1, "l", 1, "any", "{}"),
    ]
    results = [(1, call, "ok") for call in "abcdefghijl"] + [(1, "lost", "ok"), (1, "l", "ok")]
    got = {(part, call): problem for _, _, _, part, call, _, problem in lines([], calls, results)}
    bad = dict.fromkeys("abcdij", "invalid arguments") | {"e": "unknown tool"} | dict.fromkeys("fgh", "unordered") | {"k": "unanswered", None: "unanswered", "l": None}
    assert {call: problem for (part, call), problem in got.items() if part == 1} == bad
    assert {call: problem for (part, call), problem in got.items() if part == 2} == dict.fromkeys("abcdefghijl") | {"lost": "no call"}


def test_turns_order_long_conversations(lines):
    calls = [(1, f"c{turn}", turn, "any", '{"x": {"$result": "c%d"}}' % (turn - 1) if turn else "{}") for turn in range(300)]
    calls += [(2, "early", 1, "any", '{"x": {"$result": "late"}}'), (2, "late", 2, "any", "{}")]
    got = lines([], calls, [(conv, call, "ok") for conv, call, *_ in calls])
    assert [(turn, part) for conv, turn, _, part, *_ in got if conv == 1] == [(turn, part) for turn in range(300) for part in (1, 2)]
    assert {call: problem for conv, _, _, part, call, _, problem in got if (conv, part) == (2, 1)} == {"early": "unordered", "late": None}


def test_every_call_and_result_has_its_line(lines):
    calls = [(1, "a", 1, "any", '{"x": 1}'), (1, "a", 1, "any", '{"x": 2}'), (1, "a", 1, "any", '{"x": 2}'), (1, None, 2, "any", '{"x": 3}'), (1, None, 2, "any", '{"x": 4}')]
    got = lines([], calls, [(1, "a", "one"), (1, "a", "two"), (1, None, "three"), (1, None, "four")])
    asked = sorted((json.loads(line)["arguments"]["x"], turn, problem or "") for _, turn, _, part, _, line, problem in got if part == 1)
    told = sorted((json.loads(line)["content"], turn or 0, problem or "") for _, turn, _, part, _, line, problem in got if part == 2)
    assert asked == [(1, 1, ""), (2, 1, "repeated id"), (2, 1, "repeated id"), (3, 2, "unanswered"), (4, 2, "unanswered")]
    assert told == [("four", 0, "no call"), ("one", 1, ""), ("three", 0, "no call"), ("two", 1, "repeated id")]


def test_schemas_are_checked_at_all_depths(spark):
    schema = {"type": "object", "properties": {
        "unit": {"enum": ["C", "F", 1]}, "note": {"type": ["string", "null"], "maxLength": 3}, "code": {"type": "string", "pattern": "^a"},
        "days": {"type": "array", "minItems": 1, "items": {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8}}, "required": ["n"]}},
    }, "additionalProperties": {"type": "boolean"}}
    good = [{"unit": "C"}, {"unit": 1.0}, {"note": None}, {"note": "abc"}, {"days": [{"n": 1}, {"n": 7.0}]}, {"days": {"$result": "0"}}, {"more": True}, {}]
    bad = [{"unit": "K"}, {"unit": "1"}, {"note": 5}, {"note": "abcd"}, {"days": []}, {"days": [{"n": 1}, {"n": 0}]}, {"days": [{"n": 8}]}, {"days": [{}]}, {"days": [3]}, {"more": 1}]
    given = [*good, *bad, {"code": "b"}, {"code": 1}]
    calls = spark.createDataFrame([(1, str(i), i, "t", json.dumps(x), "") for i, x in enumerate(given)], CALLS)
    results = spark.createDataFrame([(1, str(i), "ok", 0) for i in range(len(given))], RESULTS)
    lines = chat_lines(spark.createDataFrame([], MESSAGES), calls, results, spark.createDataFrame([("t", json.dumps(schema))], "name string, schema string"))
    got = [row.problem for row in lines.where("part = 1").orderBy("turn").collect()]
    assert got == [None] * len(good) + ["invalid arguments"] * len(bad) + ["not fully checked", "invalid arguments"]


def test_empty_tables(lines):
    assert lines([], [], []) == []
