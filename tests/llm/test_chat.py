"""Tests for linking, ordering, validating and serialising tool calls. All turns are synthetic."""

import json
from collections import defaultdict

import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.chat import TOOL_CALLS_SCHEMA, format_conversations
from spindlewatch.llm.json_schema import (
    canonical,
    parse_strict_json,
    require_supported_keywords,
    iter_violations,
)
from tests.llm.support import read_stored_rows, make_df, with_clashes

MESSAGE_SCHEMA = (
    "conv_id long, turn int, role string, text string, tool_call_id string, tool_calls "
)
TOOLS = {
    "add": {"properties": {"n": {"type": "integer", "maximum": 9}}, "required": ["n"]},
    "now": {"type": "object", "additionalProperties": False},
}


def make_tool_call(call_id, name="now", arguments=None, needs=None):
    return {"id": call_id, "name": name, "arguments": arguments, "depends_on": needs}


def format_and_collect(spark, rows, **options):
    messages_df = with_clashes(make_df(spark, MESSAGE_SCHEMA + TOOL_CALLS_SCHEMA, rows))
    return (
        format_conversations(messages_df, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_tool_results_follow_calls_in_dependency_order(spark):
    calls = [
        make_tool_call("b", "add", '{ "z": "\\u00e9", "n": 2.0 }', ["a"]),
        make_tool_call("a"),
    ]
    rows = [
        (1, 4, "assistant", 'It is "14".'),
        (1, 3, "tool", "12", "a"),
        (1, 2, "tool", "14", "b"),
        (1, 1, "assistant", None, None, calls),
        (1, 0, "user", "The hour\nplus two?"),
        (1, 0, "user", "The hour\nplus two?"),
    ]
    [actual] = format_and_collect(spark, rows)
    assert (actual.valid, actual.n_messages, actual.n_calls) == (True, 5, 2)
    assert actual.json == (
        '{"messages":[{"content":"The hour\\nplus two?","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"now"},'
        '{"arguments":{"n":2,"z":"é"},"depends_on":["a"],"id":"b","name":"add"}]},'
        '{"content":"12","name":"now","role":"tool","tool_call_id":"a"},'
        '{"content":"14","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"It is \\"14\\".","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_assistant_turn(*calls, turn=1):
        return turn, "assistant", "", None, list(calls)

    result = (2, "tool", "done", "a")
    cases = [
        ([make_assistant_turn(make_tool_call("a"))], ["missing_result a"]),
        ([result], ["unmatched_result a"]),
        (
            [
                make_assistant_turn(make_tool_call("a")),
                result,
                (3, "tool", "again", "a"),
            ],
            ["unmatched_result a"],
        ),
        (
            [make_assistant_turn(make_tool_call("a"), make_tool_call("a")), result],
            ["repeated_call_id a"],
        ),
        ([make_assistant_turn(make_tool_call(None), None)], ["missing_call_id None"]),
        (
            [make_assistant_turn(make_tool_call("a"), turn=5), result],
            ["result_before_call a"],
        ),
        ([make_assistant_turn(make_tool_call("a", "fly")), result], ["unknown_tool a"]),
        (
            [make_assistant_turn(make_tool_call("a", "add", '{"n": ')), result],
            ["malformed_arguments a"],
        ),
        (
            [make_assistant_turn(make_tool_call("a", "add", '{"n": 10}')), result],
            ["invalid_arguments a $.n maximum"],
        ),
        (
            [make_assistant_turn(make_tool_call("a", needs=["a"])), result],
            ["cyclic_dependency a"],
        ),
        (
            [make_assistant_turn(make_tool_call("a", needs=["b", None])), result],
            ["unknown_dependency a"],
        ),
        (
            [
                make_assistant_turn(make_tool_call("b"), turn=0),
                make_assistant_turn(make_tool_call("a", needs=["b"])),
                result,
            ],
            ["missing_result b"],
        ),
        ([(None, None, None), (0, "user", "x" * 2_000_000)], ["unknown_role"]),
    ]
    conv_ids = [None, *range(1, len(cases))]
    actual = format_and_collect(
        spark,
        [
            (conv_id, *row)
            for conv_id, (rows, _) in zip(conv_ids, cases)
            for row in rows
        ],
    )
    assert [row.problems for row in actual] == [problems for _, problems in cases]
    for row, (rows, _) in zip(actual, cases):
        assert len(json.loads(row.json)["messages"]) == row.n_messages == len(rows)
        assert canonical(json.loads(row.json)) == row.json and not row.valid


def test_splits_long_conversation_into_parts(spark, thin_slices):
    rows = [(1, n // 2, ("user", "assistant")[n % 2], str(n)) for n in range(249)]
    parts = format_and_collect(
        spark, [(1, None, "user", "249"), *reversed(rows)], part_exchanges=100
    )
    assert [row.n_messages for row in parts] == [100, 100, 50]
    texts = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert texts == list(map(str, range(250)))


def test_does_not_deduplicate_messages_across_conversations(spark):
    turns = [
        (0, "user", "Time?"),
        (1, "assistant", "", None, [make_tool_call("a")]),
        (2, "tool", "12", "a"),
    ]
    actual = format_and_collect(
        spark, [(conv_id, *turn) for conv_id in (None, 1, 2, 2) for turn in turns]
    )
    assert [row.conv_id for row in actual] == [None, 1, 2]
    assert {(row.json, row.n_messages, row.valid) for row in actual} == {
        (actual[0].json, 3, True)
    }


def test_handles_empty_input(spark):
    assert format_and_collect(spark, []) == []


def test_plain_conversations_round_trip(spark, small_data):
    expected = defaultdict(list)
    turns = read_stored_rows(
        small_data, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        expected[conv_id].append({"role": role, "content": text})
    actual = queries.chat_transcripts(spark, small_data).collect()
    assert {row.conv_id: json.loads(row.json)["messages"] for row in actual} == expected


@pytest.mark.parametrize(
    "value, schema, wanted",
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (True, {"enum": [1, 2]}, ["$ enum"]),
        ("b", {"const": "a", "pattern": "^a"}, ["$ pattern", "$ const"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$ maxItems", "$[1] type"],
        ),
        ({"a": 1}, {"additionalProperties": False}, ["$.a unexpected"]),
        ({}, {"required": ["a"]}, ["$ required"]),
        (0, {"anyOf": [{"type": "string"}, {"exclusiveMinimum": 0}]}, ["$ anyOf"]),
    ],
)
def test_validates_schema_keywords(value, schema, wanted):
    assert list(iter_violations(value, schema)) == wanted


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_keywords({"properties": {"a": {"oneOf": []}}})


def test_rejects_json_without_canonical_form():
    for text in ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 200_000]:
        with pytest.raises(ValueError):
            parse_strict_json(text)
