"""Tests for tool-call linking, schema validation and canonical JSON. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, parse_json

from reelyard.llm.chat_format import TOOL_CALLS_SCHEMA, format_conversations
from reelyard.llm.json_schema import find_violations
from reelyard.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan

BASE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SCHEMA = f"{BASE_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "any": {},
    "count": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_row(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def formatted(spark, rows, schema=SCHEMA, **options):
    parts_df = format_conversations(documents(spark, rows, schema), TOOLS, **options)
    return parts_df.orderBy("conv_id", asc_nulls_last("first_turn"), "slice").collect()


def parse_messages(parts):
    return [message for part in parts for message in json.loads(part.json)["messages"]]


def test_formats_conversation_as_canonical_json(spark):
    first_call = call(
        "a", arguments='{ "z": [1.50, {"y": null, "x": "\\u00e9"}],\n "b": true }'
    )
    rows = [
        (1, 0, "user", "Hi", None, None),
        make_tool_call_row(1, 1, call("b", "a"), first_call),
    ]
    rows += [result(1, 2, "b"), result(1, 0, "a")]
    [part] = formatted(spark, rows * 2)
    assert part[:8] == (1, 0, 0, 6, 2, 2, True, [])
    assert part.json == (
        '{"messages":[{"content":"Hi","role":"user"},{"content":null,"role":"assistant"},'
        '{"arguments":{"b":true,"z":[1.5,{"x":"é","y":null}]},'
        '"depends_on":[],"id":"a","name":"any","role":"tool_call"},'
        '{"content":"done","id":"a","role":"tool"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"any","role":"tool_call"},'
        '{"content":"done","id":"b","role":"tool"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        ([[call("a", name="other")], "a"], ["unknown tool"]),
        ([[call("a", arguments='{"n":')], "a"], ["arguments are not JSON"]),
        ([[call("a", name="count", arguments='{"n":"1"}')], "a"], ["$.n: not integer"]),
        ([[call("a")]], ["no result"]),
        (["a", None], ["result without call"] * 2),
        ([[call("a")], "a", "a"], ["duplicate result"]),
        ([[call("a"), call("a")], "a"], ["duplicate call"]),
        (
            [[call("a", "b"), call("b", "a"), call("c", "c"), call("d")], *"abcd"],
            ["cyclic dependency"] * 3,
        ),
        ([[call("a", "b", "never")], [call("b", "a")], *"ab"], ["unmet dependency"]),
        ([[None]], ["arguments are not JSON", "no result"]),
    ]
    rows = [
        (
            make_tool_call_row(conv_id, turn, *step)
            if isinstance(step, list)
            else result(conv_id, turn, step)
        )
        for conv_id, (steps, _) in enumerate(cases)
        for turn, step in enumerate(steps)
    ]
    for part, (steps, expected_errors) in zip(
        formatted(spark, rows), cases, strict=True
    ):
        assert [
            error.problem for error in part.problems
        ] == expected_errors and not part.valid
        num_calls = sum(len(step) for step in steps if isinstance(step, list))
        assert len(parse_messages([part])) == part.n_messages == len(steps) + num_calls


def test_sorts_random_dependency_graphs_topologically(spark, large_scale_plans):
    rng, rows = random.Random(0), []
    for conv_id in range(20):
        ids = [str(i) for i in rng.sample(range(100), 24)]
        calls = [
            call(call_id, *rng.sample(ids[:i], min(i, rng.randint(0, 3))))
            for i, call_id in enumerate(ids)
        ]
        rows += [
            make_tool_call_row(conv_id, turn, *rng.sample(calls[turn : turn + 8], 8))
            for turn in (0, 8, 16)
        ]
        rows += [result(conv_id, rng.randint(0, 2_000), call_id) for call_id in ids]
    parts = formatted(spark, rows)
    assert len(parts) == 20 and all(
        part.valid and part.n_linked == 24 for part in parts
    )
    for part in parts:
        completed_ids = set()
        messages = parse_messages([part])
        for previous, message in zip(messages, messages[1:]):
            assert set(message.get("depends_on", ())) <= completed_ids
            if message["role"] == "tool":
                assert (previous["role"], previous["id"]) == (
                    "tool_call",
                    message["id"],
                )
                completed_ids.add(message["id"])


def test_sorts_long_dependency_chain_in_single_message(spark):
    ids = [str(i) for i in range(1_500)]
    chain = [call(call_id, *ids[max(i - 1, 0) : i]) for i, call_id in enumerate(ids)]
    [part] = formatted(
        spark,
        [
            make_tool_call_row(1, 0, *reversed(chain)),
            *(result(1, 1, call_id) for call_id in ids),
        ],
    )
    assert (
        part.valid
        and [
            message["id"]
            for message in parse_messages([part])
            if message["role"] == "tool"
        ]
        == ids
    )


def test_text_only_conversations_with_edge_case_values_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (None, turn - 3, None if turn % 2 else "user", text)
        for turn, text in enumerate(texts)
    ]
    rows.append((None, None, "user", "no turn"))
    parts = formatted(spark, rows, BASE_SCHEMA)
    assert parse_messages(parts) == [
        {"content": text, "role": role} for _, _, role, text in rows
    ]
    assert formatted(spark, [], BASE_SCHEMA) == []


def test_splits_large_conversation_into_bounded_parts_preserving_order(spark):
    turns = [*range(200), *[77] * 300, *[None] * 300]
    rows = [(1, turn, "user", str(i), None, None) for i, turn in enumerate(turns)]
    rows += [make_tool_call_row(1, 77, call("a")), result(1, 150, "a")]
    parts = formatted(spark, rows, turns_per_part=8)
    assert max(part.n_messages for part in parts) <= 64
    assert (
        parse_messages(parts) == parse_messages(formatted(spark, rows))
        and len(parse_messages(parts)) == 803
    )


def test_plan_has_no_python_udfs(spark):
    parts_df = format_conversations(
        documents(spark, [make_tool_call_row(1, 1, call("a"))], SCHEMA), TOOLS
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(parts_df))


def test_schema_violations_include_json_path(spark):
    point_schema = {
        "type": "object",
        "properties": {"x": {"type": "number", "minimum": 0, "maximum": 1}},
        "required": ["x"],
    }
    properties = {
        "n": {"type": ["integer", "null"]},
        "mode": {"enum": ["on", 2, None]},
        "code": {"pattern": "^[A-Z]+$"},
        "flag": {"type": "boolean"},
        "points": {"type": "array", "items": point_schema},
    }
    cases = {
        '{"n": 2.0, "mode": null, "code": 7, "flag": false, "points": [{"x": 1e-1}]}': [],
        '{"n": null, "mode": 2.0, "code": "AB", "points": []}': [],
        '{"n": 2.5, "mode": "2"}': [
            "$.n: not integer or null",
            "$.mode: not an allowed value",
        ],
        '{"code": "ab", "flag": "true"}': [
            "$.code: does not match pattern",
            "$.flag: not boolean",
        ],
        '{"points": [{"x": -1}, {"x": 3}]}': [
            "$.points[].x: below minimum",
            "$.points[].x: above maximum",
        ],
        '{"points": [{}, null]}': ["$.points[].x: missing", "$.points[]: not object"],
        '{"points": {}, "other": 1}': ["$: unexpected property", "$.points: not array"],
        "[]": ["$: not object"],
        None: [],
    }
    schema = {"type": "object", "properties": properties, "additionalProperties": False}
    df = create_small_df(spark, [(case,) for case in cases], "value string")
    assert (
        dict(df.select("value", find_violations(parse_json("value"), schema)).collect())
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("value"), {"properties": {"a": {"oneOf": []}}})
