"""All chat turns and tools in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from larder.llm.json_schema import find_schema_violations
from larder.llm.tool_calls import format_chats

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
STOP_SCHEMA = {
    "type": "object",
    "properties": {"nights": {"type": "integer", "minimum": 1, "maximum": 9}},
}
TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "unit": {"enum": ["C", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {"type": "array", "items": STOP_SCHEMA | {"required": ["nights"]}},
    },
}


def make_tool_call(call_id, *depends_on, name="free", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_assistant_turn(turn, *calls):
    return turn, "assistant", None, json.dumps(calls), None


def make_tool_turn(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def random_call_graph(size):
    rng = random.Random(size)
    calls = [
        make_tool_call(f"c{i}", *(f"c{j}" for j in range(i) if rng.random() < 0.2))
        for i in range(size)
    ]
    return rng.sample(calls, size)


VALID_CONVERSATION = [
    (0, "user", 'Plan "a" trip\né', None, None),
    make_assistant_turn(
        1,
        make_tool_call("b", "a"),
        make_tool_call("a", name="trip", arguments='{ "unit": "C", "city": "Rome" }'),
    ),
    make_tool_turn(2, "b", "second"),
    make_tool_turn(3, "a", "first"),
    make_tool_turn(3, "a", "first"),
    make_assistant_turn(
        4, make_tool_call("c", "b", arguments={"z": {"y": 1, "x": [2.5]}, "a": None})
    ),
    make_tool_turn(5, "c", "x" * 200_000),
]
INVALID_CONVERSATIONS = {
    "unreadable_calls": [(1, "assistant", "", "[{", None)],
    "missing_id missing_result": [make_assistant_turn(1, make_tool_call(None))],
    "duplicate_id": [
        make_assistant_turn(1, make_tool_call("a")),
        make_assistant_turn(2, make_tool_call("a")),
        make_tool_turn(3, "a"),
    ],
    "missing_result": [make_assistant_turn(1, make_tool_call("a"))],
    "early_result": [
        make_tool_turn(0, "a"),
        make_assistant_turn(1, make_tool_call("a")),
    ],
    "orphan_result": [
        make_assistant_turn(1, make_tool_call("a")),
        make_tool_turn(2, "a"),
        make_tool_turn(3, "a", "again"),
        make_tool_turn(4, None),
    ],
    "unknown_tool": [
        make_assistant_turn(1, make_tool_call("a", name="other")),
        make_tool_turn(2, "a"),
    ],
    "unreadable_arguments": [
        make_assistant_turn(1, make_tool_call("a", name="trip", arguments="{city")),
        make_tool_turn(2, "a"),
    ],
    "required:$.city": [
        make_assistant_turn(1, make_tool_call("a", name="trip")),
        make_tool_turn(2, "a"),
    ],
    "unknown_dependency": [
        make_assistant_turn(1, make_tool_call("a", "nowhere")),
        make_tool_turn(2, "a"),
    ],
    "later_dependency": [
        make_assistant_turn(1, make_tool_call("a", "b")),
        make_tool_turn(2, "a"),
        make_assistant_turn(3, make_tool_call("b")),
        make_tool_turn(4, "b"),
    ],
    "dependency_cycle": [
        make_assistant_turn(1, make_tool_call("a", "b"), make_tool_call("b", "a")),
        make_tool_turn(2, "a"),
        make_tool_turn(3, "b"),
    ],
    "missing_role": [(None, None, None, None, None)],
}
CONVERSATIONS = {
    None: VALID_CONVERSATION,
    100: [make_assistant_turn(1, *random_call_graph(25))],
    101: [
        (index % 3 if index < 90 else index, "user", str(index), None, None)
        for index in range(120)
    ],
    **dict(enumerate(INVALID_CONVERSATIONS.values())),
}


@pytest.fixture(scope="module")
def tools(spark):
    return spark.createDataFrame(
        [("trip", json.dumps(TRIP_SCHEMA)), ("free", None)],
        "name string, parameters string",
    )


@pytest.fixture(scope="module")
def formatted(spark, tools):
    rows = [
        (conv_id, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    extra_columns = {
        name: lit("extra") for name in ("message", "json", "call_id", "part")
    }
    results = format_chats(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA).withColumns(extra_columns),
        tools,
        part_turns=20,
    ).collect()
    return {
        conv_id: [row for row in results if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def test_valid_chat_is_canonical_json_with_ordered_calls_and_linked_results(formatted):
    first_call = {
        "id": "a",
        "name": "trip",
        "arguments": {"city": "Rome", "unit": "C"},
        "result": "first",
    }
    second_call = {
        "id": "b",
        "name": "free",
        "arguments": {},
        "depends_on": ["a"],
        "result": "second",
    }
    third_call = make_tool_call(
        "c", "b", arguments={"z": {"y": 1, "x": [2.5]}, "a": None}
    ) | {"result": "x" * 200_000}
    messages = [
        {"role": "user", "content": 'Plan "a" trip\né'},
        {"role": "assistant", "content": "", "tool_calls": [first_call, second_call]},
        {"role": "assistant", "content": "", "tool_calls": [third_call]},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert list(map(tuple, formatted[None])) == [(None, 0, 0, 3, 3, [], expected_json)]


def test_invalid_chats_report_expected_error_codes(formatted):
    assert [
        " ".join(formatted[conv_id][0].problems)
        for conv_id in range(len(INVALID_CONVERSATIONS))
    ] == list(INVALID_CONVERSATIONS)


def test_tool_calls_are_topologically_sorted(formatted):
    seen_ids = set()
    for call in json.loads(formatted[100][0].json)["messages"][0]["tool_calls"]:
        assert seen_ids.issuperset(call.get("depends_on", []))
        seen_ids.add(call["id"])
    assert len(seen_ids) == 25


def test_long_conversation_is_split_without_losing_messages(formatted):
    parts = [json.loads(row.json)["messages"] for row in formatted[101]]
    assert max(map(len, parts)) < 40
    assert sorted(
        int(message["content"]) for part in parts for message in part
    ) == list(range(120))


def test_arguments_are_validated_at_every_nesting_level(spark):
    cases = {
        '{"city": "Rome", "unit": null, "note": null, "stops": [{"nights": 2.0, "other": 1}]}': [],
        '{"city": 12, "unit": "1"}': ["type:$.city", "enum:$.unit"],
        '{"city": "R", "note": true}': ["minLength:$.city", "type:$.note"],
        '{"city": "Reykjavik", "pets": 1}': [
            "additionalProperties:$.pets",
            "maxLength:$.city",
        ],
        '{"stops": [{"nights": 0}, {}, {"nights": "3"}, {"nights": 9.5}]}': [
            "required:$.city",
            "required:$.stops[1].nights",
            "minimum:$.stops[0].nights",
            "type:$.stops[2].nights",
            "type:$.stops[3].nights",
            "maximum:$.stops[3].nights",
        ],
        "[1]": ["type:$"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string").coalesce(1)
    assert (
        dict(
            df.select(
                "text",
                find_schema_violations(
                    parse_json("text"), lit(json.dumps(TRIP_SCHEMA))
                ),
            ).collect()
        )
        == cases
    )


def test_empty_input_without_tool_columns_returns_no_rows(spark, tools):
    assert (
        format_chats(
            spark.createDataFrame([], CONVERSATION_SCHEMA).drop(
                "tool_calls", "tool_call_id"
            ),
            tools,
        ).collect()
        == []
    )
