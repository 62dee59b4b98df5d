"""Format chats with tool calls as canonical JSON, using only built-in DataFrame functions.

A message has `conv_id`, `turn`, `role` and `text`, and optionally `tool_calls` and `tool_call_id`.
`tool_calls` is a JSON array of objects with `id`, `name`, `arguments` and an optional `depends_on` list of
prerequisite call ids. A message with role `tool` is the result of the call referenced by its `tool_call_id`.

Invalid records are not dropped; validation errors are listed in `problems` so that callers can filter on them.
Linking and validation use message metadata only; texts are joined directly to the output message that contains them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    sort_array,
    struct,
    when,
)

from larder.llm.json_schema import find_schema_violations
from larder.llm.rows import materialize_text_lookup
from larder.operators.joins import prepare_lookup
from larder.storage.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
CALL_KEY = ["conversation", "call_id"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Embed tool results in their calling messages, returning `conv_id`, `turn`, `n_calls`, `problems` and `json`.

    `tools` holds each tool's `name` and the JSON Schema of its arguments in `parameters`; for duplicate names,
    the lexicographically greatest schema is used. Calls are sorted topologically and otherwise keep their
    original order. A call is matched to the earliest result with its id in the same conversation; if calls
    share an id, only the earliest is matched. Unmatched results remain separate messages. The JSON is compact,
    with keys sorted at every level and null fields omitted.

    Possible problems are `unreadable_calls`, `missing_id`, `duplicate_id`, `missing_result`, `early_result`,
    `orphan_result`, `unknown_tool`, `unreadable_arguments`, `unknown_dependency`, `later_dependency`,
    `dependency_cycle`, `missing_role`, and any schema keywords the arguments violate (see `json_schema`).

    Null text is treated as empty, identical rows are deduplicated, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    messages = _with_message_keys(messages)
    metadata = materialize(messages.drop("text").distinct())
    calls = materialize(_sort_calls_topologically(metadata))
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(CALL_KEY)
        .agg(_earliest_message("place").alias("first"))
    )
    results = (
        metadata.filter("role = 'tool'")
        .groupBy(CALL_KEY)
        .agg(_earliest_message().alias("result"))
    )
    links = materialize(
        first_calls.join(results.hint("shuffle_hash"), CALL_KEY, "left")
    )

    calls_by_message = _validate_calls(calls, links, tools).groupBy("message")
    calls_by_message = calls_by_message.agg(
        sort_array(collect_list("call")).alias("calls")
    )
    joined = metadata.join(_collect_message_texts(messages, links), "message").join(
        calls_by_message, "message", "left"
    )
    message_problems = _matching_condition_names(
        unreadable_calls=f"nullif(trim(tool_calls), 'null') <> '' AND from_json(tool_calls, '{CALLS_TYPE}') IS NULL",
        orphan_result="role = 'tool'",
        missing_role="role IS NULL",
    )
    return joined.select(
        "conv_id",
        "turn",
        coalesce(array_size("calls"), lit(0)).alias("n_calls"),
        _merge_name_lists(array(message_problems, flatten("calls.problems"))).alias(
            "problems"
        ),
        _message_json().alias("json"),
    )


def format_chats(
    messages: DataFrame, tools: DataFrame, part_turns: int = 512
) -> DataFrame:
    """Aggregate messages into conversations: `conv_id`, `part`, `lane`, `n_messages`, `n_calls`, `problems`, `json`.

    `json` is `{"messages": [...]}`, holding the output of `link_tool_calls` sorted by turn (nulls first), then
    by JSON. To bound row size, a conversation is split into one `part` per `part_turns` turn numbers, and
    a part with more than `part_turns` messages is hash-partitioned further by `lane`.
    A typical conversation is a single row with `part` and `lane` both 0.
    """
    linked = materialize(
        link_tool_calls(messages, tools).withColumn(
            "part", expr(f"floor(coalesce(turn, 0) / {part_turns})")
        )
    ).withColumn("key", struct("conv_id", "part"))
    oversized_parts = (
        linked.groupBy("key")
        .agg(expr(f"ceil(count(*) / {part_turns}) AS lanes"))
        .filter("lanes > 1")
    )
    sorted_messages_sql = (
        "array_join(sort_array(collect_list(struct(turn, json))).json, ',')"
    )
    return (
        linked.join(prepare_lookup(oversized_parts), "key", "left")
        .groupBy(
            "conv_id",
            "part",
            expr("pmod(xxhash64(turn, json), coalesce(lanes, 1))").alias("lane"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            _merge_name_lists(collect_set("problems")).alias("problems"),
            expr(f"""'{{"messages":[' || {sorted_messages_sql} || ']}}' AS json"""),
        )
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add a `message` hash key and a non-null `conversation` key."""

    def optional_column(name: str) -> Column:
        return (col(name) if name in messages.columns else lit(None)).cast("string")

    normalized = messages.select(
        "conv_id",
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
        optional_column("tool_calls").alias("tool_calls"),
        optional_column("tool_call_id").alias("call_id"),
    )
    return normalized.selectExpr(
        "*",
        "left(sha2(to_json(struct(*)), 256), 32) AS message",
        "to_json(array(conv_id)) AS conversation",
    )


def _collect_message_texts(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Build a `texts` map (message key to text) per `message`, covering the message and its tool results.

    Results matched to a call do not get their own row.
    """
    result_callers = links.filter("result IS NOT NULL").selectExpr(
        "result.message", "first.message AS taker"
    )
    is_result = col("role").eqNullSafe("tool")
    results = messages.filter(is_result).join(result_callers, "message", "left")
    texts = results.unionByName(messages.filter(~is_result), allowMissingColumns=True)
    return texts.groupBy(coalesce("taker", "message").alias("message")).agg(
        map_from_entries(collect_set(struct("message", "text"))).alias("texts")
    )


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return one row per call with its original index (`place`) and topological position (`step`).

    Uses Kahn's algorithm: each pass emits the calls with no pending dependencies in the same message.
    `step` is null for calls that are in, or depend on, a cycle.
    """
    indexed_calls_sql = f"transform(from_json(tool_calls, '{CALLS_TYPE}'), (call, place) -> struct(place, call))"
    topological_sort_sql = """aggregate(
        calls,
        named_struct('released', CAST(array() AS array<int>), 'waiting', calls),
        (state, _) -> transform(
            array(filter(state.waiting, one -> arrays_overlap(one.call.depends_on, state.waiting.call.id))),
            blocked -> named_struct(
                'released', state.released || array_except(state.waiting.place, blocked.place), 'waiting', blocked
            )
        )[0],
        state -> state.released
    )"""
    return (
        messages.filter("tool_calls IS NOT NULL")
        .selectExpr("message", "conversation", "turn", f"{indexed_calls_sql} AS calls")
        .withColumn("released", expr(topological_sort_sql))
        .selectExpr("message", "conversation", "turn", "released", "inline(calls)")
        .selectExpr(
            "message",
            "conversation",
            "turn",
            "place",
            "nullif(array_position(released, place), 0) AS step",
            "call.id AS call_id",
            "call.name",
            "call.arguments",
            "array_sort(array_distinct(array_compact(call.depends_on))) AS depends_on",
        )
    )


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Return `message` and a `call` struct that sorts topologically and holds the call's result key and problems."""
    dependencies = calls.selectExpr(
        "message", "place", "conversation", "turn", "explode(depends_on) AS call_id"
    )
    dependencies = dependencies.join(links.drop("result"), CALL_KEY, "left").groupBy(
        "message", "place"
    )
    dependencies = dependencies.agg(
        expr("bool_or(first IS NULL) AS unknown"),
        expr("bool_or(first.turn > turn) AS later"),
    )
    schemas = tools.groupBy("name").agg(
        expr("coalesce(max(parameters), '{}') AS parameters")
    )
    joined = (
        calls.join(links.hint("shuffle_hash"), CALL_KEY, "left")
        .join(
            materialize_text_lookup(
                schemas, octet_length(concat("name", "parameters"))
            ),
            "name",
            "left",
        )
        .join(dependencies, ["message", "place"], "left")
        .withColumn("value", expr("try_parse_json(coalesce(arguments, '{}'))"))
    )
    problems = _matching_condition_names(
        missing_id="call_id IS NULL",
        duplicate_id="first.message <> message OR first.place <> place",
        missing_result="result IS NULL",
        early_result="result.turn < first.turn",
        unknown_tool="parameters IS NULL",
        unreadable_arguments="value IS NULL",
        unknown_dependency="unknown",
        later_dependency="later",
        dependency_cycle="step IS NULL",
    )
    schema_violations = find_schema_violations(
        col("value"), expr("nvl2(value, parameters, NULL)")
    )
    call = struct(
        expr("step IS NULL AS unordered"),
        "step",
        "place",
        "call_id",
        "name",
        "depends_on",
        expr("to_json(coalesce(value, CAST(arguments AS variant))) AS arguments"),
        expr(
            "if(first.message = message AND first.place = place, result.message, NULL) AS result"
        ),
        _merge_name_lists(array(problems, schema_violations)).alias("problems"),
    )
    return joined.select("message", call.alias("call"))


def _message_json() -> Column:
    """Serialize a message as JSON with sorted keys: struct fields are listed in order, and variants sort their own."""
    return expr("""to_json(named_struct(
            'content', texts[message],
            'role', role,
            'tool_call_id', call_id,
            'tool_calls', transform(calls, call -> named_struct(
                'arguments', parse_json(call.arguments),
                'depends_on', if(size(call.depends_on) > 0, call.depends_on, NULL),
                'id', call.call_id,
                'name', call.name,
                'result', texts[call.result]
            ))
        ))""")


def _earliest_message(*tie_breakers: str) -> Column:
    return F.min(
        struct(isnull("turn").alias("undated"), "turn", "message", *tie_breakers)
    )


def _matching_condition_names(**conditions: str) -> Column:
    """Return an array of the names whose SQL condition is true."""
    return array_compact(
        array(*(when(expr(condition), name) for name, condition in conditions.items()))
    )


def _merge_name_lists(name_lists: Column) -> Column:
    """Flatten an array of name arrays into sorted, distinct names, skipping null arrays."""
    return array_sort(array_distinct(flatten(array_compact(name_lists))))
