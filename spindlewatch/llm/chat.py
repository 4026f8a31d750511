"""Format conversations with tool calls as canonical JSON.

Each message has `conv_id`, `turn`, `role` and `text`. Messages that call tools also have
`tool_calls`, and tool results have the matching `tool_call_id`. Both columns are optional. An
*exchange* is a message plus the results of its calls. Processing is per exchange, never per
conversation, so conversations can be arbitrarily long. Links and positions are computed from
message metadata, and the message texts are joined back in from a second scan.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.frames import sanitize_utf8, materialize
from spindlewatch.llm.json_schema import (
    Schema,
    canonical,
    parse_strict_json,
    require_supported_keywords,
    iter_violations,
)
from spindlewatch.operators.ordered import running, total

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
ROLES = ("system", "user", "assistant", "tool")

_CONTENT_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")
_RENDERED_TYPE = pa.struct(
    {"json": pa.string(), "n_messages": pa.int32(), "problems": pa.list_(pa.string())}
)


def link_exchanges(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return a row per exchange: `conv_id`, `position`, `json`, `n_messages`, `n_calls`, `problems`.

    `json` holds the message and its results as comma-separated JSON objects. Calls are sorted
    topologically with ties in input order, and results follow call order. `tools` maps each tool
    name to the JSON Schema of its arguments.

    Invalid messages are kept, with their errors listed in `problems`. Within a conversation, the
    first call with a given ID is linked to the first result with that ID. Later calls are flagged
    `repeated_call_id`; other results stay in place and are flagged `unmatched_result`. Identical
    rows are deduplicated. Messages within a turn are ordered by role, then digest, and null turns
    sort last. Null text is treated as empty, extra columns are ignored, and empty input returns
    no rows.
    """
    for schema in tools.values():
        require_supported_keywords(schema)
    keyed_messages = _add_message_keys(messages)
    metadata = materialize(_extract_message_metadata(keyed_messages))
    calls = metadata.rows.select(
        "conv_id", "key", F.posexplode("calls").alias("index", "call")
    )
    first_calls = (
        calls.filter("call.id IS NOT NULL")
        .groupBy("conv_id", "call.id")
        .agg(F.min(F.struct("key", "index")).alias("call"))
    )
    first_results = (
        metadata.rows.filter("answer IS NOT NULL")
        .groupBy("conv_id", "answer.id")
        .agg(F.min(F.struct("key", "answer.text")).alias("result"))
    )
    links = materialize(
        first_calls.hint("shuffle_hash").join(first_results, ["conv_id", "id"], "left")
    )

    keys = metadata.rows.select("conv_id", "key", "key.digest")
    exchange_keys = keys.join(
        links.rows.select("result.key.digest"), "digest", "anti"
    ).drop("digest")
    positions = running(
        exchange_keys, ["conv_id"], ["key"], before={"position": total(F.lit(1))}
    )
    link = F.struct(
        "call.index", "result.text", F.expr("result.key < call.key AS early")
    )
    message_links = links.rows.groupBy("call.key.digest").agg(
        F.collect_list(link).alias("links")
    )
    exchanges = (
        keyed_messages.select("key.digest", *_CONTENT_COLUMNS)
        .dropDuplicates(["digest"])
        .join(positions.select("key.digest", "conv_id.*", "position"), "digest")
        .join(message_links, "digest", "left")
        .join(_find_satisfied_dependencies(calls, links.rows), "digest", "left")
    )

    @F.arrow_udf("json string, n_messages int, problems array<string>")
    def render(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_render_exchange(exchange.as_py(), tools) for exchange in batch),
            _RENDERED_TYPE,
        )

    rendered_col = render(F.struct(*_CONTENT_COLUMNS, "links", "met"))
    rendered_df = exchanges.select(
        "conv_id", "position", F.size("tool_calls"), rendered_col
    )
    output_df = materialize(
        rendered_df.toDF("conv_id", "position", "n_calls", "shown")
    ).rows
    metadata.remove()
    links.remove()
    return output_df.select(
        "conv_id",
        "position",
        "shown.json",
        "shown.n_messages",
        "n_calls",
        "shown.problems",
    )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], part_exchanges: int = 1000
) -> DataFrame:
    """Serialize each conversation as canonical `{"messages":[...]}` JSON using `link_exchanges`.

    Conversations with more than `part_exchanges` exchanges are split across rows, indexed by a
    zero-based `part`. A call and its result always stay in the same part. A part is `valid` if
    `problems` is empty.
    """
    sorted_exchanges = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    )
    parts = (
        link_exchanges(messages, tools)
        .groupBy("conv_id", F.floor(F.col("position") / part_exchanges).alias("part"))
        .agg(
            sorted_exchanges.alias("own"),
            *(F.sum(name).alias(name) for name in ("n_messages", "n_calls")),
        )
    )
    problems = F.array_distinct(F.flatten("own.problems"))
    return parts.withColumns(
        {
            "valid": F.size(problems) == 0,
            "problems": problems,
            "json": F.concat(
                F.lit('{"messages":['), F.array_join("own.json", ","), F.lit("]}")
            ),
        }
    ).drop("own")


def topological_sort_calls(dependencies: list[set[int]]) -> tuple[list[int], list[int]]:
    """Return call indices in topological order (ties by index) and those blocked by a cycle."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for index, deps in enumerate(dependencies):
        for dependency in deps:
            dependents[dependency].append(index)
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order, [index for index, degree in enumerate(in_degree) if degree]


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Add a `key` struct that sorts messages within a conversation and identifies them by digest."""
    tool_calls, tool_call_id = (
        F.col(name) if name in messages.columns else F.lit(None)
        for name in ("tool_calls", "tool_call_id")
    )
    if "tool_calls" in messages.columns:
        # Round-trip through JSON to match fields by name and fill missing fields with null.
        tool_calls = F.from_json(
            F.to_json(F.array_compact(tool_calls)), TOOL_CALLS_SCHEMA
        )
    normalized_df = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.make_valid_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
        F.coalesce(tool_calls, F.array()).cast(TOOL_CALLS_SCHEMA).alias("tool_calls"),
        F.make_valid_utf8(tool_call_id.cast("string")).alias("tool_call_id"),
    )
    sort_key = F.struct(
        F.col("turn").isNull().alias("undated"),
        F.zeroifnull("turn").alias("turn"),
        F.zeroifnull(F.array_position(F.lit(list(ROLES)), F.col("role"))).alias(
            "speaker"
        ),
        F.unhex(F.sha2(F.to_json(F.struct("*")), 256).substr(1, 32)).alias("digest"),
    )
    # Wrap the conversation ID in a struct to make joins on it null-safe.
    return normalized_df.withColumns({"key": sort_key, "conv_id": F.struct("conv_id")})


def _extract_message_metadata(messages: DataFrame) -> DataFrame:
    """Return a row per distinct message with its call IDs (`calls`) or tool result (`answer`)."""
    calls = F.transform(
        "tool_calls",
        lambda call: F.struct(call.id.alias("id"), call.depends_on.alias("depends_on")),
    )
    is_result = F.isnotnull("tool_call_id") & (F.size("tool_calls") == 0)
    result = F.when(is_result, F.struct(F.col("tool_call_id").alias("id"), "text"))
    return messages.select(
        "conv_id", "key", calls.alias("calls"), result.alias("answer")
    ).distinct()


def _find_satisfied_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """For each message, collect the dependency IDs that refer to calls in earlier messages."""
    return (
        calls.select("conv_id", "key", F.explode("call.depends_on").alias("id"))
        .join(links.select("conv_id", "id", "call"), ["conv_id", "id"])
        .filter("call.key < key")
        .groupBy("key.digest")
        .agg(F.collect_set("id").alias("met"))
    )


def _render_exchange(exchange: dict, tools: Mapping[str, Schema]) -> dict:
    message = {"role": exchange["role"], "content": exchange["text"]}
    problems = []
    if exchange["role"] not in ROLES:
        problems.append("unknown_role")
    if exchange["tool_call_id"] is not None or exchange["role"] == "tool":
        message["tool_call_id"] = exchange["tool_call_id"]
        problems.append(f"unmatched_result {exchange['tool_call_id']}")

    calls = exchange["tool_calls"]
    links = {link["index"]: link for link in exchange["links"] or ()}
    index_by_id = {calls[index]["id"]: index for index in links}
    known_ids = index_by_id.keys() | (exchange["met"] or ())
    dependencies = [set(call["depends_on"] or ()) for call in calls]
    order, blocked = topological_sort_calls(
        [
            {index_by_id[dep] for dep in deps if dep in index_by_id}
            for deps in dependencies
        ]
    )
    problems += [f"cyclic_dependency {calls[index]['id']}" for index in blocked]
    results = []
    for index in order + blocked:
        call, link = calls[index], links.get(index)
        arguments, argument_errors = _parse_and_validate_arguments(call, tools)
        problems += argument_errors
        if link_error := _check_result_link(call, link):
            problems.append(f"{link_error} {call['id']}")
        if not dependencies[index] <= known_ids:
            problems.append(f"unknown_dependency {call['id']}")
        rendered_call = {"id": call["id"], "name": call["name"], "arguments": arguments}
        if dependencies[index]:
            rendered_call["depends_on"] = sorted(dependencies[index], key=str)
        message.setdefault("tool_calls", []).append(rendered_call)
        if link and link["text"] is not None:
            result = {
                "tool_call_id": call["id"],
                "name": call["name"],
                "content": link["text"],
            }
            results.append({"role": "tool", **result})
    json = ",".join(map(canonical, [message, *results]))
    return {"json": json, "n_messages": 1 + len(results), "problems": problems}


def _parse_and_validate_arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw string if malformed) and any validation errors."""
    problems = [] if call["name"] in tools else [f"unknown_tool {call['id']}"]
    try:
        arguments = parse_strict_json(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, f"malformed_arguments {call['id']}"]
    violations = iter_violations(arguments, tools.get(call["name"], True))
    return arguments, problems + [
        f"invalid_arguments {call['id']} {violation}" for violation in violations
    ]


def _check_result_link(call: dict, link: dict | None) -> str | None:
    if link is None:
        return "missing_call_id" if call["id"] is None else "repeated_call_id"
    if link["text"] is None:
        return "missing_result"
    return "result_before_call" if link["early"] else None
