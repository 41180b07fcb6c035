"""Extract tool invocations and join them to their results within each session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, posexplode, when

from meterline.functions import json_text
from meterline.functions.labels import UNKNOWN
from meterline.operators.dedupe import keep_first
from meterline.sources.call_lines import SESSION_KEY

TOOL_CALL_SCHEMA = "id string, function struct<name: string, arguments: string>"

_CALL_KEY = [*SESSION_KEY, "tool_call_id"]


def is_tool_result() -> Column:
    """Return whether a turn contains the result of a tool call."""
    return (col("role") == "tool") & (col("tool_call_id") != "")


def extract_invocations(turns: DataFrame) -> DataFrame:
    """Extract tool calls, without results, from assistant turns. Missing ids are derived from the message id."""
    tool_calls_json = col("tool_calls")
    parsed_calls = json_text.parse_objects(
        json_text.parse(tool_calls_json, "array<string>"), TOOL_CALL_SCHEMA
    )
    call, position = col("call"), col("position")
    fallback_id = concat_ws("", "message_id", lit("_tc"), when(position > 0, position))
    return (
        turns.filter((col("role") == "assistant") & json_text.is_array(tool_calls_json))
        .drop("position")
        .select("*", posexplode(parsed_calls).alias("position", "call"))
        .filter(call.isNotNull())
        .select(
            coalesce(
                json_text.unmark(json_text.null_if_empty(call["id"])), fallback_id
            ).alias("tool_call_id"),
            "session_id",
            "request_id",
            "turn_index",
            "position",
            coalesce(json_text.unmark(call["function"]["name"]), lit(UNKNOWN)).alias(
                "tool_name"
            ),
            coalesce(
                json_text.member_text(call["function"]["arguments"]), lit("{}")
            ).alias("tool_input"),
            col("start_time").alias("timestamp"),
            "date",
        )
    )


def build_tool_calls_table(turns: DataFrame) -> DataFrame:
    """Return all invocations with their `tool_output`, which is null if there is no matching result.

    If an id is reused within a session, its last result is matched to its last call. Both sides are deduplicated
    before the join, so a frequently repeated id does not become a hot join key.
    """
    calls = extract_invocations(turns)
    order_by = ["turn_index", "position"]
    last_calls = keep_first(
        calls.select(*_CALL_KEY, *order_by),
        _CALL_KEY,
        [desc(name) for name in order_by],
    )
    results = turns.filter(is_tool_result())
    last_results = keep_first(results, _CALL_KEY, [desc("turn_index")])
    outputs = last_calls.join(
        last_results.select(*_CALL_KEY, col("content").alias("tool_output")), _CALL_KEY
    )
    return calls.join(outputs, [*_CALL_KEY, *order_by], "left").select(
        "tool_call_id",
        "session_id",
        "request_id",
        "turn_index",
        "tool_name",
        "tool_input",
        "tool_output",
        "timestamp",
        "date",
    )
