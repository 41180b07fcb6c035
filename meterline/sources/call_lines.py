"""Parse JSONL lines into typed call records.

Clients log the same value under different fields, so most columns coalesce several candidate fields.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    struct,
    substring,
    timestamp_seconds,
    when,
    xxhash64,
)

from meterline.functions import json_text
from meterline.functions.json_members import DECIMAL_NUMBER, JsonMembers
from meterline.functions.labels import UNKNOWN, agent_label
from meterline.functions.reuse import memoize_columns
from meterline.functions.times import date_in_path, parse_instant, utc_date
from meterline.operators.spread import repartition_for_parallelism

# A conversation stored under two dates counts as two sessions.
SESSION_KEY = ("date", "session_id")
CALL_ORDER = ("start_time", "blob_path", "line_no")

# The `metadata` fields that identify a caller, in order of precedence.
IDENTITY_FIELDS = (
    "user_api_key_alias",
    "user",
    "user_api_key_user_id",
    "user_api_key_hash",
)
# Length of the key hash or team ID prefix used as a fallback for a missing name.
SHORT_ID_LENGTH = 12

MESSAGE_SCHEMA = (
    "struct<role: string, content: string, tool_call_id: string, tool_calls: string>"
)
CHOICE_SCHEMA = "struct<finish_reason: string, message: struct<content: string>>"
CALL_SCHEMA = f"""
    id string, litellm_call_id string, session_id string, user_agent string,
    model string, kwargs struct<model: string>,
    startTime string, start_time string, endTime string, end_time string,
    response_cost string, response_ms string,
    proxy_server_request struct<headers: struct<`user-agent`: string>>,
    metadata struct<
        session_id: string, user_api_key_alias: string, user: string, user_api_key_user_id: string,
        user_api_key_hash: string, team_alias: string, team_id: string, user_agent: string,
        spend: string, response_time: string,
        tags: struct<session_id: string, team: string, agent: string>>,
    usage struct<
        prompt_tokens: string, input_tokens: string, completion_tokens: string, output_tokens: string,
        cache_read_input_tokens: string, prompt_tokens_details: struct<cached_tokens: string>>,
    choices array<{CHOICE_SCHEMA}>"""

# Messages and tool definitions make up most of a line, so they are only parsed on request.
PAYLOAD_FIELDS = {
    "messages": [f"messages array<{MESSAGE_SCHEMA}>"],
    "tools": ["tools array<string>"],
    "reply": [],
}


def derive_file_date(path: Column, run_time: datetime | None) -> Column:
    """Return the date in the file path, falling back to the run date."""
    return coalesce(date_in_path(path), utc_date(lit(run_time).cast("timestamp")))


def is_blank(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*+\z")


def classify_line(text: Column, is_object: Column) -> Column:
    """Classify a line as `record` (exactly one JSON object), `blank` (whitespace only) or `bad` (anything else)."""
    return when(is_object, "record").when(is_blank(text), "blank").otherwise("bad")


def parse_lines(
    lines_df: DataFrame, run_time: datetime | None, payloads: Collection[str] = ()
) -> DataFrame:
    """Parse each (`blob_path`, `line_no`, `line_text`) row, adding `date`, `kind`, `line_hash` and the call columns.

    `line_text` is kept for bad lines only. Unparseable timestamps fall back to the timezone-aware `run_time`, so
    reruns are deterministic; if it is None, missing and unparseable timestamps are null. `payloads` selects which of
    `messages`, `tools` and `reply` to add; their strings are still marked (see `json_text`). An existing `date` is
    preserved.
    """
    text = col("line_text")
    payload_fields = [field for name in payloads for field in PAYLOAD_FIELDS[name]]
    parsed = json_text.parse_wrapped(
        json_text.mark_strings(text) if payloads else text, CALL_SCHEMA, *payload_fields
    )
    existing_date = (
        col("date") if "date" in lines_df.columns else lit(None).cast("date")
    ).alias("date")
    columns = [
        *_call_columns(),
        *[_payload_columns()[name] for name in payloads],
        existing_date,
    ]
    return (
        repartition_for_parallelism(lines_df, "blob_path", "line_no")
        .withColumn("parsed", json_text.with_pushdown_barrier(parsed))
        .withColumn(
            "kind",
            json_text.with_pushdown_barrier(
                classify_line(text, json_text.is_valid_object(col("parsed"), text))
            ),
        )
        .withColumn("call", json_text.unwrap_object(col("parsed")))
        .select(
            "blob_path", "line_no", "kind", xxhash64(text).alias("line_hash"), *columns
        )
        .withColumns(_derived_call_columns(run_time))
    )


def filter_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid call records from the output of `parse_lines`."""
    return parsed_df.filter(col("kind") == "record").drop(
        "kind", "line_hash", "line_text"
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of `parse_lines`, with their raw text."""
    return parsed_df.filter(col("kind") == "bad").select(
        "blob_path", "line_no", "line_text", "date"
    )


def count_lines_by_kind(parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by `kind` and find its first bad line number."""
    kind = col("kind")
    return parsed_df.groupBy("blob_path", "date").agg(
        count(kind).alias("lines"),
        count_if(kind == "record").alias("records"),
        count_if(kind == "blank").alias("blank_lines"),
        count_if(kind == "bad").alias("bad_lines"),
        F.min(when(kind == "bad", col("line_no"))).alias("first_bad_line"),
    )


def parse_calls(
    lines_df: DataFrame, run_time: datetime, payloads: Collection[str] = ()
) -> DataFrame:
    """Parse lines and return the valid call records, without deduplicating them."""
    return filter_records(parse_lines(lines_df, run_time, payloads))


@memoize_columns
def _call_columns() -> list[Column]:
    call = JsonMembers(col("call"), col("line_text"))

    def truncate_id(path: str) -> Column:
        return substring(call.if_set(path), 1, SHORT_ID_LENGTH)

    *user_fields, key_hash_field = (f"metadata.{name}" for name in IDENTITY_FIELDS)
    team_cols = (
        call.if_set("metadata.team_alias"),
        truncate_id("metadata.team_id"),
        call.if_set("metadata.tags.team"),
    )
    agent_fields = (
        "metadata.user_agent",
        "metadata.tags.agent",
        "user_agent",
        "proxy_server_request.headers.user-agent",
    )
    columns = {
        "line_text": when(col("kind") == "bad", col("line_text")),
        "session_id": call.text(
            "metadata.session_id",
            "metadata.tags.session_id",
            "session_id",
            default=UNKNOWN,
        ),
        "request_id": call.text("id", "litellm_call_id", default=UNKNOWN),
        "start_time": _extract_raw_timestamp(call, "startTime", "start_time"),
        "end_time": _extract_raw_timestamp(call, "endTime", "end_time", "startTime"),
        "user_id": coalesce(
            call.text(*user_fields), truncate_id(key_hash_field), lit(UNKNOWN)
        ),
        "team": coalesce(*team_cols, lit(UNKNOWN)),
        "agent": call.text(*agent_fields),
        "model": call.text("model", "kwargs.model", default=UNKNOWN),
        "identities": struct(
            *[call.string(f"metadata.{name}").alias(name) for name in IDENTITY_FIELDS]
        ),
        "response_model": call.text("model", default=UNKNOWN),
        "input_tokens": call.count("usage.prompt_tokens", "usage.input_tokens"),
        "output_tokens": call.count("usage.completion_tokens", "usage.output_tokens"),
        "cache_read_tokens": call.count(
            "usage.cache_read_input_tokens", "usage.prompt_tokens_details.cached_tokens"
        ),
        "cost_usd": call.amount("metadata.spend", "response_cost"),
        "latency_ms": call.count("metadata.response_time", "response_ms"),
        "stop_reason": get(_parse_object_array("choices", CHOICE_SCHEMA), 0)[
            "finish_reason"
        ],
    }
    return [column.alias(name) for name, column in columns.items()]


@memoize_columns
def _derived_call_columns(run_time: datetime | None) -> dict[str, Column]:
    """Build a second projection for expressions that reference a coalesced value more than once."""

    def parse_timestamp(name: str) -> Column:
        text = col(name)
        if run_time is None:
            return parse_instant(text)
        timestamp = coalesce(parse_instant(text), lit(run_time))
        return when(text.isNull(), timestamp_seconds(lit(0))).otherwise(timestamp)

    return {
        "date": coalesce("date", derive_file_date(col("blob_path"), run_time)),
        "start_time": parse_timestamp("start_time"),
        "end_time": parse_timestamp("end_time"),
        "agent": agent_label(col("agent")),
        "stop_reason": coalesce(json_text.unmark(col("stop_reason")), lit("")),
    }


@memoize_columns
def _payload_columns() -> dict[str, Column]:
    return {
        "messages": _parse_object_array("messages", MESSAGE_SCHEMA).alias("messages"),
        "tools": col("call.tools").alias("tools"),
        "reply": get(_parse_object_array("choices", CHOICE_SCHEMA), 0)["message"].alias(
            "reply"
        ),
    }


def _extract_raw_timestamp(call: JsonMembers, *fields: str) -> Column:
    """Return the first populated timestamp as text, restoring quotes since only unquoted numbers are epoch seconds."""
    candidates = []
    for field in fields:
        quoted = concat(lit('"'), call[field], lit('"'))
        maybe_quoted_number = call[field].rlike(DECIMAL_NUMBER) & call.source.contains(
            quoted
        )
        candidates += [
            when(maybe_quoted_number, when(call.was_quoted(field), quoted)),
            call.if_set(field),
        ]
    return coalesce(*candidates)


def _parse_object_array(field: str, schema: str) -> Column:
    """Parse an array of objects. A non-object element nulls the whole array, so fall back to per-element parsing."""
    elements = json_text.parse(
        json_text.mark_strings(col("line_text")), f"{field} array<string>"
    )[field]
    fallback = when(
        col("parsed.flawed").isNotNull(), json_text.parse_objects(elements, schema)
    )
    return coalesce(col("call")[field], fallback)
