"""Build the sessions and model responses tables from parsed call records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, zeroifnull

from meterline.functions.arithmetic import round_half_even, total, totals
from meterline.operators.numbering import number_rows
from meterline.sources.call_lines import CALL_ORDER, SESSION_KEY

COST_DECIMALS = 6


def number_requests(calls: DataFrame) -> DataFrame:
    """Assign a 1-based `request_seq` within each session, ordered by start time, then by file position."""
    requests = calls.select(
        "blob_path", "line_no", *SESSION_KEY, "request_id", "start_time"
    )
    return number_rows(requests, "request_seq", CALL_ORDER, within=SESSION_KEY)


def build_responses_table(calls: DataFrame) -> DataFrame:
    """Return the token counts, cost, latency and stop reason of each call."""
    return calls.select(
        "request_id",
        "session_id",
        col("response_model").alias("model"),
        "input_tokens",
        "output_tokens",
        "cache_read_tokens",
        "cost_usd",
        "latency_ms",
        "stop_reason",
        col("start_time").alias("timestamp"),
        "date",
    )


def build_session_partials(
    calls: DataFrame, previous_partials: DataFrame | None = None
) -> DataFrame:
    """Aggregate totals and the first and last call per session and model, merging in any `previous_partials`."""
    sum_columns = ("input_tokens", "output_tokens", "cost_usd")
    partials = calls.select(
        *SESSION_KEY,
        "model",
        lit(1).alias("requests"),
        *sum_columns,
        struct(*CALL_ORDER, "user_id", "team", "agent").alias("first_call"),
        struct(*CALL_ORDER, "end_time").alias("last_call"),
    )
    if previous_partials is not None:
        partials = partials.union(previous_partials.select(*partials.columns))
    return partials.groupBy(*SESSION_KEY, "model").agg(
        *totals("requests", *sum_columns),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    )


def build_session_profiles(calls: DataFrame) -> DataFrame:
    """Build the sessions table without the message count, which requires the message histories.

    User, team and agent come from the first call, and the end time from the last call to start. The model is the
    most frequently used one, with ties broken by first use. All are aggregates, which avoids a per-session sort.
    """
    return _profiles_from_partials(build_session_partials(calls))


def _profiles_from_partials(partials: DataFrame) -> DataFrame:
    first_call = F.min("first_call")
    return partials.groupBy(*SESSION_KEY).agg(
        *[
            first_call[name].alias(name)
            for name in ("user_id", "team", "agent", "start_time")
        ],
        F.min(struct(-col("requests"), "first_call", "model"))["model"].alias("model"),
        F.max("last_call")["end_time"].alias("end_time"),
        *[
            F.sum(name).alias(f"total_{name}")
            for name in ("requests", "input_tokens", "output_tokens")
        ],
        round_half_even(total("cost_usd"), COST_DECIMALS).alias("total_cost_usd"),
    )


def build_sessions_table(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per session. `messages` is any DataFrame with one row per distinct message of a session."""
    return build_sessions_from_partials(
        build_session_partials(calls), messages.groupBy(*SESSION_KEY).count()
    )


def build_sessions_from_partials(
    partials: DataFrame, message_counts: DataFrame
) -> DataFrame:
    """Build the sessions table from `build_session_partials` rows and each session's message `count` (0 if missing)."""
    return (
        _profiles_from_partials(partials)
        .join(message_counts, list(SESSION_KEY), "left")
        .select(
            "session_id",
            "user_id",
            "team",
            "agent",
            "model",
            "start_time",
            "end_time",
            "total_requests",
            zeroifnull("count").alias("total_messages"),
            "total_input_tokens",
            "total_output_tokens",
            "total_cost_usd",
            "date",
        )
    )


def summarize_session_contents(
    sessions: DataFrame,
    messages: DataFrame,
    tool_calls: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Join each session to its aggregates from the other three tables, for consistency checks."""
    row_count = count("*")
    summaries = [
        responses.groupBy(*SESSION_KEY).agg(row_count.alias("model_responses")),
        messages.groupBy(*SESSION_KEY).agg(
            row_count.alias("messages"),
            max_by("message_id", "turn_index").alias("last_message_id"),
        ),
        tool_calls.groupBy(*SESSION_KEY).agg(
            row_count.alias("tool_calls"),
            count("tool_output").alias("answered_tool_calls"),
        ),
    ]
    for summary in summaries:
        sessions = sessions.join(summary, list(SESSION_KEY), "left")
    count_columns = ["model_responses", "messages", "tool_calls", "answered_tool_calls"]
    return sessions.fillna(0, count_columns).select(
        *SESSION_KEY,
        "user_id",
        "model",
        "start_time",
        "end_time",
        "total_cost_usd",
        *count_columns,
        "last_message_id",
    )
