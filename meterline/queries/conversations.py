"""The conversation tables, and analyses of the histories, straight from the JSONL lines."""

from pyspark.sql import DataFrame, SparkSession

from meterline.conversations import history, stitching
from meterline.conversations.messages import get_first_occurrences, build_messages_table
from meterline.conversations.sessions import (
    number_requests,
    build_responses_table,
    build_sessions_table,
)
from meterline.conversations.tool_calls import build_tool_calls_table
from meterline.conversations.tool_definitions import build_catalogue
from meterline.plans.finetune_export import export_conversations
from meterline.privacy.identities import link_identities
from meterline.privacy.pseudonyms import open_user_map
from meterline.queries.inputs import RUN_TIME, read_calls, read_turns
from meterline.scratch import new_scratch_path
from meterline.sources.tables import read_table


def parse_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its date, session and sequence number within the session."""
    return number_requests(read_calls(spark, data_dir))


def call_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, team, coding agent and model of each call."""
    return read_calls(spark, data_dir).select(
        "blob_path", "line_no", "user_id", "team", "agent", "model"
    )


def etl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table: user, agent, model, time range and totals per session."""
    return build_sessions_table(
        read_calls(spark, data_dir),
        get_first_occurrences(read_calls(spark, data_dir, "messages")),
    )


def etl_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the messages table: each session's deduplicated messages, in order."""
    return build_messages_table(read_turns(spark, data_dir))


def etl_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tool_calls table: each invocation with its input and result."""
    return build_tool_calls_table(read_turns(spark, data_dir))


def etl_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model_responses table: tokens, cost, latency and stop reason per call."""
    return build_responses_table(read_calls(spark, data_dir))


def etl_tool_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue of distinct tool definitions."""
    return build_catalogue(read_calls(spark, data_dir, "tools"))


def message_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate message histories by role and text only, for reconciliation with tables built that way."""
    return history.message_fingerprints(read_calls(spark, data_dir, "messages"))


def history_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each session's input was repeated message history."""
    return history.history_redundancy(read_calls(spark, data_dir, "messages"))


def stitch_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversations from calls that have no session id."""
    return stitching.stitch_conversations(read_calls(spark, data_dir, "messages"))


def link_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases, user ids and key hashes to the person they belong to."""
    return link_identities(read_calls(spark, data_dir))


def finetune_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pseudonymised conversations as chat JSONL and return the exported turns."""
    user_map = open_user_map(
        spark, new_scratch_path(spark, "users"), read_table(spark, data_dir, "user_map")
    )
    lines = read_table(spark, data_dir, "call_lines")
    return export_conversations(
        lines, new_scratch_path(spark, "conversations"), user_map, RUN_TIME
    )
