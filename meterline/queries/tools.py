"""Usage queries for tools, MCP servers, skills and coding agents, computed directly from the raw JSONL logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.concurrency import run_concurrently
from meterline.conversations.sessions import (
    build_responses_table,
    build_session_profiles,
    build_sessions_table,
)
from meterline.conversations.tool_calls import (
    extract_invocations,
    build_tool_calls_table,
)
from meterline.metrics import tools
from meterline.queries.inputs import read_calls, read_turns
from meterline.scratch import materialize
from meterline.sources.call_lines import SESSION_KEY


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tool usage by agent and model, including how often calls return a result."""
    return tools.tool_usage(*_load_tool_calls_and_sessions(spark, data_dir))


def mcp_server_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank MCP servers by usage."""
    return tools.mcp_server_usage(*_load_tool_calls_and_sessions(spark, data_dir))


def skill_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills that agents invoke, how widely each is used and when it was first seen."""
    return tools.skill_usage(*_load_tool_calls_and_sessions(spark, data_dir))


def tool_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between consecutive tool calls within a session."""
    return tools.tool_transitions(extract_invocations(read_turns(spark, data_dir)))


def tools_offered_vs_called(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify tools that are offered but rarely used, and tools that are called without being offered."""
    calls, turns = run_concurrently(
        spark,
        lambda: materialize(
            read_calls(spark, data_dir, "tools").select(
                *SESSION_KEY, "start_time", "tools"
            )
        ),
        lambda: read_turns(spark, data_dir),
    )
    return tools.tools_offered_vs_called(calls, extract_invocations(turns))


def agent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily adoption and cost of each coding agent."""
    calls, turns = run_concurrently(
        spark,
        lambda: materialize(read_calls(spark, data_dir).drop("identities")),
        lambda: read_turns(spark, data_dir),
    )
    return tools.agent_usage(
        build_sessions_table(calls, turns),
        build_responses_table(calls),
        extract_invocations(turns),
    )


def _load_tool_calls_and_sessions(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: build_tool_calls_table(read_turns(spark, data_dir)),
        lambda: materialize(build_session_profiles(read_calls(spark, data_dir))),
    )
