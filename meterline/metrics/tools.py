"""How tools, MCP servers, skills and coding agents are used, from the conversation tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    regexp_extract,
    transform,
    when,
    zeroifnull,
)

from meterline.conversations.tool_definitions import definition_name, build_catalogue
from meterline.functions import json_text
from meterline.functions.arithmetic import percent, total, totals
from meterline.functions.json_members import JsonMembers
from meterline.functions.labels import UNKNOWN
from meterline.operators.numbering import number_rows
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.call_lines import SESSION_KEY

# MCP tool names have the form mcp__<server>__<tool>.
MCP_TOOL_NAME_PATTERN = r"(?s)\Amcp__(.*?)__(.*)\z"
SKILL_TOOL = "skill"


def tool_usage(tool_calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate call count, response rate and average output length by tool, agent and model."""
    return (
        _with_session(tool_calls, sessions, "tool_name")
        .groupBy("tool_name", "agent", "model")
        .agg(
            count("*").alias("calls"),
            *_session_and_user_counts(),
            count("output_chars").alias("answered_calls"),
            _answered_pct(),
            avg("output_chars").alias("avg_output_chars"),
        )
    )


def mcp_server_usage(tool_calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank MCP servers by call count."""
    server, tool = (
        regexp_extract("tool_name", MCP_TOOL_NAME_PATTERN, group) for group in (1, 2)
    )
    servers_df = (
        _with_session(
            tool_calls.filter((server != "") & (tool != "")), sessions, "tool_name"
        )
        .groupBy(server.alias("server"))
        .agg(
            count("*").alias("calls"),
            countDistinct("tool_name").alias("tools"),
            *_session_and_user_counts(),
            countDistinct("team").alias("teams"),
            _answered_pct(),
        )
    )
    return number_rows(servers_df, "rank", [desc("calls"), "server"]).select(
        "server", "rank", *servers_df.columns[1:]
    )


def skill_usage(tool_calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count invocations per skill, using `unknown` when the tool input has no skill name."""
    tool_input = col("tool_input")
    skill_name = JsonMembers(
        json_text.parse(tool_input, "skill string"), tool_input
    ).string("skill")
    skill = when(
        json_text.is_json_object(tool_input) & (skill_name != ""), skill_name
    ).otherwise(UNKNOWN)
    invocations_df = tool_calls.filter(col("tool_name") == SKILL_TOOL)
    return (
        _with_session(invocations_df, sessions, skill.alias("skill"), "timestamp")
        .groupBy("skill")
        .agg(
            count("*").alias("calls"),
            *_session_and_user_counts(),
            F.min("timestamp").alias("first_used"),
            F.max("timestamp").alias("last_used"),
        )
    )


def tool_transitions(tool_calls: DataFrame) -> DataFrame:
    """Count tool-to-tool transitions between consecutive tool-calling assistant turns in a session.

    Calls without a session ID are excluded because they mix conversations. Each step contains one message's tools.
    """
    turns_df = (
        tool_calls.filter(col("session_id") != UNKNOWN)
        .groupBy(*SESSION_KEY, "turn_index")
        .agg(collect_set("tool_name").alias("tools"))
    )
    steps_df = number_rows(turns_df, "step", ["turn_index"], within=SESSION_KEY)
    from_tools_df = steps_df.select(
        *SESSION_KEY,
        (col("step") + 1).alias("step"),
        explode("tools").alias("from_tool"),
    )
    to_tools_df = steps_df.select(
        *SESSION_KEY, "step", explode("tools").alias("to_tool")
    )
    transitions_df = materialize(
        from_tools_df.join(to_tools_df, [*SESSION_KEY, "step"])
        .groupBy("from_tool", "to_tool")
        .agg(
            count("*").alias("transitions"),
            countDistinct(*SESSION_KEY).alias("sessions"),
        )
    )
    outgoing_totals_df = transitions_df.groupBy("from_tool").agg(
        F.sum("transitions").alias("departures")
    )
    share_pct = percent(col("transitions"), col("departures")).alias("share_pct")
    return salted_lookup_join(transitions_df, outgoing_totals_df, ["from_tool"]).select(
        *transitions_df.columns, share_pct
    )


def tools_offered_vs_called(calls: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Count the sessions in which each tool was offered, called, and both offered and called.

    `calls` contains parsed call records, including the `tools` column.
    """
    tool_names = array_distinct(transform("tools", definition_name))
    offered_df = (
        # Tool lists repeat within a session, so aggregate first to parse each distinct list only once.
        calls.groupBy(*SESSION_KEY, "tools")
        .agg(count("*").alias("offers"))
        .select(*SESSION_KEY, explode(tool_names).alias("tool_name"), "offers")
        .filter(col("tool_name") != "")
    )
    called_df = tool_calls.select(*SESSION_KEY, "tool_name", lit(1).alias("uses"))
    is_offered = col("offers") > 0
    is_called = col("uses") > 0
    usage_df = (
        offered_df.unionByName(called_df, allowMissingColumns=True)
        .groupBy("tool_name", *SESSION_KEY)
        .agg(*totals("offers", "uses"))
        .groupBy("tool_name")
        .agg(
            F.sum("offers").alias("offering_requests"),
            count_if(is_offered).alias("sessions_offered"),
            count_if(is_called).alias("sessions_called"),
            count_if(is_offered & is_called).alias("sessions_both"),
            percent(count_if(is_offered & is_called), count_if(is_offered)).alias(
                "use_pct"
            ),
        )
    )
    named_tools_df = build_catalogue(calls).filter(col("name") != "")
    definition_counts_df = named_tools_df.groupBy(
        col("name").alias("tool_name")
    ).count()
    return usage_df.join(definition_counts_df, "tool_name", "left").select(
        "tool_name", zeroifnull("count").alias("definitions"), *usage_df.columns[1:]
    )


def agent_usage(
    sessions: DataFrame, responses: DataFrame, tool_calls: DataFrame
) -> DataFrame:
    """Aggregate adoption and cost by date and coding agent, attributing each session to the agent that started it."""
    # Pre-aggregate both large tables to one row per session to avoid join skew.
    response_metrics_df = responses.select(
        *SESSION_KEY,
        "cost_usd",
        (col("stop_reason") == "length").cast("int").alias("truncated_responses"),
    )
    call_metrics_df = tool_calls.select(*SESSION_KEY, lit(1).alias("tool_calls"))
    agg_exprs = totals("cost_usd", "truncated_responses", "tool_calls")
    session_totals_df = (
        response_metrics_df.unionByName(call_metrics_df, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(*agg_exprs)
    )
    return (
        sessions.join(session_totals_df, list(SESSION_KEY), "left")
        .groupBy("date", "agent")
        .agg(
            count("*").alias("sessions"),
            countDistinct("user_id").alias("users"),
            *[
                total(f"total_{name}").alias(name)
                for name in ("requests", "messages", "input_tokens", "output_tokens")
            ],
            *agg_exprs,
        )
    )


def _with_session(
    tool_calls: DataFrame, sessions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `columns` and the output length of each tool call, and join its session attributes."""
    projected_df = tool_calls.select(
        *SESSION_KEY, *columns, length("tool_output").alias("output_chars")
    )
    return salted_lookup_join(
        materialize(projected_df),
        sessions.select(*SESSION_KEY, "user_id", "team", "agent", "model"),
        SESSION_KEY,
    )


def _session_and_user_counts() -> list[Column]:
    return [
        countDistinct(*SESSION_KEY).alias("sessions"),
        countDistinct("user_id").alias("users"),
    ]


def _answered_pct() -> Column:
    return percent(count("output_chars"), count("*")).alias("answered_pct")
