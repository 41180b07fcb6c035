"""A report on tools, MCP servers, skills and coding agents, from the stored conversation tables."""

from datetime import date
from functools import partial

from pyspark.sql.functions import coalesce, col, lit

from meterline.metrics import tools
from meterline.plans.lake import Lake
from meterline.scratch import scratch_scope
from meterline.sinks.reports import new_report_path, write_tables


@scratch_scope()
def publish_tool_report(
    lake: Lake,
    reports_dir: str,
    date_from: date | None = None,
    date_to: date | None = None,
) -> str:
    """Write the report to a new directory and return its path. Both date bounds are inclusive and optional."""
    in_range = col("date").between(
        coalesce(lit(date_from), "date"), coalesce(lit(date_to), "date")
    )
    sessions, responses, calls = (
        lake.table(name).read().filter(in_range)
        for name in ("sessions", "model_responses", "tool_calls")
    )
    table_builders = {
        "tool_usage": partial(tools.tool_usage, calls, sessions),
        "mcp_server_usage": partial(tools.mcp_server_usage, calls, sessions),
        "skill_usage": partial(tools.skill_usage, calls, sessions),
        "tool_transitions": partial(tools.tool_transitions, calls),
        "agent_usage": partial(tools.agent_usage, sessions, responses, calls),
    }
    output_dir = new_report_path(reports_dir)
    write_tables(lake.spark, output_dir, table_builders)
    return output_dir
