"""Map raw model names and user agents to canonical labels."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, when

UNKNOWN = "unknown"
NO_TEAM = "No Team"
HAIKU = "Claude Haiku"

Rules = Sequence[tuple[Sequence[str], str]]

# (keywords, label) rules for routed model names. All keywords must match, and the first matching rule wins.
MODEL_RULES: Rules = (
    (("haiku",), HAIKU),
    (("sonnet", "bedrock"), "Claude Sonnet (Bedrock)"),
    (("sonnet",), "Claude Sonnet"),
    (("gpt",), "OpenAI (GPT)"),
    (("openai",), "OpenAI (GPT)"),
    (("opus",), "Claude Opus"),
)

# (keywords, label) rules mapping user-agent strings to coding agents. The first matching rule wins.
AGENT_RULES: Rules = (
    (("claude",), "claude-code"),
    (("cursor",), "claude-code"),
    (("copilot",), "copilot"),
    (("opencode",), "opencode"),
    (("gpt",), "chatgpt"),
)


def label_by_keywords(text: Column, rules: Rules, default: str) -> Column:
    """Return the label of the first rule whose keywords all occur in `text` (case-insensitive)."""
    lowered = lower(text)
    matches = [
        when(reduce(operator.and_, map(lowered.contains, keywords)), label)
        for keywords, label in rules
    ]
    return coalesce(*matches, lit(default))


def model_label(model_raw: Column) -> Column:
    return label_by_keywords(model_raw, MODEL_RULES, "Other")


def agent_label(user_agent: Column) -> Column:
    return label_by_keywords(user_agent, AGENT_RULES, "other")


def is_anonymous(identity: Column) -> Column:
    """Return whether an alias or id is null, empty or `unknown` (case-insensitive)."""
    return identity.isNull() | lower(identity).isin("", UNKNOWN)


def is_failure() -> Column:
    """Return whether a row's `status` is exactly `failure`. Cancelled and unknown outcomes are not failures."""
    return col("status").eqNullSafe("failure")
