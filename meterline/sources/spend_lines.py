"""Parse the JSONL spend-log export, which has one flat object per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from meterline.functions import json_text
from meterline.functions.json_members import JsonMembers, as_number
from meterline.functions.reuse import memoize_columns
from meterline.functions.times import parse_instant
from meterline.operators.spread import repartition_for_parallelism
from meterline.sources.call_lines import classify_line
from meterline.sources.spend_logs import rejection_reason
from meterline.sources.tables import USAGE_OBJECT_SCHEMA

ENTRY_SCHEMA = f"""
    request_id string, model string, status string, spend string, startTime string, endTime string,
    total_tokens string, prompt_tokens string, completion_tokens string, session_id string,
    metadata struct<
        user_api_key_alias: string, user_api_key_team_alias: string,
        usage_object: {USAGE_OBJECT_SCHEMA.replace("bigint", "string")}>"""


def parse_spend_log_lines(lines: DataFrame) -> DataFrame:
    """Parse (`blob_path`, `line_no`, `line_text`) rows into entries like those of the `spend_logs` table.

    `log_id` is a struct of file path and line number that orders the entries, and there is no `logged_at`. Blank lines
    are skipped. Invalid entries get a `reason` (`malformed`, `no_id` or `no_start`) and retain their raw text.
    """
    text = col("line_text")
    parsed = col("parsed")
    kind = col("kind")
    reason = when(kind == "bad", "malformed").otherwise(rejection_reason())
    return (
        repartition_for_parallelism(lines, "blob_path", "line_no")
        .withColumn(
            "parsed",
            json_text.with_pushdown_barrier(
                json_text.parse_wrapped(text, ENTRY_SCHEMA)
            ),
        )
        .withColumn(
            "kind",
            json_text.with_pushdown_barrier(
                classify_line(text, json_text.is_valid_object(parsed, text))
            ),
        )
        .filter(kind != "blank")
        .withColumn("entry", when(kind == "record", json_text.unwrap_object(parsed)))
        .select(
            struct("blob_path", "line_no").alias("log_id"),
            *_entry_columns(),
            kind,
            text,
        )
        .withColumn("reason", reason)
        .withColumn("line_text", when(col("reason").isNotNull(), text))
        .drop("kind")
    )


def filter_rejected_lines(entries: DataFrame) -> DataFrame:
    """Return `blob_path`, `line_no`, `line_text` and `reason` for the lines rejected by `parse_spend_log_lines`."""
    return entries.filter(col("reason").isNotNull()).select(
        "log_id.*", "line_text", "reason"
    )


@memoize_columns
def _entry_columns() -> list[Column]:
    entry = JsonMembers(col("entry"), col("line_text"))

    def parse_timestamp(name: str) -> Column:
        return when(~as_number(entry[name]).eqNullSafe(0), parse_instant(entry[name]))

    def parse_counts(prefix: str, *names: str) -> list[Column]:
        return [entry.count(f"{prefix}{name}").alias(name) for name in names]

    usage_prefix = "metadata.usage_object."
    usage_object = struct(
        *parse_counts(
            usage_prefix, "cache_read_input_tokens", "cache_creation_input_tokens"
        ),
        struct(
            *parse_counts(
                f"{usage_prefix}prompt_tokens_details.",
                "cached_tokens",
                "cache_creation_tokens",
            )
        ),
        struct(
            *parse_counts(
                f"{usage_prefix}completion_tokens_details.", "reasoning_tokens"
            )
        ),
    )
    return [
        *[entry[name].alias(name) for name in ("request_id", "status", "session_id")],
        entry["model"].alias("model_raw"),
        entry.amount("spend").alias("spend"),
        parse_timestamp("startTime").alias("start_time"),
        parse_timestamp("endTime").alias("end_time"),
        *parse_counts("", "total_tokens", "prompt_tokens", "completion_tokens"),
        entry["metadata.user_api_key_alias"].alias("user_alias"),
        entry["metadata.user_api_key_team_alias"].alias("team"),
        usage_object.cast(USAGE_OBJECT_SCHEMA).alias("usage_object"),
    ]
