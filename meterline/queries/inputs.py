"""Input readers and SQL CTEs shared by most queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterline.conversations.messages import get_first_occurrences, assign_turn_indexes
from meterline.sources.call_lines import parse_calls
from meterline.sources.spend_logs import filter_entries_since, requests_from_spend_logs
from meterline.sources.tables import read_table

# As-of timestamp for the standard reports, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 4, 15, tzinfo=UTC)

# WITH clause defining `entries` (the latest log entry per request) and `requests` (the request table).
REQUESTS_CTE = """
WITH labelled_logs AS (
    SELECT *, CASE
        WHEN lower(model_raw) LIKE '%haiku%' THEN 'Claude Haiku'
        WHEN lower(model_raw) LIKE '%sonnet%' AND lower(model_raw) LIKE '%bedrock%'
            THEN 'Claude Sonnet (Bedrock)'
        WHEN lower(model_raw) LIKE '%sonnet%' THEN 'Claude Sonnet'
        WHEN lower(model_raw) LIKE '%gpt%' OR lower(model_raw) LIKE '%openai%' THEN 'OpenAI (GPT)'
        WHEN lower(model_raw) LIKE '%opus%' THEN 'Claude Opus'
        ELSE 'Other' END AS model
    FROM (
        SELECT * REPLACE (
            make_timestamp(epoch_us(start_time)) AS start_time,
            make_timestamp(epoch_us(end_time)) AS end_time)
        FROM spend_logs)
), entries AS (
    SELECT * FROM labelled_logs
    WHERE request_id <> '' AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY start_time DESC, log_id DESC) = 1
), cleaned AS (
    SELECT
        request_id,
        coalesce(session_id, '') AS session_id,
        CASE WHEN lower(user_alias) NOT IN ('', 'unknown') THEN user_alias ELSE 'unknown' END AS user_alias,
        coalesce(nullif(team, ''), 'No Team') AS team,
        model,
        coalesce(status, 'unknown') AS status,
        CASE WHEN isfinite(spend) THEN spend ELSE 0 END AS spend,
        start_time,
        end_time,
        start_time::DATE AS date,
        CASE WHEN end_time IS NOT NULL
            THEN least(greatest((epoch_us(end_time) - epoch_us(start_time)) / 1e6, 0), 300) END AS latency,
        coalesce(total_tokens, 0) AS total_tokens,
        coalesce(prompt_tokens, 0) AS prompt_tokens,
        coalesce(completion_tokens, 0) AS completion_tokens,
        coalesce(nullif(usage_object.cache_read_input_tokens, 0),
                 usage_object.prompt_tokens_details.cached_tokens, 0) AS cache_read,
        coalesce(nullif(usage_object.cache_creation_input_tokens, 0),
                 usage_object.prompt_tokens_details.cache_creation_tokens, 0) AS cache_create,
        coalesce(usage_object.completion_tokens_details.reasoning_tokens, 0) AS reasoning_tokens
    FROM entries
), requests AS (
    SELECT *,
        greatest(cache_read, 0)::DOUBLE * if(model = 'Claude Haiku', 0.72, 2.70) / 1e6 AS cache_savings,
        (0.80 * prompt_tokens::DOUBLE + 4.00 * completion_tokens::DOUBLE) / 1e6 AS spend_haiku
    FROM cleaned
)"""

# Extends `REQUESTS_CTE` with `labelled`: the requests joined to their `user_label`.
LABELLED_REQUESTS_CTE = f"""{REQUESTS_CTE}, new_users AS (
    SELECT user_alias, row_number() OVER (ORDER BY min(start_time), user_alias) + (
        SELECT coalesce(max(user_label[6:]::BIGINT), 0)
        FROM user_map WHERE user_label SIMILAR TO 'user_[0-9]+') AS number
    FROM requests
    WHERE user_alias <> 'unknown' AND user_alias NOT IN (SELECT user_alias FROM user_map)
    GROUP BY user_alias
), user_labels AS (
    SELECT user_alias, min(user_label) AS user_label FROM user_map WHERE user_alias <> 'unknown' GROUP BY 1
    UNION ALL SELECT user_alias, printf('user_%03d', number) FROM new_users
    UNION ALL SELECT 'unknown', 'user_000'
), labelled AS (
    SELECT * FROM requests JOIN user_labels USING (user_alias)
)"""


def read_requests(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Build the request table from `spend_logs`, optionally limited to dates on or after `since`."""
    logs = read_table(spark, data_dir, "spend_logs")
    return requests_from_spend_logs(
        filter_entries_since(logs, since) if since else logs
    )


def read_calls(spark: SparkSession, data_dir: str, *payloads: str) -> DataFrame:
    """Read and parse `call_lines`, including the specified payloads."""
    return parse_calls(read_table(spark, data_dir, "call_lines"), RUN_TIME, payloads)


def read_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from `call_lines`, deduplicate them, and assign turn indexes."""
    return assign_turn_indexes(
        get_first_occurrences(read_calls(spark, data_dir, "messages"))
    )
