"""Per-user metrics from the spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import users
from meterline.queries.inputs import REQUESTS_CTE, read_requests


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend, with activity, failure rate and an efficiency score."""
    return users.user_leaderboard(read_requests(spark, data_dir))


USER_LEADERBOARD_SQL = f"""{REQUESTS_CTE}, users AS (
    SELECT
        user_alias, row_number() OVER (ORDER BY sum(spend) DESC, user_alias) AS rank,
        sum(spend) AS spend, count(*) AS requests, count(DISTINCT session_id) AS sessions,
        sum(total_tokens)::BIGINT AS total_tokens, sum(completion_tokens)::BIGINT AS completion_tokens,
        avg(latency) AS avg_latency, count(*) FILTER (status = 'failure') AS failures,
        sum(cache_savings) AS cache_savings, avg(spend) AS cost_per_req,
        sum(completion_tokens) / greatest(sum(spend), 1e-9) AS output_per_dollar,
        100 * avg((status = 'failure')::INT) AS failure_rate
    FROM requests GROUP BY user_alias
), scored AS (
    SELECT *,
        50 * least(greatest(cache_savings / greatest(spend, 1e-9), 0), 1)
        + 50 * output_per_dollar / nullif(max(output_per_dollar) OVER (), 0) AS score
    FROM users
)
SELECT * EXCLUDE (score),
    CASE WHEN score IS NOT NULL THEN round_even(least(greatest(score, 0), 100), 1) END AS efficiency
FROM scored"""


def user_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, request count, cache hit rate, failure rate and average latency per user."""
    return users.user_insight(read_requests(spark, data_dir))


USER_INSIGHT_SQL = f"""{REQUESTS_CTE}
SELECT
    user_alias, sum(spend) AS spend, count(*) AS requests,
    CASE WHEN sum(prompt_tokens) > 0 THEN 100 * sum(cache_read) / sum(prompt_tokens) ELSE 0 END AS cache_pct,
    100 * avg((status = 'failure')::INT) AS failure_rate, avg(latency) AS avg_latency
FROM requests GROUP BY user_alias"""


def user_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per user."""
    return users.user_daily_spend(read_requests(spark, data_dir))


USER_DAILY_SPEND_SQL = f"""{REQUESTS_CTE}
SELECT user_alias, date, sum(spend) AS spend FROM requests GROUP BY ALL"""


def user_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spend broken down by model."""
    return users.user_model_mix(read_requests(spark, data_dir))


USER_MODEL_MIX_SQL = f"""{REQUESTS_CTE}
SELECT
    user_alias, model, sum(spend) AS spend,
    100 * sum(spend) / nullif(sum(sum(spend)) OVER (PARTITION BY user_alias), 0) AS share_pct
FROM requests GROUP BY user_alias, model"""


def user_token_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prompt, completion, cache-read and cache-creation token counts per user."""
    return users.user_token_mix(read_requests(spark, data_dir))


USER_TOKEN_MIX_SQL = f"""{REQUESTS_CTE}
SELECT user_alias, token_type, sum(amount)::BIGINT AS tokens
FROM (
    SELECT
        user_alias, unnest(['Prompt', 'Completion', 'Cache Read', 'Cache Create']) AS token_type,
        unnest([prompt_tokens, completion_tokens, cache_read, cache_create]) AS amount
    FROM requests)
GROUP BY ALL HAVING tokens > 0"""


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a user's spend exceeded three times their trailing average."""
    return users.spend_spikes(read_requests(spark, data_dir))


SPEND_SPIKES_SQL = f"""{REQUESTS_CTE}, days AS (
    SELECT user_alias, date, sum(amount) AS spend, first(model ORDER BY amount DESC, model) AS top_model
    FROM (SELECT user_alias, date, model, sum(spend) AS amount FROM requests GROUP BY ALL) GROUP BY ALL
)
SELECT user_alias, date, spend, avg(spend) OVER recent AS baseline, spend / baseline AS ratio, top_model
FROM days
WINDOW recent AS (PARTITION BY user_alias ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND baseline > 0 AND spend > 3 * baseline"""
