"""Prompt-cache and reasoning-token metrics from the spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import cache
from meterline.queries.inputs import REQUESTS_CTE, read_requests


def cache_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall prompt-cache usage, hit rate and cost savings."""
    return cache.cache_banner(read_requests(spark, data_dir))


CACHE_BANNER_SQL = f"""{REQUESTS_CTE}
SELECT
    coalesce(sum(cache_read), 0)::BIGINT AS cache_read,
    coalesce(sum(cache_create), 0)::BIGINT AS cache_create,
    coalesce(sum(cache_savings), 0) AS cache_savings,
    CASE WHEN sum(prompt_tokens) > 0 THEN 100 * sum(cache_read) / sum(prompt_tokens) ELSE 0 END AS hit_pct
FROM requests"""


def cache_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cached tokens and the cache hit rate per day."""
    return cache.cache_daily(read_requests(spark, data_dir))


CACHE_DAILY_SQL = f"""{REQUESTS_CTE}
SELECT
    date, sum(cache_read)::BIGINT AS cache_read, sum(prompt_tokens)::BIGINT AS prompt_tokens,
    100 * sum(cache_read) / greatest(sum(prompt_tokens), 1) AS cache_pct
FROM requests GROUP BY date"""


def cache_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache hit rate and savings per user, ranked by ascending hit rate."""
    return cache.cache_by_user(read_requests(spark, data_dir))


CACHE_BY_USER_SQL = f"""{REQUESTS_CTE}
SELECT
    user_alias, sum(cache_read)::BIGINT AS cache_read, sum(prompt_tokens)::BIGINT AS prompt_tokens,
    sum(cache_savings) AS cache_savings, 100 * sum(cache_read) / greatest(sum(prompt_tokens), 1) AS cache_pct,
    row_number() OVER (ORDER BY cache_pct, user_alias) AS position
FROM requests GROUP BY user_alias"""


def cache_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with the highest and lowest cache hit rates."""
    return cache.cache_best_worst(read_requests(spark, data_dir))


CACHE_BEST_WORST_SQL = f"""
WITH users AS (SELECT user_alias, cache_pct, cache_savings FROM ({CACHE_BY_USER_SQL}))
(SELECT 'best' AS kind, * FROM users ORDER BY cache_pct DESC, user_alias LIMIT 1)
UNION ALL
(SELECT 'worst', * FROM users ORDER BY cache_pct, user_alias LIMIT 1)"""


def reasoning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reasoning (extended thinking) tokens per day."""
    return cache.reasoning_daily(read_requests(spark, data_dir))


REASONING_DAILY_SQL = f"""{REQUESTS_CTE}
SELECT date, sum(reasoning_tokens)::BIGINT AS reasoning_tokens
FROM requests WHERE reasoning_tokens > 0 GROUP BY date"""
