"""Session and latency metrics computed from the spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import latency, sessions
from meterline.queries.inputs import REQUESTS_CTE, read_requests


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its turn count, cost, tokens, first user and model, and duration."""
    return sessions.session_stats(read_requests(spark, data_dir))


SESSION_STATS_SQL = f"""{REQUESTS_CTE}
SELECT
    session_id, count(*) AS turns, sum(spend) AS spend, sum(total_tokens)::BIGINT AS total_tokens,
    first(user_alias ORDER BY start_time, request_id) AS user_alias,
    first(model ORDER BY start_time, request_id) AS model,
    min(start_time) AS start_time, max(end_time) AS end_time,
    (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 6e7 AS duration_min
FROM requests WHERE session_id <> '' GROUP BY session_id HAVING duration_min >= 0"""


def session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and summary statistics for turns, cost and duration."""
    return sessions.session_kpis(session_stats(spark, data_dir))


SESSION_KPIS_SQL = f"""
SELECT
    count(*) AS sessions, avg(turns) AS avg_turns, max(turns) AS max_turns,
    avg(spend) AS avg_cost, median(spend) AS median_cost,
    avg(duration_min) AS avg_duration_min, max(duration_min) AS max_duration_min
FROM ({SESSION_STATS_SQL})"""


def session_turns_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of turns per session with about 25 bins."""
    return sessions.session_turns_histogram(session_stats(spark, data_dir))


SESSION_TURNS_HISTOGRAM_SQL = f"""
SELECT turns // bin_width * bin_width AS bin_start, bin_width, count(*) AS sessions
FROM (
    SELECT turns, greatest(ceil((max(turns) OVER () - min(turns) OVER ()) / 25), 1)::BIGINT AS bin_width
    FROM ({SESSION_STATS_SQL}))
GROUP BY ALL"""


def session_cost_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and length of each session with positive spend."""
    return sessions.session_cost_length(session_stats(spark, data_dir))


SESSION_COST_LENGTH_SQL = f"""
SELECT session_id, user_alias, turns, spend, total_tokens FROM ({SESSION_STATS_SQL}) WHERE spend > 0"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a latency histogram per model, with at most 50 bins shared across models."""
    return latency.latency_histogram(read_requests(spark, data_dir))


LATENCY_HISTOGRAM_SQL = f"""{REQUESTS_CTE}
SELECT model, ((ceil(latency / bin_width) - 1) * bin_width)::INT AS bin_start, bin_width, count(*) AS requests
FROM (SELECT *, ceil(max(latency) OVER () / 50)::INT AS bin_width FROM requests WHERE latency > 0)
GROUP BY ALL"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency."""
    return latency.latency_percentiles(read_requests(spark, data_dir))


LATENCY_PERCENTILES_SQL = f"""{REQUESTS_CTE}
SELECT
    count(*) AS requests, quantile_cont(latency, 0.5) AS p50,
    quantile_cont(latency, 0.95) AS p95, quantile_cont(latency, 0.99) AS p99
FROM requests WHERE latency > 0"""
