"""Overview metrics computed from the spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import overview
from meterline.queries.inputs import REQUESTS_CTE, read_requests


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall spend, request count, active users, tokens, cache savings and failure rate."""
    return overview.overview_kpis(read_requests(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""{REQUESTS_CTE}
SELECT
    coalesce(sum(spend), 0) AS total_spend,
    count(*) AS requests,
    count(DISTINCT user_alias) AS active_users,
    coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
    coalesce(sum(cache_savings), 0) AS cache_savings,
    count(*) FILTER (status = 'failure') AS failures,
    coalesce(100 * avg((status = 'failure')::INT), 0) AS failure_pct
FROM requests"""


def daily_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend and its rolling average over the last seven active days."""
    return overview.daily_spend_trend(read_requests(spark, data_dir))


DAILY_SPEND_TREND_SQL = f"""{REQUESTS_CTE}
SELECT date, sum(spend) AS spend, avg(sum(spend)) OVER (ORDER BY date ROWS 6 PRECEDING) AS rolling_avg
FROM requests GROUP BY date"""


def daily_spend_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest spend and the average daily spend."""
    return overview.daily_spend_peak(read_requests(spark, data_dir))


DAILY_SPEND_PEAK_SQL = f"""{REQUESTS_CTE}
SELECT
    first(date ORDER BY spend DESC, date) AS peak_date, max(spend) AS peak_spend,
    avg(spend) AS avg_daily_spend, count(*) AS active_days
FROM (SELECT date, sum(spend) AS spend FROM requests GROUP BY date)"""


def top_spend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 days by spend."""
    return overview.top_spend_days(read_requests(spark, data_dir))


TOP_SPEND_DAYS_SQL = f"""{REQUESTS_CTE}
SELECT date, sum(spend) AS spend FROM requests GROUP BY date ORDER BY 2 DESC, date LIMIT 20"""


def spend_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's share of spend, grouping models below 2% into one row."""
    return overview.spend_by_model(read_requests(spark, data_dir))


SPEND_BY_MODEL_SQL = f"""{REQUESTS_CTE}, models AS (
    SELECT model, sum(spend) AS amount, sum(sum(spend)) OVER () AS overall FROM requests GROUP BY model
), shown AS (
    SELECT model, amount, overall FROM models WHERE 100 * amount / overall >= 2
    UNION ALL
    SELECT 'Other (<2%)', sum(amount), max(overall) FROM models
    WHERE 100 * amount / overall < 2 HAVING sum(amount) > 0
)
SELECT
    model, amount AS spend, 100 * amount / overall AS pct,
    (row_number() OVER (ORDER BY amount DESC, model))::INT AS position
FROM shown WHERE overall > 0"""


def daily_requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed requests per day."""
    return overview.daily_requests_by_status(read_requests(spark, data_dir))


DAILY_REQUESTS_BY_STATUS_SQL = f"""{REQUESTS_CTE}
SELECT date, count(*) FILTER (status = 'success') AS success, count(*) FILTER (status = 'failure') AS failure
FROM requests GROUP BY date"""


def spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by total spend in ascending order."""
    return overview.spend_by_user(read_requests(spark, data_dir))


SPEND_BY_USER_SQL = f"""{REQUESTS_CTE}
SELECT user_alias, sum(spend) AS spend, row_number() OVER (ORDER BY sum(spend), user_alias) AS position
FROM requests GROUP BY user_alias"""
