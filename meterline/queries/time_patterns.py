"""Time-based usage queries over the spend logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import time_patterns
from meterline.queries.inputs import REQUESTS_CTE, read_requests

QUARTER = (date(2026, 1, 1), date(2026, 3, 31))


def spend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a heat map of Q1 2026 spend by weekday and ISO week."""
    return time_patterns.spend_calendar(
        read_requests(spark, data_dir, since=QUARTER[0]), *QUARTER
    )


_WEEK_CELLS = ", ".join(
    f"coalesce(sum(spend) FILTER (week(date) = {week}), 0) AS w{week:02d}"
    for week in range(1, 15)
)
SPEND_CALENDAR_SQL = f"""{REQUESTS_CTE}
SELECT number::INT AS weekday, {_WEEK_CELLS}
FROM range(7) days(number)
LEFT JOIN requests ON isodow(date) - 1 = number AND date BETWEEN '2026-01-01' AND '2026-03-31'
GROUP BY number"""


def hourly_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by hour of day and model."""
    return time_patterns.hourly_by_model(read_requests(spark, data_dir))


HOURLY_BY_MODEL_SQL = f"""{REQUESTS_CTE}
SELECT hour(start_time)::INT AS hour, model, sum(spend) AS spend FROM requests GROUP BY ALL"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest spend."""
    return time_patterns.peak_hour(read_requests(spark, data_dir))


PEAK_HOUR_SQL = f"""{REQUESTS_CTE}
SELECT first(hour ORDER BY amount DESC, hour) AS hour, max(amount) AS spend
FROM (SELECT hour(start_time)::INT AS hour, sum(spend) AS amount FROM requests GROUP BY ALL)"""


def dow_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by day of week."""
    return time_patterns.dow_pattern(read_requests(spark, data_dir))


DOW_PATTERN_SQL = f"""{REQUESTS_CTE}
SELECT (isodow(date) - 1)::INT AS weekday, dayname(date) AS dow, sum(spend) AS spend
FROM requests GROUP BY ALL"""


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest day of the week and whether the weekend share of spend suggests automated usage."""
    return time_patterns.weekend_share(read_requests(spark, data_dir))


WEEKEND_SHARE_SQL = f"""
SELECT
    first(dow ORDER BY spend DESC, weekday) AS busiest_day,
    100 * coalesce(sum(spend) FILTER (weekday >= 5), 0) / nullif(sum(spend), 0) AS weekend_pct,
    CASE WHEN weekend_pct > 20 THEN 'automated' ELSE 'business-hours' END AS usage_class
FROM ({DOW_PATTERN_SQL})"""


def weekly_spend_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and request count by ISO week number."""
    return time_patterns.weekly_spend_volume(read_requests(spark, data_dir))


WEEKLY_SPEND_VOLUME_SQL = f"""{REQUESTS_CTE}
SELECT week(date)::INT AS week_num, sum(spend) AS spend, count(*) AS requests FROM requests GROUP BY ALL"""


def spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and week-over-week spend, keeping years separate and zero-filling empty periods."""
    return time_patterns.spend_by_period(read_requests(spark, data_dir))


SPEND_BY_PERIOD_SQL = f"""{REQUESTS_CTE}, calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM requests
), periods AS (
    SELECT
        grain, date_trunc(grain, date)::DATE AS period_start,
        coalesce(sum(spend), 0) AS spend, count(request_id) AS requests
    FROM (SELECT *, unnest(['month', 'week']) AS grain FROM calendar LEFT JOIN requests USING (date))
    GROUP BY ALL
)
SELECT *, 100 * (spend - lag(spend) OVER earlier) / nullif(lag(spend) OVER earlier, 0) AS change_pct
FROM periods WINDOW earlier AS (PARTITION BY grain ORDER BY period_start)"""
