"""Filtered views of the spend logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics import filters
from meterline.metrics.filters import View
from meterline.queries.inputs import REQUESTS_CTE, read_requests

TROUBLED_REQUESTS = View(
    date(2026, 2, 1),
    date(2026, 3, 15),
    models=("Claude Sonnet", "Claude Opus", "Claude Haiku"),
    statuses=("failure", "unknown"),
)
SAVED_VIEWS = {
    "open_ended": View(date_from=date(2026, 3, 1)),
    "runner": View(
        date(2026, 1, 1),
        date(2026, 3, 31),
        users=("ci-runner@build.example",),
        statuses=("success",),
    ),
    "before_launch": View(date(2024, 1, 1), date(2024, 12, 31)),
}


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed or unknown-status requests to three Claude models from 1 February to 15 March 2026."""
    return TROUBLED_REQUESTS.of(
        read_requests(spark, data_dir, since=TROUBLED_REQUESTS.date_from)
    ).select(
        "request_id",
        "date",
        "user_alias",
        "model",
        "status",
        "spend",
        "total_tokens",
        "latency",
    )


FILTER_REQUESTS_SQL = f"""{REQUESTS_CTE}
SELECT request_id, date, user_alias, model, status, spend, total_tokens, latency FROM requests
WHERE date BETWEEN '2026-02-01' AND '2026-03-15' AND status IN ('failure', 'unknown')
    AND model IN ('Claude Sonnet', 'Claude Opus', 'Claude Haiku')"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter values: users, models, statuses and date bounds."""
    return filters.filter_domains(read_requests(spark, data_dir))


FILTER_DOMAINS_SQL = f"""{REQUESTS_CTE}
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM (
    SELECT 'user' AS facet, user_alias AS value FROM requests
    UNION SELECT 'model', model FROM requests
    UNION SELECT 'status', status FROM requests
    UNION SELECT 'min_date', min(date)::VARCHAR FROM requests
    UNION SELECT 'max_date', max(date)::VARCHAR FROM requests)
WHERE value IS NOT NULL"""


def view_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and request count of each saved view."""
    return filters.view_info(read_requests(spark, data_dir), SAVED_VIEWS)


VIEW_INFO_SQL = f"""{REQUESTS_CTE}, views(view_name, date_from, date_to, size) AS (
    SELECT 'open_ended', min(date), max(date), count(*) FROM requests
    UNION ALL
    SELECT 'runner', min(date), max(date), count(*) FROM requests
    WHERE date BETWEEN '2026-01-01' AND '2026-03-31'
        AND user_alias = 'ci-runner@build.example' AND status = 'success'
    UNION ALL
    SELECT 'before_launch', min(date), max(date), count(*) FROM requests WHERE year(date) = 2024
)
SELECT
    view_name, date_from, date_to, (date_to - date_from + 1)::INT AS window_days, size AS requests,
    (SELECT count(*) FROM requests) AS total_requests,
    (SELECT (max(date) - min(date) + 1)::INT FROM requests) AS total_days,
    size < (SELECT count(*) FROM requests) AS is_subset
FROM views"""
