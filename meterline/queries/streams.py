"""Queries that run a streaming job over all available input and read the result from its sink."""

from pyspark.sql import DataFrame, SparkSession

from meterline.conversations.sessions import summarize_session_contents
from meterline.plans.lake import ANALYTIC_TABLES, Lake
from meterline.plans.request_store import RequestStore
from meterline.queries.etl import CONTAINER
from meterline.queries.inputs import RUN_TIME, REQUESTS_CTE
from meterline.queries.sessions import SESSION_STATS_SQL
from meterline.scratch import new_scratch_path
from meterline.sources.line_sources import TableLineSource
from meterline.sources.tables import read_table, stream_table
from meterline.streaming import requests, spend
from meterline.streaming.etl import start_line_ingestion, start_notification_ingestion
from meterline.streaming.runner import await_all


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest entry per request from a stream containing duplicates, retries and corrections."""
    return _run_spend_log_stream(spark, data_dir, spend.CurrentEntries).drop("date")


STREAM_DEDUPE_SQL = f"""{REQUESTS_CTE}
SELECT request_id, log_id, start_time, end_time, model_raw, status, spend FROM entries"""


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate spend by day and model."""
    return _run_spend_log_stream(spark, data_dir, spend.DailySpend)


STREAM_DAILY_SPEND_SQL = f"""{REQUESTS_CTE}
SELECT date, model, sum(spend) AS spend, count(*) AS requests, sum(total_tokens)::BIGINT AS total_tokens
FROM requests GROUP BY ALL"""


def stream_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the turn count, cost and duration of each session."""
    return _run_spend_log_stream(spark, data_dir, spend.SessionStats).drop("date")


STREAM_SESSION_STATS_SQL = SESSION_STATS_SQL


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's failure rate over five-minute tumbling windows."""
    return _run_spend_log_stream(spark, data_dir, spend.FailureRate).drop("date")


STREAM_FAILURE_RATE_SQL = f"""{REQUESTS_CTE}
SELECT
    time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start, model, count(DISTINCT log_id) AS attempts,
    count(DISTINCT log_id) FILTER (status = 'failure') AS failures, 100 * failures / attempts AS failure_pct
FROM labelled_logs WHERE start_time IS NOT NULL GROUP BY window_start, model"""


def refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the pseudonymised request table and return it with raw request IDs from the restricted map."""
    store = RequestStore(
        spark, new_scratch_path(spark, "live"), read_table(spark, data_dir, "user_map")
    )
    await_all(
        requests.start_request_refresh(
            stream_table(spark, data_dir, "request_logs"), store, every=None
        )
    )
    label_columns = ("request_label", "session_label", "user_label")
    return store.read_with_origins().select(
        "request_id",
        *label_columns,
        "date",
        "start_time",
        "model",
        "status",
        "spend",
        "total_tokens",
    )


def etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream call lines into the five lake tables and summarise their contents per session."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    await_all(
        start_line_ingestion(
            stream_table(spark, data_dir, "call_lines"), lake, RUN_TIME
        )
    )
    return summarize_session_contents(
        *[lake.table(name).read() for name in ANALYTIC_TABLES]
    )


def etl_on_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on files referenced by blob notifications and return stored row counts per date."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    events = stream_table(spark, data_dir, "blob_events")
    await_all(
        start_notification_ingestion(
            events, CONTAINER, TableLineSource(spark, data_dir), lake, RUN_TIME
        )
    )
    return lake.report()


def _run_spend_log_stream(
    spark: SparkSession, data_dir: str, job: type[spend.StreamingTable]
) -> DataFrame:
    streaming_table = job(spark, new_scratch_path(spark, "live"))
    await_all(streaming_table.start(stream_table(spark, data_dir, "spend_logs")))
    return streaming_table.table.read()
