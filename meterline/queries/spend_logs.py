"""Loading, auditing and sharing the flat spend logs."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import spend_load
from meterline.plans.bill import LogSources, publish_bill
from meterline.queries.inputs import LABELLED_REQUESTS_CTE, REQUESTS_CTE, read_requests
from meterline.scratch import new_scratch_path
from meterline.sources.spend_logs import find_duplicate_requests
from meterline.sources.tables import read_table


def load_spend_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spend log export into a table with one cleaned, labelled and priced row per request."""
    requests = spend_load.load_spend_logs(
        read_table(spark, data_dir, "spend_logs"), new_scratch_path(spark, "spend")
    )
    return requests.drop("model_raw", "hour", "dow", "month")


LOAD_SPEND_LOGS_SQL = f"{REQUESTS_CTE} SELECT * FROM requests"


def load_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSONL export into a request table with the same schema as `load_spend_logs`."""
    requests = spend_load.load_spend_lines(
        read_table(spark, data_dir, "spend_lines"), new_scratch_path(spark, "spend")
    )
    return requests.drop("model_raw", "hour", "dow", "month")


def consolidated_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all four log sources into one bill, grouped by month, team, user label and model."""
    sources = LogSources(
        *[read_table(spark, data_dir, name) for name in LogSources._fields]
    )
    return publish_bill(
        sources,
        new_scratch_path(spark, "bill"),
        read_table(spark, data_dir, "user_map"),
    )


def duplicate_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests with duplicate log entries and the spend that would have been double-counted."""
    return find_duplicate_requests(read_table(spark, data_dir, "spend_logs"))


DUPLICATE_REQUEST_AUDIT_SQL = f"""{REQUESTS_CTE}
SELECT
    request_id, count(*) AS logged_rows, count(DISTINCT log_id) AS versions,
    last(log_id ORDER BY start_time, log_id) AS kept_log_id,
    min(start_time) AS first_start, max(start_time) AS last_start, count(DISTINCT start_time::DATE) AS dates,
    last(amount ORDER BY start_time, log_id) AS kept_spend, sum(amount) AS logged_spend
FROM (SELECT *, CASE WHEN isfinite(spend) THEN spend ELSE 0 END AS amount FROM labelled_logs)
WHERE request_id <> '' AND start_time IS NOT NULL
GROUP BY request_id HAVING logged_rows > 1"""


def anonymize_spend_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace identifiers in the full spend history with sequential pseudonyms so it can be shared."""
    known_users = read_table(spark, data_dir, "user_map")
    pseudonymised = spend_load.merge_pseudonymised_requests(
        read_requests(spark, data_dir), new_scratch_path(spark, "shared"), known_users
    )
    return pseudonymised.select(
        "request_label", "session_label", "user_label", "start_time", "spend"
    )


ANONYMIZE_SPEND_LOGS_SQL = f"""{LABELLED_REQUESTS_CTE}, session_labels AS (
    SELECT session_id, printf('sess_%04d', row_number() OVER (ORDER BY min(start_time), session_id)) AS label
    FROM requests WHERE session_id <> '' GROUP BY session_id
)
SELECT
    printf('req_%05d', row_number() OVER (ORDER BY start_time, request_id)) AS request_label,
    coalesce(label, '') AS session_label, user_label, start_time, spend
FROM labelled LEFT JOIN session_labels USING (session_id)"""


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write additive aggregates by date, hour, user, model and status, and register the `usage_cube` SQL view."""
    return spend_load.publish_usage_cube(
        read_requests(spark, data_dir), new_scratch_path(spark, "cube")
    )


USAGE_CUBE_SQL = f"""{REQUESTS_CTE}
SELECT
    date, hour(start_time)::INT AS hour, user_alias, model, status, count(*) AS requests, sum(spend) AS spend,
    sum(total_tokens)::BIGINT AS total_tokens, sum(prompt_tokens)::BIGINT AS prompt_tokens,
    sum(completion_tokens)::BIGINT AS completion_tokens, sum(cache_read)::BIGINT AS cache_read,
    sum(cache_create)::BIGINT AS cache_create, sum(reasoning_tokens)::BIGINT AS reasoning_tokens,
    sum(cache_savings) AS cache_savings, sum(spend_haiku) AS spend_haiku,
    coalesce(sum(latency), 0) AS latency_sum, count(latency) AS latency_count
FROM requests GROUP BY ALL"""
