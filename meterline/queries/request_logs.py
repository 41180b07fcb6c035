"""Parsing, loading and reporting on the per-call JSON documents."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from meterline.functions.pricing import PriceList
from meterline.metrics.filters import View
from meterline.plans import reprice, request_load
from meterline.plans.backfill import backfill_requests
from meterline.plans.dashboard import publish_dashboard
from meterline.plans.request_history import changes_by_date
from meterline.plans.request_store import RequestStore
from meterline.plans.reveal import save_pseudonyms
from meterline.privacy import pseudonyms
from meterline.scratch import materialize, new_scratch_path
from meterline.sources.request_logs import (
    PARSED_COLUMNS,
    filter_valid_documents,
    parse_documents,
    requests_from_documents,
)
from meterline.sources.tables import read_table, stream_table
from meterline.streaming.requests import start_request_refresh
from meterline.streaming.runner import await_all

FORTNIGHT_OF_MAIN_MODELS = View(
    date(2026, 3, 23),
    date(2026, 4, 5),
    models=("Claude Sonnet", "Claude Haiku", "OpenAI (GPT)"),
)
# The initial load covers files that landed before this cutoff.
FIRST_LOAD = datetime(2026, 3, 20, tzinfo=UTC)
# List prices after a 25% price increase for Haiku.
DEARER_HAIKU = PriceList(haiku_input=1.00, haiku_cached_input=0.10, haiku_output=5.00)

_LABELS = ("request_label", "session_label", "user_label")
_MAIN_VALUES = (
    "team",
    "model",
    "status",
    "spend",
    "start_time",
    "date",
    "latency",
    "total_tokens",
    "cache_savings",
)


def parse_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid log file into one typed row."""
    return filter_valid_documents(_load_documents(spark, data_dir)).select(
        *PARSED_COLUMNS
    )


def request_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected log files and return them with their rejection reasons."""
    return request_load.quarantine_documents(
        _load_documents(spark, data_dir), new_scratch_path(spark, "rejects")
    ).drop("body")


def request_log_unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded files and columns in which an unparseable numeric value was replaced."""
    return request_load.find_unparseable_numbers(_load_documents(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated, pseudonymised request table used by the dashboard."""
    files, known_users = (
        read_table(spark, data_dir, name) for name in ("request_logs", "user_map")
    )
    return request_load.load_requests(
        files, new_scratch_path(spark, "requests"), known_users
    )


def backfill_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs, backfill the table from the exported history, and return each request with its change type."""
    files, known_users = (
        read_table(spark, data_dir, name) for name in ("request_logs", "user_map")
    )
    output_dir = new_scratch_path(spark, "requests")
    request_load.load_requests(files, output_dir, known_users)
    merged = backfill_requests(read_table(spark, data_dir, "spend_lines"), output_dir)
    return merged.select(*_LABELS, *_MAIN_VALUES, "change")


def maintain_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, backfill, refresh and reload the same table, then return each request with its labels and source."""
    files, known_users = (
        read_table(spark, data_dir, name) for name in ("request_logs", "user_map")
    )
    output_dir = new_scratch_path(spark, "requests")
    in_first_load = coalesce(col("landed_at") < FIRST_LOAD, lit(False))
    store = RequestStore(spark, output_dir, known_users)
    request_load.load_requests(files.filter(in_first_load), output_dir)
    backfill_requests(read_table(spark, data_dir, "spend_lines"), output_dir)
    before_refresh = materialize(
        store.requests.read().withColumnRenamed("request_label", "label_before_refresh")
    )
    await_all(
        start_request_refresh(
            stream_table(spark, data_dir, "request_logs").filter(~in_first_load),
            store,
            every=None,
        )
    )
    request_load.load_requests(files, output_dir)
    requests = store.read_with_origins().join(before_refresh, "request_id", "left")
    return requests.select(
        "request_id", *_LABELS, "label_before_refresh", "source", *_MAIN_VALUES
    )


def request_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-date changes to the request table from an initial load, a backfill and an incremental load."""
    files = read_table(spark, data_dir, "request_logs")
    store = RequestStore(spark, new_scratch_path(spark, "requests"))
    in_first_load = coalesce(col("landed_at") < FIRST_LOAD, lit(False))
    request_load.merge_documents(store, [files.filter(in_first_load)], "load")
    backfill_requests(read_table(spark, data_dir, "spend_lines"), store.log.root)
    request_load.merge_documents(store, [files.filter(~in_first_load)], "load")
    return changes_by_date(store)


def reprice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs, apply new list prices to the stored table, and compare its totals per date and model."""
    request_load.load_requests(
        read_table(spark, data_dir, "request_logs"),
        output_dir := new_scratch_path(spark, "requests"),
    )
    return reprice.reprice_requests(RequestStore(spark, output_dir), DEARER_HAIKU)


def reveal_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs and export the original ID for every user, session and request label. For administrators."""
    files, known_users = (
        read_table(spark, data_dir, name) for name in ("request_logs", "user_map")
    )
    request_load.load_requests(
        files, output_dir := new_scratch_path(spark, "requests"), known_users
    )
    return save_pseudonyms(
        RequestStore(spark, output_dir), new_scratch_path(spark, "revealed")
    )


def upsert_user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new users to the stored user map and return the updated map."""
    return _load_user_map(spark, data_dir).extend(
        requests_from_documents(_load_documents(spark, data_dir))
    )


def reveal_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real identity and spend for each user label. For administrators."""
    requests = requests_from_documents(_load_documents(spark, data_dir)).select(
        "user_alias", "start_time", "spend"
    )
    requests = materialize(requests)
    user_map = _load_user_map(spark, data_dir)
    labelled = pseudonyms.with_labels(
        requests, {pseudonyms.USER: user_map.extend(requests)}
    ).drop("user_alias")
    return pseudonyms.reveal_user_spend(labelled, user_map.read())


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs, publish all dashboard panels for three models over two weeks, and return the headlines."""
    requests = load_requests(spark, data_dir)
    return publish_dashboard(
        requests, new_scratch_path(spark, "reports"), FORTNIGHT_OF_MAIN_MODELS
    ).headlines


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, data_dir, "request_logs"))


def _load_user_map(spark: SparkSession, data_dir: str) -> pseudonyms.UserMap:
    return pseudonyms.open_user_map(
        spark, new_scratch_path(spark, "users"), read_table(spark, data_dir, "user_map")
    )
