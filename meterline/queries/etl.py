"""Conversation ETL runs and input data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from meterline.conversations.tool_definitions import build_catalogue
from meterline.plans import etl
from meterline.plans.lake import Lake
from meterline.plans.lake_repair import reconcile
from meterline.plans.shared_conversations import SharedConversations
from meterline.queries.inputs import RUN_TIME
from meterline.scratch import new_scratch_path
from meterline.sinks.watermark import Watermark
from meterline.sources.call_lines import parse_calls
from meterline.sources.line_sources import TableLineSource
from meterline.sources.notifications import aggregate_events_by_file
from meterline.sources.tables import read_table

CONTAINER = "usage-lake"


def etl_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all call lines into the five lake tables and return row counts per date."""
    return etl.run_etl(
        read_table(spark, data_dir, "call_lines"),
        new_scratch_path(spark, "lake"),
        RUN_TIME,
    )


def etl_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load from the stored watermark and report the rebuilt date partitions."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.watermark.advance(_read_watermark(spark, data_dir))
    return etl.load_incremental(TableLineSource(spark, data_dir), lake, RUN_TIME)


def etl_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables as of the stored watermark, ingest late-arriving files, and report the changes."""
    source = TableLineSource(spark, data_dir)
    watermark = _read_watermark(spark, data_dir)
    late_files = source.listing().filter(watermark.is_late())
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.rebuild(
        source.lines_where(~watermark.is_pending()).join(
            late_files, "blob_path", "left_anti"
        ),
        RUN_TIME,
    )
    lake.watermark.advance(watermark)
    return etl.repair_late_files(source, lake, RUN_TIME)


def upsert_tool_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as of the watermark, upsert tool definitions from newer files, and report each change."""
    source = TableLineSource(spark, data_dir)
    is_new = _read_watermark(spark, data_dir).is_pending()
    existing, incoming = (
        build_catalogue(parse_calls(source.lines_where(predicate), RUN_TIME, ["tools"]))
        for predicate in (~is_new, is_new)
    )
    catalogue = Lake(spark, new_scratch_path(spark, "lake")).tool_definitions
    catalogue.merge(existing)
    return catalogue.merge(incoming).drop("input_schema")


def publish_conversation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five lake tables, publish a pseudonymised copy, and summarise its contents per request."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    shared = SharedConversations(spark, new_scratch_path(spark, "shared"))
    lake.rebuild(read_table(spark, data_dir, "call_lines"), RUN_TIME)
    shared.publish(lake, read_table(spark, data_dir, "user_map"))
    return shared.request_contents()


def reconcile_conversation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables up to the stored watermark, merge newer files, and check cross-table consistency."""
    source = TableLineSource(spark, data_dir)
    is_new = _read_watermark(spark, data_dir).is_pending()
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.rebuild(source.lines_where(~is_new), RUN_TIME)
    lake.extend(source.lines_where(is_new), RUN_TIME)
    return reconcile(lake)


def call_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, blank and invalid lines per file, and quarantine the invalid lines."""
    return etl.audit_lines(
        TableLineSource(spark, data_dir), new_scratch_path(spark, "audit"), RUN_TIME
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watermark with statistics on pending and late-arriving files."""
    return etl.ingest_status(
        read_table(spark, data_dir, "raw_blobs"), _read_watermark(spark, data_dir)
    )


INGEST_STATUS_SQL = """
WITH watermark AS (
    SELECT max(last_processed_blob) AS blob, max(processed_at) AS stored_at
    FROM ingest_checkpoint WHERE checkpoint_path = 'checkpoints/watermark.json'
), files AS (
    SELECT *, coalesce(blob_path > (SELECT blob FROM watermark), true) AS pending FROM raw_blobs
)
SELECT
    (SELECT blob FROM watermark) AS last_processed_blob,
    (SELECT make_timestamp(epoch_us(stored_at)) FROM watermark) AS processed_at,
    count(*) AS blobs,
    count(*) FILTER (pending) AS pending_blobs,
    coalesce(sum(size_bytes) FILTER (pending), 0)::BIGINT AS pending_bytes,
    make_timestamp(epoch_us(min(landed_at) FILTER (pending))) AS oldest_pending,
    count(*) FILTER (NOT pending AND landed_at > (SELECT stored_at FROM watermark)) AS late_blobs
FROM files"""


def notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct JSONL files referenced by blob notifications."""
    return aggregate_events_by_file(
        read_table(spark, data_dir, "blob_events"), CONTAINER
    )


NOTIFICATION_PATHS_SQL = """
SELECT
    substr(payload.url, strpos(payload.url, '/usage-lake/') + length('/usage-lake/')) AS blob_path,
    count(*) AS deliveries, count(DISTINCT event_id) AS events,
    make_timestamp(epoch_us(min(event_time))) AS first_event,
    make_timestamp(epoch_us(max(event_time))) AS last_event
FROM blob_events WHERE contains(payload.url, '/usage-lake/') AND ends_with(payload.url, '.jsonl')
GROUP BY 1"""


def _read_watermark(spark: SparkSession, data_dir: str) -> Watermark:
    return Watermark.from_table(read_table(spark, data_dir, "ingest_checkpoint"))
