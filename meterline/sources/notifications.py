"""Object store file-created notifications, which may include duplicates and events for unrelated files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, instr, substr

JSONL_SUFFIX = ".jsonl"


def filter_jsonl_events(events_df: DataFrame, container: str) -> DataFrame:
    """Filter batch or streaming events to JSONL files in `container` and extract their `blob_path`."""
    url = col("payload.url")
    prefix = f"/{container}/"
    path = substr(url, instr(url, prefix) + len(prefix))
    return events_df.filter(url.contains(prefix) & url.endswith(JSONL_SUFFIX)).select(
        path.alias("blob_path"), "event_id", "event_time"
    )


def aggregate_events_by_file(events_df: DataFrame, container: str) -> DataFrame:
    """Return the delivery count, distinct event count and first and last event time for each JSONL file."""
    return (
        filter_jsonl_events(events_df, container)
        .groupBy("blob_path")
        .agg(
            count("*").alias("deliveries"),
            countDistinct("event_id").alias("events"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
