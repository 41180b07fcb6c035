"""Schemas and readers for the input tables, stored in a data directory as `<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

from meterline.filesystem import StoragePath

USAGE_OBJECT_SCHEMA = """struct<
    cache_read_input_tokens: bigint,
    cache_creation_input_tokens: bigint,
    prompt_tokens_details: struct<cached_tokens: bigint, cache_creation_tokens: bigint>,
    completion_tokens_details: struct<reasoning_tokens: bigint>>"""

SCHEMAS = {
    # The proxy's flat export: one row per logged call.
    "spend_logs": f"""
        log_id bigint, request_id string, model_raw string, status string, spend double,
        start_time timestamp, end_time timestamp, total_tokens bigint, prompt_tokens bigint,
        completion_tokens bigint, session_id string, user_alias string, team string,
        usage_object {USAGE_OBJECT_SCHEMA}, logged_at timestamp""",
    # The same export as raw JSONL lines.
    "spend_lines": "blob_path string, line_no bigint, line_text string",
    # One nested JSON document per call, as stored under logs/.
    "request_logs": "blob_path string, landed_at timestamp, body string",
    # Lines of the JSONL files under raw/: one call per line, including its full history.
    "call_lines": "blob_path string, line_no bigint, line_text string",
    # Listing of the JSONL files under raw/.
    "raw_blobs": "blob_path string, size_bytes bigint, landed_at timestamp",
    # File-created notifications from the object store.
    "blob_events": """
        event_id string, event_time timestamp,
        payload struct<api: string, url: string, content_length: bigint>""",
    # Pseudonyms assigned so far.
    "user_map": "user_label string, user_alias string",
    # JSONL ingestion progress.
    "ingest_checkpoint": "checkpoint_path string, last_processed_blob string, processed_at timestamp",
}

# By default a file stream ignores files modified over a week before the newest one, which can skip restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from a single Parquet file or a directory of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the input table `name` as a stream that processes each new Parquet file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if StoragePath(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{escape_glob(data_dir)}/{name}[.]parquet"
    return reader.parquet(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
