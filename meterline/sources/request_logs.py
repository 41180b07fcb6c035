"""Parse nested JSON documents (one file per call) into the request table.

The proxy logs most values twice: in its standard logging object and, less reliably, in the enclosing document.
The nested value takes precedence, falling back to the outer one when it is missing, empty or zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from meterline.functions import json_text
from meterline.functions.json_members import JsonMembers, as_number
from meterline.functions.labels import NO_TEAM, UNKNOWN
from meterline.functions.pricing import LIST_PRICES, PriceList
from meterline.functions.reuse import memoize_columns
from meterline.functions.times import parse_instant
from meterline.operators.dedupe import keep_first
from meterline.operators.spread import repartition_for_parallelism
from meterline.sources.request_table import with_derived_columns

LOG_FOLDER = "logs/"
LOG_SUFFIX = ".json"

DOCUMENT_SCHEMA = """
    id string,
    cost string,
    kwargs struct<
        model: string, start_time: string, end_time: string, litellm_session_id: string,
        standard_logging_object: struct<
            id: string, trace_id: string, status: string, model: string, response_cost: string,
            startTime: string, endTime: string,
            total_tokens: string, prompt_tokens: string, completion_tokens: string,
            metadata: struct<
                user_api_key_alias: string, user_api_key_team_alias: string,
                usage_object: struct<
                    cache_read_input_tokens: string, cache_creation_input_tokens: string,
                    prompt_tokens_details: struct<cached_tokens: string, cache_creation_tokens: string>,
                    completion_tokens_details: struct<reasoning_tokens: string>>>>>"""

_LOGGING_OBJECT_PATH = "kwargs.standard_logging_object"
_USAGE_PATH = f"{_LOGGING_OBJECT_PATH}.metadata.usage_object"

# Source fields for each numeric column, in order of precedence.
SPEND_FIELDS = (f"{_LOGGING_OBJECT_PATH}.response_cost", "cost")
TOKEN_FIELDS = {
    "total_tokens": (f"{_LOGGING_OBJECT_PATH}.total_tokens",),
    "prompt_tokens": (f"{_LOGGING_OBJECT_PATH}.prompt_tokens",),
    "completion_tokens": (f"{_LOGGING_OBJECT_PATH}.completion_tokens",),
    "cache_read": (
        f"{_USAGE_PATH}.cache_read_input_tokens",
        f"{_USAGE_PATH}.prompt_tokens_details.cached_tokens",
    ),
    "cache_create": (
        f"{_USAGE_PATH}.cache_creation_input_tokens",
        f"{_USAGE_PATH}.prompt_tokens_details.cache_creation_tokens",
    ),
    "reasoning_tokens": (f"{_USAGE_PATH}.completion_tokens_details.reasoning_tokens",),
}

PARSED_COLUMNS = (
    "blob_path",
    "request_id",
    "spend",
    "model_raw",
    "status",
    "start_time",
    "end_time",
    "total_tokens",
    "prompt_tokens",
    "completion_tokens",
    "session_id",
    "user_alias",
    "team",
    "cache_read",
    "cache_create",
    "reasoning_tokens",
)

# Deduplication keeps each request's first file when sorted by these columns, descending with null end times last.
VERSION_COLUMNS = ("start_time", "end_time", "blob_path")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse and validate batch or streaming (`blob_path`, `body`) rows into `PARSED_COLUMNS`, one row per file.

    `reason` is null for valid files; otherwise it is the first failed check among `path`, `empty`, `malformed`,
    `no_id` and `no_start`. `body` is kept for rejected files only. `unreadable` lists the numeric columns for
    which a non-numeric value was skipped.
    """
    path = col("blob_path")
    body = col("body")
    parsed = col("parsed")
    rejection_reason = (
        when(~(path.startswith(LOG_FOLDER) & path.endswith(LOG_SUFFIX)), "path")
        .when(body.isNull() | (body == ""), "empty")
        .when(~col("is_whole"), "malformed")
        .when(col("request_id").isNull(), "no_id")
        .when(col("start_time").isNull(), "no_start")
    )
    return (
        repartition_for_parallelism(files, "blob_path")
        .select(
            path,
            body,
            json_text.with_pushdown_barrier(
                json_text.parse_wrapped(body, DOCUMENT_SCHEMA)
            ).alias("parsed"),
        )
        .withColumn("document", json_text.unwrap_object(parsed))
        .select(
            path,
            body,
            json_text.is_valid_object(parsed, body).alias("is_whole"),
            *_document_columns(),
        )
        .withColumns(
            {name: parse_instant(col(name)) for name in ("start_time", "end_time")}
        )
        .withColumn("reason", json_text.with_pushdown_barrier(rejection_reason))
        .select(
            *PARSED_COLUMNS,
            "unreadable",
            "reason",
            when(col("reason").isNotNull(), body).alias("body"),
        )
    )


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_documents`, without deduplicating requests."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "body")


def filter_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return `blob_path`, `reason`, `size_bytes` and `body` for the rows rejected by `parse_documents`."""
    size_bytes = zeroifnull(octet_length("body")).cast("bigint").alias("size_bytes")
    return parsed_df.filter(col("reason").isNotNull()).select(
        "blob_path", "reason", size_bytes, "body"
    )


def get_latest_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the `PARSED_COLUMNS` of the latest valid document for each request."""
    valid_df = filter_valid_documents(parsed_df).select(*PARSED_COLUMNS)
    return keep_first(
        valid_df, ["request_id"], [desc(name) for name in VERSION_COLUMNS]
    )


def requests_from_documents(
    parsed_df: DataFrame, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Build the deduplicated request table from the output of `parse_documents`."""
    return with_derived_columns(
        get_latest_documents(parsed_df).drop("blob_path"), prices
    )


@memoize_columns
def _document_columns() -> list[Column]:
    document = JsonMembers(col("document"), col("body"))

    def extract_raw_timestamp(*paths: str) -> Column:
        zero_checks = [as_number(document[path]).eqNullSafe(0) for path in paths]
        return coalesce(
            *[
                when(~is_zero, document.if_set(path))
                for is_zero, path in zip(zero_checks, paths)
            ]
        )

    numeric_fields = {"spend": SPEND_FIELDS, **TOKEN_FIELDS}
    unparseable_cols = [
        when(document.skips_unreadable(*paths), name)
        for name, paths in numeric_fields.items()
    ]
    return [
        document.text(f"{_LOGGING_OBJECT_PATH}.id", "id").alias("request_id"),
        document.amount(*SPEND_FIELDS).alias("spend"),
        document.text(
            f"{_LOGGING_OBJECT_PATH}.model", "kwargs.model", default=""
        ).alias("model_raw"),
        coalesce(document[f"{_LOGGING_OBJECT_PATH}.status"], lit(UNKNOWN)).alias(
            "status"
        ),
        extract_raw_timestamp(
            f"{_LOGGING_OBJECT_PATH}.startTime", "kwargs.start_time"
        ).alias("start_time"),
        extract_raw_timestamp(
            f"{_LOGGING_OBJECT_PATH}.endTime", "kwargs.end_time"
        ).alias("end_time"),
        document.text(
            "kwargs.litellm_session_id", f"{_LOGGING_OBJECT_PATH}.trace_id", default=""
        ).alias("session_id"),
        document.text(
            f"{_LOGGING_OBJECT_PATH}.metadata.user_api_key_alias", default=UNKNOWN
        ).alias("user_alias"),
        document.text(
            f"{_LOGGING_OBJECT_PATH}.metadata.user_api_key_team_alias", default=NO_TEAM
        ).alias("team"),
        *[document.count(*paths).alias(name) for name, paths in TOKEN_FIELDS.items()],
        array_compact(array(*unparseable_cols)).alias("unreadable"),
    ]
