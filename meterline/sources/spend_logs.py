"""Build the request table from the flat spend-log export.

A request may be logged several times: as exact duplicates, retries or corrections. Deduplication keeps the entry
with the latest start time, breaking ties by latest arrival.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from meterline.functions.arithmetic import finite_or_null, first_nonzero
from meterline.functions.labels import NO_TEAM, UNKNOWN, is_anonymous
from meterline.functions.pricing import LIST_PRICES, PriceList
from meterline.functions.reuse import memoize_columns
from meterline.functions.times import utc_date
from meterline.operators.dedupe import keep_first
from meterline.sources.request_table import with_derived_columns

# Sort key for the entries of one request; the greatest is the latest version.
VERSION_COLUMNS = ("start_time", "log_id")


def filter_valid_entries(logs: DataFrame) -> DataFrame:
    """Return the entries that have a request id and a start time."""
    return logs.filter((col("request_id") != "") & col("start_time").isNotNull())


def rejection_reason() -> Column:
    """Return `no_id` or `no_start` for an invalid entry, and null for a valid one."""
    return when(coalesce("request_id", lit("")) == "", "no_id").when(
        col("start_time").isNull(), "no_start"
    )


def filter_rejected_entries(logs: DataFrame) -> DataFrame:
    """Return the invalid entries with their rejection `reason`."""
    return logs.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def filter_entries_since(logs: DataFrame, start_date: date) -> DataFrame:
    """Return the entries needed for requests from `start_date` on, using a filter that is pushed down to the scan.

    An earlier entry never supersedes a later one. Later entries do supersede earlier ones, so an upper bound is unsafe.
    """
    return logs.filter(
        col("start_time") >= datetime.combine(start_date, time(tzinfo=UTC))
    )


def get_latest_entries(logs: DataFrame) -> DataFrame:
    """Return the latest valid entry for each request, unchanged."""
    return keep_first(
        filter_valid_entries(logs),
        ["request_id"],
        [desc(name) for name in VERSION_COLUMNS],
    )


def convert_entries_to_requests(
    entries: DataFrame, prices: PriceList = LIST_PRICES, carry: Sequence[Column] = ()
) -> DataFrame:
    """Convert entries to request rows, filling in defaults and passing through `log_id` and the `carry` columns."""
    cleaned = entries.select(
        "log_id", "request_id", "start_time", "end_time", *_cleaned_columns(), *carry
    )
    return with_derived_columns(cleaned, prices)


def requests_from_spend_logs(
    logs: DataFrame, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Build the deduplicated request table from a spend-log export."""
    return convert_entries_to_requests(get_latest_entries(logs), prices).drop("log_id")


def find_duplicate_requests(logs: DataFrame) -> DataFrame:
    """Return the requests logged more than once, with their latest entry and spend before and after deduplication."""
    versions = (
        filter_valid_entries(logs)
        .groupBy("request_id", *VERSION_COLUMNS)
        .agg(count("*").alias("copies"), F.max(_spend_or_zero()).alias("spend"))
    )
    latest = F.max(struct(*VERSION_COLUMNS, "spend"))
    return (
        versions.groupBy("request_id")
        .agg(
            F.sum("copies").alias("logged_rows"),
            count("*").alias("versions"),
            latest["log_id"].alias("kept_log_id"),
            F.min("start_time").alias("first_start"),
            latest["start_time"].alias("last_start"),
            size(collect_set(utc_date(col("start_time"))))
            .cast("bigint")
            .alias("dates"),
            latest["spend"].alias("kept_spend"),
            F.sum(col("spend") * col("copies")).alias("logged_spend"),
        )
        .filter(col("logged_rows") > 1)
    )


@memoize_columns
def _cleaned_columns() -> list[Column]:
    usage = col("usage_object")
    details = usage["prompt_tokens_details"]
    alias, team = col("user_alias"), col("team")
    return [
        coalesce("session_id", lit("")).alias("session_id"),
        when(is_anonymous(alias), UNKNOWN).otherwise(alias).alias("user_alias"),
        when(team != "", team).otherwise(NO_TEAM).alias("team"),
        coalesce("model_raw", lit("")).alias("model_raw"),
        coalesce("status", lit(UNKNOWN)).alias("status"),
        _spend_or_zero().alias("spend"),
        *[
            zeroifnull(name).alias(name)
            for name in ("total_tokens", "prompt_tokens", "completion_tokens")
        ],
        first_nonzero(usage["cache_read_input_tokens"], details["cached_tokens"]).alias(
            "cache_read"
        ),
        first_nonzero(
            usage["cache_creation_input_tokens"], details["cache_creation_tokens"]
        ).alias("cache_create"),
        zeroifnull(usage["completion_tokens_details"]["reasoning_tokens"]).alias(
            "reasoning_tokens"
        ),
    ]


def _spend_or_zero() -> Column:
    return zeroifnull(finite_or_null(col("spend")))
