"""The consolidated bill, with calls deduplicated across all four log formats.

bill/                        spend by month, team, user label and model, with no raw IDs
restricted/user_map/         mapping of users to labels
restricted/bill_quarantine/  unbillable records and their rejection reasons, partitioned by source
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, lit, trunc, when

from meterline.concurrency import run_concurrently
from meterline.functions.arithmetic import totals
from meterline.functions.labels import NO_TEAM, UNKNOWN, is_anonymous, model_label
from meterline.functions.times import utc_date
from meterline.operators.dedupe import keep_first
from meterline.privacy.pseudonyms import (
    USER,
    open_restricted_log,
    open_user_map,
    with_labels,
)
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.parquet import PartitionedTable
from meterline.sources.call_lines import parse_lines
from meterline.sources.request_logs import parse_documents
from meterline.sources.spend_lines import parse_spend_log_lines
from meterline.sources.spend_logs import convert_entries_to_requests, rejection_reason

BILL_SCHEMA = """
    month date, team string, user_label string, model string, requests bigint, spend double, prompt_tokens bigint,
    completion_tokens bigint"""
# Rows from `spend_logs` use `log_id` as `line_no`. `text` is null when the record can be looked up in the source.
QUARANTINE_SCHEMA = (
    "blob_path string, line_no bigint, reason string, text string, source string"
)

_SUM_COLUMNS = ("spend", "prompt_tokens", "completion_tokens")
_CALL_COLUMNS = (
    "request_id",
    "start_time",
    "user_alias",
    "team",
    "model_raw",
    *_SUM_COLUMNS,
    "reason",
)


class LogSources(NamedTuple):
    """The four log sources, in order of precedence for duplicate calls with the same start time."""

    request_logs: DataFrame
    spend_logs: DataFrame
    spend_lines: DataFrame
    call_lines: DataFrame


@scratch_scope()
def publish_bill(
    sources: LogSources, output_dir: str, known_users: DataFrame | None = None
) -> DataFrame:
    """Overwrite the bill and its quarantine table, add new users to the user map, and return the stored bill.

    Calls without a request ID or a parseable start time cannot be deduplicated, so they are not billed.
    """
    spark = sources.request_logs.sparkSession
    entries = union_log_entries(sources)
    bill_lines, user_map = run_concurrently(
        spark,
        lambda: materialize(aggregate_bill_lines(deduplicate_billable_calls(entries))),
        lambda: open_user_map(spark, output_dir, known_users),
    )
    bill = PartitionedTable(spark, f"{output_dir}/bill", BILL_SCHEMA, by="month")
    quarantine = PartitionedTable(
        spark,
        f"{output_dir}/restricted/bill_quarantine",
        QUARANTINE_SCHEMA,
        by="source",
    )
    with open_restricted_log(spark, output_dir).change("bill") as txn:
        txn.claim(bill, "bill")
        txn.replace(
            bill, with_labels(bill_lines, {USER: user_map.labels_for(bill_lines, txn)})
        )
        txn.replace(quarantine, entries.dropna(subset="reason"))
    return bill.read()


def union_log_entries(sources: LogSources) -> DataFrame:
    """Union all non-blank log entries into a common schema, with their `source` and any rejection `reason`."""
    readers = (
        _entries_from_documents,
        _entries_from_spend_logs,
        _entries_from_spend_lines,
        _entries_from_call_lines,
    )
    source_dfs = run_concurrently(
        sources.request_logs.sparkSession, *map(partial, readers, sources)
    )
    tagged_dfs = [
        df.withColumn("source", lit(name))
        for name, df in zip(sources._fields, source_dfs, strict=True)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def deduplicate_billable_calls(entries: DataFrame) -> DataFrame:
    """Keep the latest valid entry per request. The sort includes each source's tie-breakers, so one shuffle suffices."""
    precedence = array_position(lit(list(LogSources._fields)), col("source"))
    latest_first = [
        desc("start_time"),
        precedence,
        *map(desc, ("end_time", "blob_path", "line_no")),
    ]
    return keep_first(
        entries.filter(col("reason").isNull()), ["request_id"], latest_first
    )


def aggregate_bill_lines(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls by month, team, `user_alias` and model, keeping the earliest `start_time`."""
    user_alias = col(USER.raw)
    return calls.groupBy(
        trunc(utc_date(col("start_time")), "month").alias("month"),
        "team",
        when(is_anonymous(user_alias), UNKNOWN).otherwise(user_alias).alias(USER.raw),
        model_label(col("model_raw")).alias("model"),
    ).agg(
        count("*").alias("requests"),
        *totals(*_SUM_COLUMNS),
        F.min("start_time").alias("start_time"),
    )


def _entries_from_documents(files: DataFrame) -> DataFrame:
    """Parse request log documents, the only source that uses `end_time` as a deduplication tie-breaker."""
    return materialize(
        parse_documents(files).select(
            *_CALL_COLUMNS, "end_time", "blob_path", col("body").alias("text")
        )
    )


def _entries_from_spend_logs(logs: DataFrame) -> DataFrame:
    entries = convert_entries_to_requests(
        logs, carry=[rejection_reason().alias("reason")]
    )
    return entries.select(*_CALL_COLUMNS, col("log_id").alias("line_no"))


def _entries_from_spend_lines(lines: DataFrame) -> DataFrame:
    entries = convert_entries_to_requests(
        parse_spend_log_lines(lines), carry=[col("reason"), col("line_text")]
    )
    return materialize(
        entries.select(*_CALL_COLUMNS, "log_id.*", col("line_text").alias("text"))
    )


def _entries_from_call_lines(lines: DataFrame) -> DataFrame:
    kind, team = col("kind"), col("team")
    reason = when(kind == "bad", "malformed").when(
        col("request_id") == UNKNOWN, "no_id"
    )
    column_mapping = {
        "user_alias": col("user_id"),
        "team": when(team == UNKNOWN, NO_TEAM).otherwise(team),
        "model_raw": col("model"),
        "spend": col("cost_usd"),
        "prompt_tokens": col("input_tokens"),
        "completion_tokens": col("output_tokens"),
        "reason": reason.otherwise(rejection_reason()),
        "text": col("line_text"),
    }
    entries = (
        parse_lines(lines, run_time=None)
        .filter(kind != "blank")
        .withColumns(column_mapping)
    )
    return materialize(entries.select(*_CALL_COLUMNS, "blob_path", "line_no", "text"))
