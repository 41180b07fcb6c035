"""Tables maintained incrementally from a stream of spend-log entries.

All request tables share one deduplication step. It compares each batch with the stored index of latest entries and
emits signed deltas: +1 with the values of a new latest entry, -1 with those of the entry it supersedes. The index
and the tables are updated atomically. The result is therefore independent of how entries are batched or ordered,
late data is never dropped, and a batch replayed after a failure produces no deltas.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from meterline.concurrency import run_concurrently
from meterline.functions.arithmetic import percent, totals
from meterline.functions.labels import is_failure, model_label
from meterline.functions.times import interval_start, utc_date
from meterline.metrics.sessions import merge_partial_session_stats
from meterline.scratch import materialize
from meterline.sinks.changes import Transaction, TransactionLog
from meterline.sinks.parquet import (
    KeyIndex,
    PartitionedTable,
    Table,
    collect_date_partitions,
)
from meterline.sinks.versions import VersionIndex
from meterline.sources.spend_logs import (
    VERSION_COLUMNS,
    convert_entries_to_requests,
    get_latest_entries,
)
from meterline.streaming.runner import for_each_batch

_LATEST_ENTRY_SCHEMA = """
    request_id string, version struct<start_time: timestamp, log_id: bigint>, end_time timestamp,
    session_id string, user_alias string, model string, spend double, total_tokens bigint,
    logged struct<model_raw: string, status: string, spend: double>"""

# Running totals use decimals so that a request can be retracted without rounding error. Implausibly large
# amounts could overflow the decimal sum, so they are summed separately.
_TOTALS_SCHEMA = (
    "requests bigint, total_tokens bigint, dollars decimal(38,18), huge_dollars double"
)
_TOTALS_COLUMNS = ("requests", "total_tokens", "dollars", "huge_dollars")
_HUGE_DOLLARS_THRESHOLD = 1e9

_SESSION_BOUNDS_SCHEMA = """
    session_id string, opening struct<start_time: timestamp, request_id: string, user_alias: string, model: string>,
    end_time timestamp"""


class StreamingTable(ABC):
    """A date-partitioned table, stored as `name` in an output directory and updated from a stream."""

    name: str
    schema: str
    # Key column for row-level upserts. Tables without a key have a bounded number of rows per date.
    key: str | None = None

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.state_dir = f"{output_dir}/state/{self.name}"
        keys = [self.key] if self.key else []
        self.table = PartitionedTable(
            spark,
            f"{output_dir}/{self.name}",
            self.schema,
            small=not keys,
            searched_by=keys,
        )

    @abstractmethod
    def start(self, logs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the table from a stream of entries."""


class RequestTable(StreamingTable):
    """A table derived from the latest entry of each request."""

    def start(self, logs: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_request_tables_stream(logs, self.output_dir, [self.name], every)

    @abstractmethod
    def apply(self, txn: Transaction, deltas: DataFrame) -> None:
        """Add the entries whose `sign` is +1 and retract those whose `sign` is -1."""


class CurrentEntries(RequestTable):
    """The latest entry of each request, with its values as logged."""

    name = "entries"
    schema = """
        request_id string, log_id bigint, start_time timestamp, end_time timestamp, model_raw string,
        status string, spend double, date date"""
    key = "request_id"

    def apply(self, txn: Transaction, deltas: DataFrame) -> None:
        entries = deltas.select(
            "request_id", "version.*", "end_time", "logged.*", "date", "sign"
        )
        txn.remove(
            self.table, self.table.locate(entries.filter(col("sign") < 0), self.key)
        )
        txn.append(self.table, entries.filter(col("sign") > 0))


class DailySpend(RequestTable):
    """Spend, requests and tokens per date and model. A batch reads only the running totals and its own deltas."""

    name = "daily_spend"
    schema = (
        "date date, model string, spend double, requests bigint, total_tokens bigint"
    )

    def apply(self, txn: Transaction, deltas: DataFrame) -> None:
        totals_table = Table(
            self.spark,
            f"{self.state_dir}/balances",
            f"date date, model string, {_TOTALS_SCHEMA}",
        )
        combined = totals_table.read().unionByName(
            deltas.select("date", "model", *_signed_totals_columns())
        )
        updated_totals = materialize(
            combined.groupBy("date", "model")
            .agg(*totals(*_TOTALS_COLUMNS))
            .filter(col("requests") > 0)
        )
        txn.clear(totals_table)
        txn.append(totals_table, updated_totals)
        dates = collect_date_partitions(deltas)
        affected_totals = updated_totals.filter(col("date").cast("string").isin(dates))
        txn.replace(
            self.table, affected_totals.withColumn("spend", _spend_from_totals()), dates
        )


class SessionStats(RequestTable):
    """The rows of `session_stats`, partitioned by session start date.

    Sums are updated from deltas, but the first request and latest end time cannot be retracted. A session's requests
    are reread from a per-session index only if it loses one of these bounds and no new entry extends beyond it.
    """

    name = "sessions"
    schema = """
        session_id string, turns bigint, spend double, total_tokens bigint, user_alias string, model string,
        start_time timestamp, end_time timestamp, duration_min double, date date"""
    key = "session_id"

    def apply(self, txn: Transaction, deltas: DataFrame) -> None:
        totals_index = KeyIndex(
            self.spark,
            f"{self.state_dir}/balances",
            f"{_SESSION_BOUNDS_SCHEMA}, {_TOTALS_SCHEMA}",
            self.key,
        )
        request_index = KeyIndex(
            self.spark,
            f"{self.state_dir}/members",
            f"{_SESSION_BOUNDS_SCHEMA}, requests bigint",
            self.key,
        )
        opening = struct(
            "version.start_time", "request_id", "user_alias", "model"
        ).alias("opening")
        session_deltas = deltas.filter(col(self.key) != "").select(
            self.key, opening, "end_time", *_signed_totals_columns()
        )
        stored_totals = materialize(totals_index.rows_for(session_deltas))
        updated_totals = self._current_balances(
            stored_totals.select(*session_deltas.columns), session_deltas, request_index
        )

        txn.append(request_index, session_deltas)
        txn.remove(totals_index, stored_totals)
        txn.append(totals_index, updated_totals)
        previous_sessions = stored_totals.withColumn(
            "date", utc_date(col("opening.start_time"))
        )
        txn.remove(self.table, self.table.locate(previous_sessions, self.key))
        sessions = merge_partial_session_stats(
            updated_totals.withColumns(
                {"turns": col("requests"), "spend": _spend_from_totals()}
            )
        )
        txn.append(self.table, sessions.withColumn("date", utc_date(col("start_time"))))

    def _current_balances(
        self, stored_totals: DataFrame, deltas: DataFrame, request_index: KeyIndex
    ) -> DataFrame:
        def aggregate_bounds(condition: Column) -> tuple[Column, Column]:
            return F.min(when(condition, col("opening"))), F.max(
                when(condition, col("end_time"))
            )

        has_requests = col("requests") > 0
        (opening, end), (retracted_opening, retracted_end) = aggregate_bounds(
            has_requests
        ), aggregate_bounds(~has_requests)
        bounds_aggs = [opening.alias("opening"), end.alias("end_time")]
        is_stale = coalesce(
            (retracted_opening <= opening) | (retracted_end >= end), lit(False)
        ).alias("is_stale")
        by_session = (
            stored_totals.union(deltas)
            .groupBy(self.key)
            .agg(*bounds_aggs, *totals(*_TOTALS_COLUMNS), is_stale)
        )
        updated_totals = materialize(by_session.filter(has_requests))
        if (
            stale := updated_totals.filter("is_stale").drop("opening", "end_time")
        ).isEmpty():
            return updated_totals

        request_keys = [self.key, "opening", "end_time"]
        request_deltas = request_index.rows_for(stale).unionByName(
            deltas.join(stale, self.key, "semi"), allowMissingColumns=True
        )
        recomputed_bounds = (
            request_deltas.groupBy(*request_keys)
            .agg(*totals("requests"))
            .groupBy(self.key)
            .agg(*bounds_aggs)
        )
        return updated_totals.filter(~col("is_stale")).unionByName(
            materialize(stale.join(recomputed_bounds, self.key))
        )


class FailureRate(StreamingTable):
    """Attempts and failures per model in five-minute windows. Retries count as attempts; exact duplicates do not.

    Each batch increments the stored counts only for entries whose `log_id` is not yet in the index of counted ids.
    """

    name = "failure_rate"
    schema = """
        window_start timestamp, model string, attempts bigint, failures bigint, failure_pct double, date date"""
    interval_seconds = 300

    def start(self, logs: DataFrame, every: str | None = None) -> StreamingQuery:
        start_time = col("start_time")
        attempts = logs.filter(start_time.isNotNull()).select(
            "log_id",
            interval_start(start_time, self.interval_seconds).alias("window_start"),
            model_label(col("model_raw")).alias("model"),
            lit(1).alias("attempts"),
            is_failure().cast("int").alias("failures"),
            utc_date(start_time).alias("date"),
        )
        return for_each_batch(
            attempts, self._count, f"{self.state_dir}/checkpoint", every
        )

    def _count(self, batch: DataFrame) -> None:
        counted_ids = KeyIndex(
            self.spark, f"{self.state_dir}/counted", "log_id bigint", "log_id"
        )
        attempts = materialize(batch.distinct(), self.spark)
        with TransactionLog(self.spark, self.output_dir, f"state/{self.name}").change(
            "count attempts"
        ) as txn:
            txn.claim(self.table, self.name)
            new_attempts = materialize(
                attempts.join(counted_ids.rows_for(attempts), "log_id", "anti")
            )
            if dates := collect_date_partitions(new_attempts):
                combined = self.table.read(dates).unionByName(
                    new_attempts, allowMissingColumns=True
                )
                window_totals = combined.groupBy("date", "window_start", "model").agg(
                    *totals("attempts", "failures")
                )
                failure_pct = percent(col("failures"), col("attempts"))
                txn.replace(
                    self.table,
                    window_totals.withColumn("failure_pct", failure_pct),
                    dates,
                )
                txn.append(counted_ids, new_attempts)


REQUEST_TABLES = {
    table_cls.name: table_cls
    for table_cls in (CurrentEntries, DailySpend, SessionStats)
}


def start_request_tables_stream(
    logs: DataFrame,
    output_dir: str,
    table_names: Collection[str] = tuple(REQUEST_TABLES),
    every: str | None = None,
) -> StreamingQuery:
    """Update the named `REQUEST_TABLES`, plus any already in `output_dir`, from a stream of entries.

    A newly added table is backfilled from the latest entries of all requests during the next batch.
    """
    spark = logs.sparkSession
    state_subdir = "state/requests"
    txn_log = TransactionLog(spark, output_dir, state_subdir)
    index = VersionIndex(
        spark, f"{output_dir}/{state_subdir}/versions", _LATEST_ENTRY_SCHEMA
    )
    passthrough_columns = [
        struct(*VERSION_COLUMNS).alias("version"),
        struct("model_raw", "status", "spend").alias("logged"),
    ]

    def process_batch(batch: DataFrame) -> None:
        candidates = materialize(
            convert_entries_to_requests(
                get_latest_entries(batch), carry=passthrough_columns
            ).select(*index.columns),
            spark,
        )
        with txn_log.change("follow requests") as txn:
            upserted = index.admit(txn, candidates)
            replaced = upserted.dropna(subset="replaced").select("replaced.*")
            additions = _to_signed_deltas(upserted.select(*index.columns), +1)
            existing_names = [name for name in REQUEST_TABLES if txn_log.keeps(name)]
            deltas_by_table = (
                dict.fromkeys(
                    existing_names, additions.union(_to_signed_deltas(replaced, -1))
                )
                if existing_names and not upserted.isEmpty()
                else {}
            )
            if new_names := set(table_names).difference(existing_names):
                unchanged = index.read().join(upserted, "request_id", "anti")
                deltas_by_table |= dict.fromkeys(
                    new_names, additions.union(_to_signed_deltas(unchanged, +1))
                )
            targets = [
                REQUEST_TABLES[name](spark, output_dir) for name in deltas_by_table
            ]
            for target in targets:
                txn.claim(target.table, target.name)
            run_concurrently(
                spark,
                *[
                    partial(target.apply, txn, deltas_by_table[target.name])
                    for target in targets
                ],
            )

    return for_each_batch(
        logs, process_batch, f"{output_dir}/{state_subdir}/checkpoint", every
    )


def _to_signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.withColumns(
        {"sign": lit(sign).cast("bigint"), "date": utc_date(col("version.start_time"))}
    )


def _signed_totals_columns() -> list[Column]:
    sign = col("sign")
    spend = sign * col("spend")
    is_huge = F.abs(spend) >= _HUGE_DOLLARS_THRESHOLD
    dollars = when(~is_huge, spend).cast("decimal(38,18)")
    values = [sign, sign * col("total_tokens"), dollars, when(is_huge, spend)]
    return [
        value.alias(name) for name, value in zip(_TOTALS_COLUMNS, values, strict=True)
    ]


def _spend_from_totals() -> Column:
    return col("dollars").cast("double") + col("huge_dollars")
