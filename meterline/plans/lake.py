"""The output directory of the conversation ETL, updated by partition rebuilds or incremental merges.

    sessions/ messages/ tool_calls/ model_responses/    analytic tables, partitioned by date
    tool_definitions/                                   tool catalogue, not partitioned by date
    quarantine/ files/                                  bad lines and per-file line counts, partitioned by date
    ingest_checkpoint/                                  the watermark
    state/                                              lines, turns, session totals, listings, changes, checkpoints

A session never spans dates. Each date partition is hash-bucketed by session, and changing a row rewrites its file.
The state tables hold everything needed to merge new lines without reading other sessions or older raw files. Each run
updates all date-partitioned tables in a single transaction; see `sinks.changes`.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.concurrency import run_concurrently
from meterline.conversations.messages import (
    get_first_occurrences,
    build_messages_table,
    assign_turn_indexes,
)
from meterline.conversations.revision import (
    ChangeSet,
    SessionTails,
    find_new_or_earlier_messages,
    with_turn_key,
)
from meterline.conversations.sessions import (
    build_responses_table,
    build_session_partials,
    build_sessions_from_partials,
    build_sessions_table,
)
from meterline.conversations.tool_calls import build_tool_calls_table
from meterline.conversations.tool_definitions import build_catalogue
from meterline.functions.arithmetic import totals
from meterline.functions.times import date_in_path
from meterline.operators.dedupe import keep_first
from meterline.operators.key_set import KeySet
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.changes import Transaction, TransactionLog
from meterline.sinks.parquet import (
    BucketedTable,
    PartitionedTable,
    Table,
    collect_date_partitions,
)
from meterline.sinks.tool_catalogue import ToolCatalogue
from meterline.sinks.watermark import WatermarkLog
from meterline.sources.call_lines import (
    SESSION_KEY,
    bad_lines,
    derive_file_date,
    is_blank,
    count_lines_by_kind,
    parse_calls,
    parse_lines,
    filter_records,
)

ANALYTIC_TABLES = ("sessions", "messages", "tool_calls", "model_responses")

SCHEMAS = {
    "sessions": """
        session_id string, user_id string, team string, agent string, model string, start_time timestamp,
        end_time timestamp, total_requests bigint, total_messages bigint, total_input_tokens bigint,
        total_output_tokens bigint, total_cost_usd double, date date""",
    "messages": """
        message_id string, session_id string, request_id string, turn_index int, role string, content string,
        token_count int, timestamp timestamp, date date""",
    "tool_calls": """
        tool_call_id string, session_id string, request_id string, turn_index int, tool_name string,
        tool_input string, tool_output string, timestamp timestamp, date date""",
    "model_responses": """
        request_id string, session_id string, model string, input_tokens bigint, output_tokens bigint,
        cache_read_tokens bigint, cost_usd double, latency_ms bigint, stop_reason string,
        timestamp timestamp, date date""",
    "quarantine": "blob_path string, line_no bigint, line_text string, date date",
    "files": """
        blob_path string, date date, lines bigint, records bigint, blank_lines bigint, bad_lines bigint,
        first_bad_line bigint""",
    # Listing metadata for each file, captured before the file was read.
    "state/file_versions": "blob_path string, size_bytes bigint, landed_at timestamp, date date",
    # One row per ingested line. If a line is read twice, the version with the higher `fullness` is kept.
    "state/lines": "blob_path string, line_no bigint, kind string, fullness bigint, line_hash bigint, date date",
    "state/turns": """
        session_id string, turn_index int, turn_key bigint, message_key string, message_id string,
        start_time timestamp, blob_path string, line_no bigint, position int, request_id string, role string,
        content string, tool_call_id string, tool_calls string, date date""",
    "state/session_parts": """
        session_id string, model string, requests bigint, input_tokens bigint, output_tokens bigint, cost_usd double,
        first_call struct<
            start_time: timestamp, blob_path: string, line_no: bigint, user_id: string, team: string, agent: string>,
        last_call struct<start_time: timestamp, blob_path: string, line_no: bigint, end_time: timestamp>, date date""",
}
# Tables bucketed by session, mapped to their additional lookup keys.
_SESSION_TABLE_KEYS = {
    "sessions": [],
    "messages": [],
    "tool_calls": ["tool_call_id", "request_id"],
    "model_responses": [],
    "state/turns": ["turn_key", "tool_call_id", "request_id"],
    "state/session_parts": [],
}
_LINE_KEY = ["blob_path", "line_no"]

# Maximum number of undated files for which the date lookup table is broadcast.
MAX_BROADCAST_FILES = 500_000


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tool_definitions = ToolCatalogue(
            spark, f"{root}/tool_definitions", f"{root}/state/tool_changes"
        )
        self.watermark = WatermarkLog(spark, f"{root}/ingest_checkpoint")
        # A file without a date in its path keeps the date of the run that first read it.
        self.undated_files = Table(
            spark, f"{root}/state/undated_files", "blob_path string, date date"
        )
        self.manifest_dir = f"{root}/state/manifest"
        self.log = TransactionLog(spark, root)

    def table(
        self, name: str, partition_sizes: Mapping[str, int] | None = None
    ) -> PartitionedTable:
        """Return a date-partitioned table from `SCHEMAS`. Writes require `partition_sizes`, in lines per date."""
        path = f"{self.root}/{name}"
        if name in _SESSION_TABLE_KEYS:
            return BucketedTable(
                self.spark,
                path,
                SCHEMAS[name],
                ["session_id", *_SESSION_TABLE_KEYS[name]],
                partition_sizes or {},
            )
        return PartitionedTable(
            self.spark, path, SCHEMAS[name], searched_by=["blob_path"]
        )

    def with_dates(self, files: DataFrame, run_time: datetime) -> DataFrame:
        """Add the `date` partition that each row's `blob_path` is, or will be, stored under."""
        date = coalesce("date", derive_file_date(col("blob_path"), run_time))
        return self._with_given_dates(files).withColumn("date", date)

    @scratch_scope()
    def rebuild(
        self, lines: DataFrame, run_time: datetime, dates: list[str] | None = None
    ) -> list[str]:
        """Overwrite the `dates` partitions (default: all dates in `lines`) from `lines` alone and return the dates."""
        with self.log.change("rebuild") as txn:
            txn.claim(self.table("sessions"), "conversations")
            if dates is None:
                lines = self._with_given_dates(lines)
            else:
                lines = self.with_dates(lines, run_time).filter(
                    col("date").cast("string").isin(dates)
                )
            parsed, occurrences, partition_sizes = self._parse(lines, run_time)
            dates = sorted(partition_sizes) if dates is None else dates
            txn.clear(self.table("state/file_versions"), dates)
            run_concurrently(
                self.spark,
                lambda: self._replace(
                    txn, parsed, occurrences, dict.fromkeys(dates, 0) | partition_sizes
                ),
                lambda: self.tool_definitions.merge(
                    build_catalogue(filter_records(parsed))
                ),
            )
        return dates

    @scratch_scope()
    def extend(self, lines: DataFrame, run_time: datetime) -> list[str]:
        """Incrementally merge `lines` into their date partitions and return the affected dates.

        Lines are keyed by file and line number, so the merge is idempotent and safe to retry after a failure. Only
        stored rows invalidated by the new lines are recomputed; see `conversations.revision`.
        """
        with self.log.change("extend") as txn:
            txn.claim(self.table("sessions"), "conversations")
            parsed, occurrences, partition_sizes = self._parse(
                self._with_given_dates(lines), run_time
            )
            write_batch = (
                self._revise
                if self.table("files").partitions(partition_sizes)
                else self._replace
            )
            if partition_sizes:
                deduplicated = keep_first(
                    parsed.drop("tools"), _LINE_KEY, [desc("fullness"), "start_time"]
                )
                run_concurrently(
                    self.spark,
                    lambda: write_batch(
                        txn, deduplicated, occurrences, partition_sizes
                    ),
                    lambda: self.tool_definitions.merge(
                        build_catalogue(filter_records(parsed))
                    ),
                )
        return sorted(partition_sizes)

    def note_versions(self, files: DataFrame) -> None:
        """Record listed files (from `with_dates`) as ingested into all tables. The listing must predate the read."""
        with self.log.change("note versions") as txn:
            txn.append(
                self.table("state/file_versions"), files.dropna(subset="size_bytes")
            )

    def changed_files(self, listing: DataFrame) -> DataFrame:
        """Return files already ingested or behind the watermark whose current version has not been recorded.

        `listing` must be a materialized result of `with_dates`. A file ingested without listing metadata counts as
        changed until it is ingested with it.
        """
        dates = collect_date_partitions(listing)
        versions = self.table("state/file_versions").read(dates)
        version = struct("blob_path", "size_bytes", "landed_at").alias("version")
        ingested_paths = (
            versions.select("blob_path")
            .union(self.table("files").read(dates).select("blob_path"))
            .distinct()
        )
        return (
            listing.withColumn("version", version)
            .join(versions.select(version), "version", "anti")
            .join(ingested_paths.withColumn("was_read", lit(True)), "blob_path", "left")
            .filter(col("was_read") | ~self.watermark.read().is_pending())
            .select(*listing.columns)
        )

    def rewritten_dates(self, files: DataFrame, lines: DataFrame) -> list[str]:
        """Return the dates where the current `lines` of the materialized `files` show changes other than appends.

        `extend` can add lines and complete a truncated one, but cannot retract a deleted or modified line. A blank
        line produced no rows, so any line may replace it, including a longer blank one. Only hashes and lengths are
        compared, so no text is parsed or shuffled.
        """
        text = col("line_text")
        content_length = when(is_blank(text), 0).otherwise(length(text))
        current_lines = lines.select(
            *_LINE_KEY,
            xxhash64(text).alias("hash_now"),
            content_length.alias("length_now"),
        )
        stored_lines = KeySet(files, "blob_path").rows_in(
            self.table("state/lines").read(collect_date_partitions(files))
        )
        is_compatible = (col("line_hash") == col("hash_now")) | (
            col("length_now") > col("fullness")
        )
        is_compatible |= (col("kind") == "blank") & col("length_now").isNotNull()
        return collect_date_partitions(
            stored_lines.join(current_lines, _LINE_KEY, "left").filter(
                ~is_compatible.eqNullSafe(True)
            )
        )

    def row_counts(
        self,
        per_date: DataFrame,
        dates: Collection[str] | None = None,
        suffix: str = "",
        tables: Sequence[str] = ANALYTIC_TABLES,
    ) -> DataFrame:
        """Add one column per table to `per_date`, holding that table's row count for each `date`."""
        count_columns = [f"{table}{suffix}" for table in tables]
        table_dfs = [
            self.table(table)
            .read(dates)
            .select("date", lit(1).alias(f"{table}{suffix}"))
            for table in tables
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
        )
        return per_date.join(
            combined.groupBy("date").agg(*totals(*count_columns)), "date", "left"
        ).fillna(0, count_columns)

    def report(self, dates: Collection[str] | None = None) -> DataFrame:
        """For each date with calls, return the count of files with records, table row counts and catalogue size."""
        files = self.table("files").read(dates).filter(col("records") > 0)
        counts = self.row_counts(
            files.groupBy("date").agg(count("*").alias("blobs")), dates
        )
        return counts.withColumn(
            "tool_definitions", self.tool_definitions.read().agg(count("*")).scalar()
        )

    def _with_given_dates(self, df: DataFrame) -> DataFrame:
        """Add the `date` previously assigned to each undated file, or null for all other files."""
        if not self.undated_files.has_files():
            return df.withColumn("date", lit(None).cast("date"))
        date_lookup = self.undated_files.read()
        return df.join(
            (
                broadcast(date_lookup)
                if date_lookup.count() <= MAX_BROADCAST_FILES
                else date_lookup
            ),
            "blob_path",
            "left",
        )

    def _parse(
        self, lines: DataFrame, run_time: datetime
    ) -> tuple[DataFrame, DataFrame, dict[str, int]]:
        """Return parsed lines without message histories, the `get_first_occurrences` result and line counts per date.

        Both DataFrames are materialized. Histories are read in a separate scan so that they are never staged.
        """
        occurrences = with_turn_key(
            get_first_occurrences(parse_calls(lines, run_time, ["messages"]))
        )
        (parsed, partition_sizes), occurrences = run_concurrently(
            self.spark,
            lambda: self._parse_calls(lines, run_time),
            lambda: materialize(occurrences, self.spark),
        )
        return parsed, occurrences, partition_sizes

    def _parse_calls(
        self, lines: DataFrame, run_time: datetime
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the materialized parsed lines and the line count per date.

        New undated files are recorded before anything is published, so a rerun on a later day reuses their date.
        """
        # A line may have been read mid-write, so prefer a valid record, then the longer text.
        completeness = when(col("kind") == "record", 1 << 62).otherwise(
            zeroifnull(length("line_text"))
        )
        parsed = (
            parse_lines(lines, run_time, ["tools"])
            .drop("identities")
            .withColumn("fullness", completeness)
        )
        parsed = materialize(parsed, self.spark)
        files = parsed.groupBy("blob_path", "date").count()
        is_undated = date_in_path(col("blob_path")).isNull()
        date_stats = (
            files.groupBy(col("date").cast("string"))
            .agg(F.sum("count"), bool_or(is_undated))
            .collect()
        )
        if any(has_undated for *_, has_undated in date_stats):
            self.undated_files.append(
                files.filter(is_undated).join(
                    self.undated_files.read(), "blob_path", "anti"
                )
            )
        return parsed, {date: line_count for date, line_count, _ in date_stats}

    def _replace(
        self,
        txn: Transaction,
        parsed: DataFrame,
        occurrences: DataFrame,
        partition_sizes: Mapping[str, int],
    ) -> None:
        """Overwrite the date partitions with rows derived from these lines alone."""
        calls = filter_records(parsed)
        turns_table = self.table("state/turns", partition_sizes)
        txn.clear(turns_table, partition_sizes)
        turns = txn.append_now(
            turns_table, assign_turn_indexes(occurrences, is_stored=True)
        )
        outputs = {
            "tool_calls": build_tool_calls_table(turns),
            "sessions": build_sessions_table(calls, turns),
            "messages": build_messages_table(turns),
            "model_responses": build_responses_table(calls),
            "state/session_parts": build_session_partials(calls),
            "files": count_lines_by_kind(parsed),
            "quarantine": bad_lines(parsed),
            "state/lines": parsed,
        }
        for name, df in outputs.items():
            txn.replace(self.table(name, partition_sizes), df, partition_sizes)

    def _revise(
        self,
        txn: Transaction,
        parsed: DataFrame,
        occurrences: DataFrame,
        partition_sizes: Mapping[str, int],
    ) -> None:
        """Upsert lines that are new or more complete than their stored version."""
        tables = {name: self.table(name, partition_sizes) for name in SCHEMAS}
        stored = {
            name: table.located(partition_sizes) for name, table in tables.items()
        }
        file_keys = KeySet(parsed, "blob_path")
        stored_lines, quarantined, file_stats = (
            file_keys.rows_in(stored[name])
            for name in ("state/lines", "quarantine", "files")
        )
        joined = parsed.join(
            stored_lines.select(*_LINE_KEY, col("fullness").alias("stored_fullness")),
            _LINE_KEY,
            "left",
        )
        upserts = materialize(
            joined.filter(col("fullness") > coalesce("stored_fullness", lit(-1)))
        )
        if upserts.isEmpty():
            return

        affected_files = upserts.select("blob_path").distinct()
        unchanged_lines = stored_lines.join(affected_files, "blob_path", "semi").join(
            upserts, _LINE_KEY, "anti"
        )
        merged_lines = upserts.unionByName(unchanged_lines, allowMissingColumns=True)
        change_sets = {
            **_revise_sessions(
                txn, tables["state/turns"], stored, filter_records(upserts), occurrences
            ),
            "state/lines": ChangeSet(
                stored_lines.join(upserts, _LINE_KEY, "semi"), upserts
            ),
            "quarantine": ChangeSet(
                quarantined.join(upserts, _LINE_KEY, "semi"), bad_lines(upserts)
            ),
            "files": ChangeSet(
                file_stats.join(affected_files, "blob_path", "semi"),
                count_lines_by_kind(merged_lines),
            ),
        }
        txn.append(
            tables["model_responses"], build_responses_table(filter_records(upserts))
        )
        for name, (stale_rows, new_rows) in change_sets.items():
            txn.remove(tables[name], stale_rows)
            txn.append(tables[name], new_rows)


def _revise_sessions(
    txn: Transaction,
    turns_table: PartitionedTable,
    stored: Mapping[str, DataFrame],
    calls: DataFrame,
    occurrences: DataFrame,
) -> dict[str, ChangeSet]:
    """Update `turns_table` with the new calls in `txn` and return change sets for the dependent `stored` tables."""
    spark = calls.sparkSession
    session_key = list(SESSION_KEY)
    session_ids = KeySet(calls, "session_id")
    affected_sessions = calls.select(*session_key).distinct()
    sessions, partials, new_messages = run_concurrently(
        spark,
        lambda: materialize(
            session_ids.rows_in(stored["sessions"]).join(
                affected_sessions, session_key, "semi"
            )
        ),
        lambda: materialize(
            session_ids.rows_in(stored["state/session_parts"]).join(
                affected_sessions, session_key, "semi"
            )
        ),
        lambda: materialize(
            find_new_or_earlier_messages(occurrences, stored["state/turns"]).join(
                calls, _LINE_KEY, "semi"
            )
        ),
    )
    last_starts = partials.groupBy(*session_key).agg(
        F.max("last_call.start_time").alias("last_start")
    )
    tails = SessionTails(
        new_messages,
        sessions.select(*session_key, "total_messages").join(last_starts, session_key),
        stored["state/turns"],
    )
    txn.remove(turns_table, tails.old_turns)
    new_turns = txn.append_now(turns_table, tails.new_turns())

    session_lengths = sessions.select(*session_key, "total_messages").union(
        new_turns.select(*session_key, col("turn_index") + 1)
    )
    message_counts = session_lengths.groupBy(*session_key).agg(
        F.max("total_messages").alias("count")
    )
    new_partials = build_session_partials(calls, partials)
    return {
        "tool_calls": tails.tool_calls(new_turns, stored["tool_calls"]),
        "messages": ChangeSet(
            tails.rows_in(stored["messages"]), build_messages_table(new_turns)
        ),
        "sessions": ChangeSet(
            sessions, build_sessions_from_partials(new_partials, message_counts)
        ),
        "state/session_parts": ChangeSet(partials, new_partials),
    }
