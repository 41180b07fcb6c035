"""Checking that the conversation tables agree with each other, and rebuilding the dates on which they do not.

Batches build on what is stored and pass over the lines that they know. A file that was deleted from a table, copied
into it or put back from an older backup would therefore stay wrong unnoticed. Each table follows from others, so it is
derived from those again and compared by a count and a sum of row hashes per date. No raw file is read for this.
"""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from meterline.conversations.messages import build_messages_table
from meterline.conversations.sessions import build_sessions_from_partials
from meterline.conversations.tool_calls import build_tool_calls_table
from meterline.functions.arithmetic import totals
from meterline.plans.etl import rebuild_dates
from meterline.plans.lake import SCHEMAS, Lake
from meterline.scratch import materialize
from meterline.sinks.parquet import collect_date_partitions
from meterline.sources.call_lines import (
    SESSION_KEY,
    count_lines_by_kind,
    filter_records,
)
from meterline.sources.line_sources import LineSource

# When present, this column holds the number of table rows that an aggregated row represents.
_WEIGHT_COLUMN = "requests"


def reconcile(lake: Lake, dates: Collection[str] | None = None) -> DataFrame:
    """Return `stored_rows`, `expected_rows` and any `problem` for each `date` and `table_name` that has rows.

    `problem` is `lost` or `surplus` if row counts differ, or `altered` if only values do. It shows that two tables
    disagree, not which is wrong. Responses are compared by count and tokens per session, quarantined lines by location,
    and the other analytic tables on all columns. Any interrupted transaction is completed first.
    """
    with lake.log.change("reconcile"):
        checksums = [
            _checksums_by_date(df, name, side)
            for name, pair in _stored_and_expected_rows(lake, dates).items()
            for side, df in zip(("stored", "expected"), _align_schemas(*pair))
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checksums
        )
        comparison = combined.groupBy("date", "table_name").agg(
            *totals("stored_rows", "expected_rows", "stored_digest", "expected_digest")
        )
        problem = (
            when(col("stored_rows") < col("expected_rows"), "lost")
            .when(col("stored_rows") > col("expected_rows"), "surplus")
            .when(col("stored_digest") != col("expected_digest"), "altered")
        )
        return materialize(
            comparison.withColumn("problem", problem).drop(
                "stored_digest", "expected_digest"
            )
        )


def repair_tables(
    source: LineSource,
    lake: Lake,
    run_time: datetime,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Rebuild the dates that fail `reconcile` and return their problems with a `repaired` flag.

    A date is skipped if any of its source files is no longer listed, since rebuilding it would drop that file's calls
    from all tables. Other dates and the watermark are unchanged.
    """
    problems = reconcile(lake, dates).dropna(subset="problem")
    inconsistent_dates = collect_date_partitions(problems)
    file_refs = [
        lake.table(name).read(inconsistent_dates).select("blob_path", "date")
        for name in ("files", "state/lines")
    ]
    nonempty_versions = (
        lake.table("state/file_versions")
        .read(inconsistent_dates)
        .filter(col("size_bytes") > 0)
    )
    required_files = materialize(
        reduce(
            DataFrame.union, file_refs, nonempty_versions.select("blob_path", "date")
        ).distinct()
    )
    if repairable_dates := collect_date_partitions(required_files):
        scoped_source = source.around(required_files)
        incomplete_dates = collect_date_partitions(
            required_files.join(scoped_source.listing(), "blob_path", "anti")
        )
        if repairable_dates := [
            date for date in repairable_dates if date not in incomplete_dates
        ]:
            rebuild_dates(scoped_source, lake, repairable_dates, run_time)
    return problems.withColumn(
        "repaired", col("date").cast("string").isin(repairable_dates)
    )


def _stored_and_expected_rows(
    lake: Lake, dates: Collection[str] | None
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each table to its stored rows (compared columns only) and the expected rows derived from other tables."""
    stored = {name: lake.table(name).read(dates) for name in SCHEMAS}
    lines, turns, partials = (
        stored[f"state/{name}"] for name in ("lines", "turns", "session_parts")
    )

    def sum_session_usage(df: DataFrame) -> DataFrame:
        return df.groupBy(*SESSION_KEY).agg(
            *totals(_WEIGHT_COLUMN, "input_tokens", "output_tokens")
        )

    def count_daily_calls(df: DataFrame) -> DataFrame:
        return df.groupBy("date").agg(*totals(_WEIGHT_COLUMN))

    return {
        "sessions": (
            stored["sessions"],
            build_sessions_from_partials(partials, turns.groupBy(*SESSION_KEY).count()),
        ),
        "messages": (stored["messages"], build_messages_table(turns)),
        "tool_calls": (stored["tool_calls"], build_tool_calls_table(turns)),
        "model_responses": (
            sum_session_usage(
                stored["model_responses"].withColumn(_WEIGHT_COLUMN, lit(1))
            ),
            sum_session_usage(partials),
        ),
        "quarantine": (
            stored["quarantine"].drop("line_text"),
            lines.filter(col("kind") == "bad"),
        ),
        "files": (stored["files"], count_lines_by_kind(lines)),
        "state/lines": (
            count_daily_calls(filter_records(lines).withColumn(_WEIGHT_COLUMN, lit(1))),
            count_daily_calls(partials),
        ),
    }


def _align_schemas(
    stored: DataFrame, expected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match `expected` to the column order and types of `stored`, since row hashes depend on both."""
    return stored, expected.select(
        *[col(name).cast(dtype) for name, dtype in stored.dtypes]
    )


def _checksums_by_date(df: DataFrame, table_name: str, side: str) -> DataFrame:
    row_count = F.sum(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in df.columns else count("*")
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    per_date = df.groupBy("date").agg(
        row_count.alias(f"{side}_rows"), checksum.alias(f"{side}_digest")
    )
    return per_date.withColumn("table_name", lit(table_name))
