"""Batch jobs for the conversation ETL. Each returns a report on the resulting state of the lake.

`run_time` is the timezone-aware run timestamp. It is the fallback for unparseable timestamps, supplies the date for
new files with no date in their path, and is stored with the watermark, which advances only after all tables are written.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from meterline.functions.arithmetic import total
from meterline.functions.json_text import is_json_object
from meterline.functions.times import date_in_path
from meterline.operators.key_set import KeySet
from meterline.operators.literals import isin_literals
from meterline.operators.spread import repartition_for_parallelism
from meterline.plans.lake import ANALYTIC_TABLES, Lake
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.parquet import collect_date_partitions
from meterline.sinks.watermark import Watermark
from meterline.sources.call_lines import (
    bad_lines,
    derive_file_date,
    count_lines_by_kind,
    classify_line,
)
from meterline.sources.line_sources import MAX_NAMED_FILES, LineSource
from meterline.sources.manifest import batch_by_file_count


def run_etl(lines: DataFrame, output_dir: str, run_time: datetime) -> DataFrame:
    """Build the five tables from JSONL lines, overwriting only the date partitions present in the input."""
    lake = Lake(lines.sparkSession, output_dir)
    return _advance_watermark_and_report(lake, lake.rebuild(lines, run_time), run_time)


def load_source(source: LineSource, lake: Lake, run_time: datetime) -> DataFrame:
    """Run a full load of `source`, recording file versions so that `daily_run` can detect changes."""
    with source.listed_once(lake.manifest_dir) as snapshot:
        listing = materialize(lake.with_dates(snapshot.listing(), run_time))
        if snapshot.reads_files:
            rebuild_dates(
                snapshot, lake, dates := collect_date_partitions(listing), run_time
            )
        else:
            dates = lake.rebuild(snapshot.lines(), run_time)
            lake.note_versions(listing)
        return _advance_watermark_and_report(lake, dates, run_time)


def daily_run(source: LineSource, lake: Lake, run_time: datetime) -> list[DataFrame]:
    """Run `repair_late_files`, `load_incremental` and `reload_changed_files` and return their reports.

    The steps share one listing. For a container, only folders changed since the last completed run are checked.
    """
    with source.listed_once(lake.manifest_dir) as snapshot:
        return [
            materialize(step(snapshot, lake, run_time))
            for step in (repair_late_files, load_incremental, reload_changed_files)
        ]


def _advance_watermark_and_report(
    lake: Lake, dates: list[str], run_time: datetime
) -> DataFrame:
    last_blob = advance_watermark(lake, dates, run_time)
    return lake.report(dates).withColumn("watermark", lit(last_blob).cast("string"))


def advance_watermark(lake: Lake, dates: list[str], run_time: datetime) -> str | None:
    """Advance the watermark to the maximum blob path stored for `dates` and return that path."""
    last_blob = lake.table("files").read(dates).agg(F.max("blob_path")).first()[0]
    lake.watermark.advance(Watermark(last_blob, run_time))
    return last_blob


def load_incremental(source: LineSource, lake: Lake, run_time: datetime) -> DataFrame:
    """Run the scheduled load: rebuild each date with a file path past the watermark, then advance the watermark.

    Call `repair_late_files` first: once the watermark advances, late-arriving files are no longer detected as late.
    """
    watermark = lake.watermark.read()
    new_files = materialize(
        lake.with_dates(source.changes().filter(watermark.is_pending()), run_time)
    )
    dates = collect_date_partitions(new_files)
    last_blob = new_files.agg(F.max("blob_path")).first()[0]
    if dates:
        rebuild_dates(source, lake, dates, run_time)
        lake.watermark.advance(Watermark(last_blob, run_time))
    daily_counts = (
        new_files.join(
            lake.table("files").read(dates).select("blob_path", "records"),
            "blob_path",
            "left",
        )
        .groupBy("date")
        .agg(count("*").alias("new_blobs"), total("records").alias("new_records"))
    )
    return lake.row_counts(daily_counts, dates).withColumn(
        "watermark", lit(last_blob).cast("string")
    )


def repair_late_files(source: LineSource, lake: Lake, run_time: datetime) -> DataFrame:
    """Ingest files that arrived after the watermark passed their paths, and report row counts before and after.

    Only late-arriving files that are not already in the lake are read. The watermark keeps its blob path, and its
    timestamp is set to `run_time`.
    """
    watermark = lake.watermark.read()
    late_files = materialize(
        lake.with_dates(source.changes().filter(watermark.is_late()), run_time)
    )
    dates = collect_date_partitions(late_files)
    daily_counts = late_files.groupBy("date").agg(count("*").alias("late_blobs"))
    counts_before = materialize(lake.row_counts(daily_counts, dates, "_before"))
    if dates:
        add_unread_files(source, lake, late_files, dates, run_time)
        lake.watermark.advance(Watermark(watermark.last_processed_blob, run_time))
    count_cols = [
        f"{table}_{suffix}"
        for table in ANALYTIC_TABLES
        for suffix in ("before", "after")
    ]
    return lake.row_counts(counts_before, dates, "_after").select(
        "date", "late_blobs", *count_cols
    )


def reload_changed_files(
    source: LineSource, lake: Lake, run_time: datetime, all_dates: bool = False
) -> DataFrame:
    """Reload files whose size or timestamp has changed since ingestion, without using or updating the watermark.

    This recovers files that were read while still being written: appended lines are merged without reading other
    files. A date partition is rebuilt only if a line was modified or deleted. Reports `grown_blobs` and row counts
    before and after for the affected dates, or for every date with a listed file if `all_dates` is set.
    """
    listing = materialize(
        lake.with_dates(source.listing() if all_dates else source.changes(), run_time)
    )
    changed_files = materialize(lake.changed_files(listing))
    dates = collect_date_partitions(changed_files)
    daily_counts = changed_files.groupBy("date").agg(count("*").alias("grown_blobs"))
    if all_dates:
        daily_counts = (
            listing.select("date")
            .distinct()
            .join(daily_counts, "date", "left")
            .fillna({"grown_blobs": 0})
        )

    tables = (*ANALYTIC_TABLES, "quarantine")
    report_dates = None if all_dates else dates
    counts_before = materialize(
        lake.row_counts(daily_counts, report_dates, "_before", tables)
    )
    for batch in _batch_dates(source, changed_files, dates):
        _reload_files(
            source, lake, changed_files.filter(_date_in(batch)), batch, run_time
        )
    count_cols = [
        f"{table}_{suffix}" for table in tables for suffix in ("before", "after")
    ]
    return lake.row_counts(counts_before, report_dates, "_after", tables).select(
        "date",
        "grown_blobs",
        *[
            col(name).alias(name.replace("quarantine", "bad_lines"))
            for name in count_cols
        ],
    )


def add_unread_files(
    source: LineSource,
    lake: Lake,
    files: DataFrame,
    dates: list[str],
    run_time: datetime,
) -> None:
    """Ingest the `files` for `dates` that are not yet in the lake, and record their versions."""
    ingested_files = KeySet(files, "blob_path").rows_in(lake.table("files").read(dates))
    unread_files = materialize(files.join(ingested_files, "blob_path", "anti"))
    lake.extend(source.lines_of(unread_files), run_time)
    lake.note_versions(unread_files)


def rebuild_dates(
    source: LineSource, lake: Lake, dates: list[str], run_time: datetime
) -> None:
    """Rebuild the given date partitions from all their source files, and record the file versions."""
    path_date = date_in_path(col("blob_path")).cast("string")
    listing = materialize(
        lake.with_dates(source.listing(), run_time).filter(_date_in(dates))
    )
    for batch in _batch_dates(source, listing, dates):
        # These predicates only prune most unrelated files; the lake applies the exact date filter.
        other_undated_files = lake.undated_files.read().filter(~_date_in(batch))
        excluded_paths = [
            row.blob_path for row in other_undated_files.take(MAX_NAMED_FILES)
        ]
        file_filter = coalesce(
            path_date.isin(batch), ~isin_literals("blob_path", excluded_paths)
        )
        lake.rebuild(source.lines_where(file_filter), run_time, batch)
        lake.note_versions(listing.filter(_date_in(batch)))


@scratch_scope()
def _reload_files(
    source: LineSource,
    lake: Lake,
    files: DataFrame,
    dates: list[str],
    run_time: datetime,
) -> None:
    lines = source.lines_of(files)
    if not source.reads_files:
        # Selecting scattered files from a table is nearly a full scan, and their lines are read three times.
        lines = materialize(lines)
    if rewritten_dates := lake.rewritten_dates(files, lines):
        rebuild_dates(source, lake, rewritten_dates, run_time)
    if len(rewritten_dates) < len(dates):
        appended_files = files.filter(~_date_in(rewritten_dates))
        lake.extend(
            source.lines_of(appended_files) if rewritten_dates else lines, run_time
        )
        lake.note_versions(appended_files)


def _batch_dates(
    source: LineSource, files: DataFrame, dates: list[str]
) -> Iterable[list[str]]:
    """Split `dates` into batches to limit the number of `files` Spark lists at once."""
    counts = (
        files.groupBy(col("date").cast("string")).count().collect()
        if dates and source.reads_files
        else []
    )
    return filter(None, batch_by_file_count(dates, Counter(dict(counts)).__getitem__))


def _date_in(dates: list[str]) -> Column:
    return col("date").cast("string").isin(dates)


def ingest_status(listing: DataFrame, watermark: Watermark) -> DataFrame:
    """Return a single-row summary of the watermark, pending files and late-arriving files."""
    is_pending = watermark.is_pending()
    return listing.agg(
        *watermark.columns(),
        count("*").alias("blobs"),
        count_if(is_pending).alias("pending_blobs"),
        total(when(is_pending, col("size_bytes"))).alias("pending_bytes"),
        F.min(when(is_pending, col("landed_at"))).alias("oldest_pending"),
        count_if(watermark.is_late()).alias("late_blobs"),
    )


def audit_lines(source: LineSource, output_dir: str, run_time: datetime) -> DataFrame:
    """Validate line syntax without ingesting, write malformed lines to `quarantine`, and return per-file counts."""
    date = derive_file_date(col("blob_path"), run_time).alias("date")
    text = col("line_text")
    kind = classify_line(text, is_json_object(text))
    bad_text = when(kind == "bad", text).alias("line_text")
    lines = repartition_for_parallelism(source.lines(), "blob_path", "line_no")
    classified = materialize(
        lines.select("blob_path", "line_no", date, kind.alias("kind"), bad_text)
    )
    Lake(classified.sparkSession, output_dir).table("quarantine").replace(
        bad_lines(classified)
    )
    listing = source.listing().select("blob_path", date)
    return count_lines_by_kind(
        classified.unionByName(listing, allowMissingColumns=True)
    )
