"""Streaming conversation ETL, driven by incoming lines, files or notifications.

A late-arriving line can change a session's first call, the message numbering and the result matched to a tool
call, so each batch updates the stored rows it invalidates; see `Lake.extend`. `run_time` is the fallback for
unparseable timestamps and missing dates, and defaults to the batch time.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from meterline.plans.etl import add_unread_files, advance_watermark
from meterline.plans.lake import Lake
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.parquet import collect_date_partitions
from meterline.sources.folders import RAW_FOLDER, Container
from meterline.sources.line_sources import LineSource, ManifestLineSource
from meterline.sources.manifest import Manifest, batch_by_file_count
from meterline.sources.notifications import filter_jsonl_events
from meterline.streaming.runner import for_each_batch, run_periodically


def start_line_ingestion(
    lines: DataFrame,
    lake: Lake,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of (`blob_path`, `line_no`, `line_text`) into the lake and advance its watermark."""

    def process_batch(batch: DataFrame, batch_time: datetime) -> None:
        advance_watermark(lake, lake.extend(batch, batch_time), batch_time)

    return _start_query(
        lines, process_batch, f"{lake.root}/state/lines_checkpoint", run_time, every
    )


def start_file_ingestion(
    container: Container,
    lake: Lake,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files under `raw/` into the lake, in bounded batches of folders, and advance its watermark.

    Each file is read once. If it grows afterwards, the daily run reads it again.
    """
    manifest = Manifest(
        lake.spark, container.root, RAW_FOLDER, f"{lake.root}/state/followed_files"
    )

    def process_new_files() -> None:
        batch_time = run_time or datetime.now(UTC)
        for folders in batch_by_file_count(manifest.unsettled(manifest.discover())):
            with scratch_scope():
                source = ManifestLineSource(container, manifest.new_files(folders))
                advance_watermark(
                    lake,
                    _ingest_new_files(source.listing(), source, lake, batch_time),
                    batch_time,
                )
            manifest.settle(folders)

    return run_periodically(lake.spark, process_new_files, every)


def start_notification_ingestion(
    events: DataFrame,
    container: str,
    source: LineSource,
    lake: Lake,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the JSONL files in `container` reported by a stream of notifications, once per file.

    A file's size and timestamp are looked up before it is read, so the scheduled run rereads it only if it has changed.
    Notifications can be lost, so the watermark is not advanced and the scheduled catch-up still finds files
    whose notification never arrived.
    """

    def process_batch(batch: DataFrame, batch_time: datetime) -> None:
        notified_files = materialize(batch.select("blob_path"), lake.spark)
        scoped_source = source.around(notified_files)
        _ingest_new_files(
            scoped_source.with_versions(notified_files), scoped_source, lake, batch_time
        )

    checkpoint_dir = f"{lake.root}/state/notifications_checkpoint"
    return _start_query(
        filter_jsonl_events(events, container),
        process_batch,
        checkpoint_dir,
        run_time,
        every,
    )


def _ingest_new_files(
    listing: DataFrame, source: LineSource, lake: Lake, run_time: datetime
) -> list[str]:
    """Ingest the listed files that are not yet in the lake, and return the dates of all listed files."""
    files = materialize(lake.with_dates(listing, run_time))
    dates = collect_date_partitions(files)
    add_unread_files(source, lake, files, dates, run_time)
    return dates


def _start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, datetime], None],
    checkpoint_dir: str,
    run_time: datetime | None,
    every: str | None,
) -> StreamingQuery:
    if run_time:
        return for_each_batch(
            stream, lambda batch: process_batch(batch, run_time), checkpoint_dir, every
        )

    def process_with_batch_time(batch: DataFrame) -> None:
        if row := batch.select("batch_time").first():
            process_batch(
                batch.drop("batch_time"), datetime.fromtimestamp(row.batch_time, UTC)
            )

    # In a stream, the current timestamp is fixed per batch and checkpointed, so a replayed batch gets the same value.
    timestamped = stream.withColumn("batch_time", unix_seconds(current_timestamp()))
    return for_each_batch(timestamped, process_with_batch_time, checkpoint_dir, every)
