"""Helpers for injecting storage failures and tracking a job's reads and writes."""

import json
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from meterline.filesystem import StoragePath


def list_data_files(root: Path, *tables: str) -> set[Path]:
    return {file for table in tables for file in (root / table).rglob("part-*")}


@contextmanager
def inject_write_failure(table: str) -> Iterator[None]:
    """Inject a failure between removing the table's old files and publishing its new ones; the block must raise."""

    def move_or_fail(self: StoragePath, target: StoragePath) -> None:
        if (
            "/staged/" in self.path
            and f"/{table}/" in f"{target.path}/"
            and "/staged/" not in target.path
        ):
            raise OSError("storage went away")
        original_move(self, target)

    original_move = StoragePath.move_to
    expected_errors = (OSError, StreamingQueryException)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_errors, match="storage went away"
    ):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        yield


@contextmanager
def assert_files_untouched(
    spark: SparkSession, files: Collection[Path]
) -> Iterator[None]:
    """Assert that the block neither reads rows from these Parquet files nor replaces any of them.

    Data pages are deliberately corrupted during the block; only statistics, dictionaries and Bloom filters stay intact.
    """
    local_fs = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    )
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        data = bytearray(content)
        row_group = pq.read_metadata(file).row_group(0)
        for chunk in map(row_group.column, range(row_group.num_columns)):
            end = (
                chunk.dictionary_page_offset or chunk.data_page_offset
            ) + chunk.total_compressed_size
            data[chunk.data_page_offset : end] = b"\xff" * (
                end - chunk.data_page_offset
            )
        file.write_bytes(data)
    local_fs.setVerifyChecksum(False)
    try:
        yield
    finally:
        local_fs.setVerifyChecksum(True)
    assert files and all(file.exists() for file in files)
    for file, content in original_contents.items():
        file.write_bytes(content)


@contextmanager
def track_row_counts(spark: SparkSession, log_dir: Path) -> Iterator[Counter]:
    """Yield a counter of file rows `read` and `written` by the block's tasks, populated from an event log on exit."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "rows",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "rows").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]
