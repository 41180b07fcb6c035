"""Persistent catalogue of tool definitions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from meterline.conversations.tool_definitions import (
    CATALOGUE_SCHEMA,
    deduplicate_definitions,
    merge_catalogues,
)
from meterline.filesystem import StoragePath
from meterline.scratch import materialize
from meterline.sinks.parquet import Table


class ToolCatalogue:
    """A table with one row per tool definition, backed by an append-only change log.

    A merge appends to the log first, so `read` stays correct if the merge is interrupted. New definitions are then
    appended to the table. The table is rewritten only when an existing definition gets an earlier `first_seen`. The
    new table is fully written before it replaces the old one, which is archived under `_retired` in the log directory.
    """

    def __init__(self, spark: SparkSession, path: str, log_path: str):
        self.spark = spark
        self.path = path
        self._table = Table(spark, path, CATALOGUE_SCHEMA)
        self._log = Table(spark, log_path, CATALOGUE_SCHEMA)

    def read(self) -> DataFrame:
        return deduplicate_definitions(self._log.read())

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert definitions, keeping the earliest `first_seen`. Return the full catalogue with a `change` column."""
        if not self._log.has_files() and self._table.has_files():
            # Bootstrap the log from an imported table.
            self._log.append(self._table.read())
        merged_df = materialize(merge_catalogues(self._log.read(), incoming_df))
        changes_df = merged_df.filter(col("change") != "kept")
        if not self._log.has_files() or not changes_df.isEmpty():
            self._log.append(changes_df)
        self._publish(merged_df)
        return merged_df

    def _publish(self, catalogue_df: DataFrame) -> None:
        """Publish the catalogue, diffing against the table because it may lag the log after an interrupted merge."""
        if not self._table.has_files():
            self._table.append(catalogue_df)
            return
        published_df = self._table.read().select(
            "tool_hash", col("first_seen").alias("published")
        )
        joined_df = catalogue_df.join(published_df, "tool_hash", "left")
        diff_df = materialize(
            joined_df.filter(~col("first_seen").eqNullSafe(col("published")))
        )
        diff_count, stale_count = diff_df.agg(count("*"), count("published")).first()
        if stale_count:
            self._swap_in(catalogue_df)
        elif diff_count:
            self._table.append(diff_df)

    def _swap_in(self, catalogue_df: DataFrame) -> None:
        staging_dir, archive_dir = (
            f"{self._log.path}/{name}/{uuid.uuid4().hex}"
            for name in ("_staged", "_retired")
        )
        Table(self.spark, staging_dir, CATALOGUE_SCHEMA).append(catalogue_df)
        StoragePath(self.spark, self.path).move_to(StoragePath(self.spark, archive_dir))
        StoragePath(self.spark, staging_dir).move_to(StoragePath(self.spark, self.path))
