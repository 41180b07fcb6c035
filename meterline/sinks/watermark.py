"""High watermark for JSONL ingestion: the greatest file name processed and its processing time."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, unix_micros

from meterline.sinks.parquet import Table
from meterline.sources.tables import SCHEMAS

CHECKPOINT_NAME = "checkpoints/watermark.json"

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class Watermark:
    """Ingestion progress. Both fields are None before the first run. File names are ordered by code point."""

    last_processed_blob: str | None = None
    processed_at: datetime | None = None

    @classmethod
    def from_table(cls, checkpoints_df: DataFrame) -> "Watermark":
        """Return the highest watermark in a DataFrame with the `ingest_checkpoint` schema."""
        watermarks_df = checkpoints_df.filter(col("checkpoint_path") == CHECKPOINT_NAME)
        sorted_df = watermarks_df.orderBy(
            desc("last_processed_blob"), desc("processed_at")
        )
        blob, micros = sorted_df.select(
            "last_processed_blob", unix_micros("processed_at")
        ).first() or (None, None)
        return cls(
            blob, None if micros is None else _EPOCH + timedelta(microseconds=micros)
        )

    def columns(self) -> list[Column]:
        return [
            lit(self.last_processed_blob).cast("string").alias("last_processed_blob"),
            lit(self.processed_at).cast("timestamp").alias("processed_at"),
        ]

    def is_pending(self) -> Column:
        """Return a predicate for rows whose `blob_path` sorts after the watermark."""
        return (
            lit(True)
            if self.last_processed_blob is None
            else col("blob_path") > self.last_processed_blob
        )

    def is_late(self) -> Column:
        """Return a predicate for late-arriving files, which landed after the watermark passed their name."""
        if self.processed_at is None:
            return lit(False)
        return ~self.is_pending() & (col("landed_at") > self.processed_at)


class WatermarkLog:
    """Append-only watermark table. Reads return the highest entry, so the watermark never moves backwards."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, SCHEMAS["ingest_checkpoint"])

    def read(self) -> Watermark:
        return Watermark.from_table(self._table.read())

    def advance(self, watermark: Watermark) -> None:
        if watermark.last_processed_blob is not None and watermark != self.read():
            checkpoint_col = lit(CHECKPOINT_NAME).alias("checkpoint_path")
            self._table.append(
                self._table.spark.range(1, numPartitions=1).select(
                    checkpoint_col, *watermark.columns()
                )
            )
