"""Write reports, each a set of small related tables."""

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterline.concurrency import run_concurrently


def new_report_path(reports_dir: str) -> str:
    """Return a unique directory path that isolates one run's output. Directory names sort chronologically."""
    return f"{reports_dir}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def write_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build the tables concurrently, write each to `<output_dir>/<name>`, and return DataFrames that read them back."""

    def write_table(name: str) -> DataFrame:
        df = tables[name]()
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(spark, *[partial(write_table, name) for name in tables]),
        )
    )
