"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A result that several steps read is written there as Parquet. Unlike a cache, it outlives the loss of an
executor, lets each reader prune columns, and gives the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterline.filesystem import StoragePath
from meterline.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[StoragePath] | None] = ContextVar(
    "tables_in_scope", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="meterline-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, grouped by application so that old data is easy to expire."""
    return f"{get_scratch_root(spark)}/meterline-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path and register it for cleanup by the enclosing `scratch_scope`, if any."""
    path = new_scratch_path(spark, "table")
    if (scoped_paths := _tables_in_scope.get()) is not None:
        scoped_paths.append(StoragePath(spark, path))
    return path


def materialize(
    df: DataFrame, spark: SparkSession | None = None, options: Mapping | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back using `spark`, which defaults to the DataFrame's session.

    `options` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scoped_scratch_path(spark)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_sequentially(
    dfs: Iterable[DataFrame], spark: SparkSession
) -> DataFrame:
    """Materialize the union of one or more DataFrames, planning and writing them one at a time."""
    path = new_scoped_scratch_path(spark)
    for df in dfs:
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables materialized inside the block or decorated function."""
    scoped_paths: list[StoragePath] = []
    token = _tables_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in scoped_paths:
            path.remove()
