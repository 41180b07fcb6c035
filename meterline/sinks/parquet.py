"""Plain Parquet tables that any reader can open. Reading a table that does not exist returns an empty DataFrame."""

import json
import math
import secrets
import zlib
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    from_json,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from meterline.filesystem import StoragePath
from meterline.operators.key_set import KeySet

# Row position columns: the file path relative to the table, and the row index within that file.
PLACE = ["_file", "_row"]
# For `build_position_bitmasks`: the row's 64-row block within its file, and its bit in that block's mask.
_RUN = "_row DIV 64"
_BIT = "shiftleft(1L, int(_row % 64))"

# A lookup probes each Bloom filter with thousands of keys, so the false positive rate must be very low. At this rate
# the largest filter (1 MB) covers a row group of BLOOM_ROWS rows; small files use one of the smaller candidate sizes.
BLOOM_ERROR_RATE = 1e-6
BLOOM_ROWS = 200_000
BLOOM_SIZES = 9

# A date partition with n * BUCKET_UNIT_ROWS rows is split into sqrt(n) buckets.
BUCKET_UNIT_ROWS = 1_000
# Part of the on-disk layout of a `KeyIndex`, so existing indexes depend on this value.
INDEX_BUCKETS = 8


class Table:
    """An unpartitioned table with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has_files(self) -> bool:
        return not StoragePath(self.spark, self.path).is_empty()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        null_struct = lit(None).cast(self.schema.toNullable()).alias("row")
        return self.spark.range(0).select(null_struct).select("row.*").limit(0)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            if self.has_files()
            else self.empty()
        )

    def append(self, df: DataFrame) -> None:
        # Hadoop commits all pending files in the job attempt directory, which all jobs share by default.
        # A random attempt ID prevents this write from committing files left over from a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def stage(self, df: DataFrame, staging_dir: str) -> None:
        """Write `df` to a new staging directory in the table's layout, so the files can be moved into the table."""
        self._writer(df).parquet(staging_dir)

    def stage_merged(self, files: Sequence[str], staging_dir: str) -> None:
        """Compact the given table files into `staging_dir`."""
        self.stage(self._scan(files), staging_dir)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in names])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).hint("rebalance").write


class PartitionedTable(Table):
    """A table partitioned by one column. Partitions are identified by the column's value as a string.

    Set `small` only if partition size does not grow with data volume. Bloom filters are written for the lookup
    columns in `searched_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        by: str = "date",
        small: bool = False,
        searched_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.by = by
        self.small = small
        self.searched_by = searched_by

    def partitions(self, candidates: Collection[str] | None = None) -> list[str]:
        """List the existing partitions, optionally restricted to `candidates`."""
        root = StoragePath(self.spark, self.path)
        prefix = f"{self.by}="
        if candidates is not None and root.exists():
            return sorted(
                name for name in set(candidates) if (root / f"{prefix}{name}").exists()
            )
        return sorted(
            name.removeprefix(prefix)
            for name in root.children()
            if name.startswith(prefix)
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the paths of the existing partition directories, optionally restricted to `partitions`."""
        return [f"{self.path}/{self.by}={name}" for name in self.partitions(partitions)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or read only `partitions` without listing the others."""
        names = self._names_to_scan(partitions)
        return self._scan(names).select(*self.schema.names) if names else self.empty()

    def located(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include the row position columns (`PLACE`)."""
        return self._located_in(self._names_to_scan(partitions))

    def locate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Return rows matching `lookup_df` on `key`, with positions. Only partitions in `lookup_df` are scanned."""
        partitions = (
            collect_partition_values(lookup_df, self.by) if self.has_files() else []
        )
        return (
            KeySet(lookup_df, key).rows_in(self.located(partitions))
            if partitions
            else self._located_in([])
        )

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite `partitions`, or the whole table by default, with `df`. Other partitions are unchanged.

        Every row of `df` must belong to `partitions`. Spark swaps partitions only after all of them are written,
        so a failed job leaves the table unchanged.
        """
        if not (partition_dirs := self.folders(partitions)):
            self.append(df)
            return
        sentinel_files = {
            path: next(StoragePath(self.spark, path).children(), None)
            for path in partition_dirs
        }
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        # Dynamic partition overwrite skips partitions with no incoming rows. If an old file still exists, its
        # partition was skipped and must be truncated explicitly.
        for partition_dir, old_file in sentinel_files.items():
            if (
                old_file
                and StoragePath(self.spark, f"{partition_dir}/{old_file}").exists()
            ):
                self.empty().drop(self.by).write.mode("overwrite").parquet(
                    partition_dir
                )

    def stage_without(
        self, files: Sequence[str], delete_masks: DataFrame, staging_dir: str
    ) -> None:
        """Stage the rows of `files` whose positions are not set in `delete_masks`, without repartitioning."""
        df = (
            self._located_in(files)
            .withColumn("_run", expr(_RUN))
            .join(delete_masks, ["_file", "_run"], "left")
        )
        retained_df = df.filter(zeroifnull("_mask").bitwiseAND(expr(_BIT)) == 0)
        self._as_grouped(retained_df.select(*self.schema.names)).parquet(staging_dir)

    def _names_to_scan(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return [""] if self.has_files() else []
        return [f"{self.by}={name}" for name in self.partitions(partitions)]

    def _located_in(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.empty().withColumns(
                dict(zip(PLACE, (lit(""), lit(0).cast("bigint"))))
            )
        file_path = concat(
            lit(f"{self.by}="),
            col(self.by).cast("string"),
            lit("/"),
            "_metadata.file_name",
        )
        df = self._scan(names).select(
            *self.schema.names, file_path, "_metadata.row_index"
        )
        return df.toDF(*self.schema.names, *PLACE)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.small:
            # Writing small partitions is I/O-bound, and rebalancing would coalesce them into a single task.
            return self._as_grouped(
                df.repartition(self.spark.sparkContext.defaultParallelism, self.by)
            )
        # Rebalancing writes one file per small partition and splits large partitions across many tasks.
        return self._as_grouped(df.hint("rebalance", self.by))

    def _as_grouped(self, df: DataFrame, *extra_partition_cols: str) -> DataFrameWriter:
        options = {}
        for column in self.searched_by:
            options |= {
                f"parquet.bloom.filter.enabled#{column}": True,
                f"parquet.bloom.filter.fpp#{column}": BLOOM_ERROR_RATE,
                f"parquet.bloom.filter.candidates.number#{column}": BLOOM_SIZES,
                "parquet.bloom.filter.adaptive.enabled": True,
                "parquet.block.row.count.limit": BLOOM_ROWS,
            }
        return df.write.options(**options).partitionBy(self.by, *extra_partition_cols)


class BucketedTable(PartitionedTable):
    """A date-partitioned table whose staged files each hold one hash bucket of the first `searched_by` column.

    Rows with the same key are co-located, so updating them rewrites one bucket. Lookups do not rely on bucket IDs, so
    the bucket count can vary between writes. It is derived from `sizes`, the row or call count for each date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        searched_by: Sequence[str],
        sizes: Mapping[str, int],
    ):
        super().__init__(spark, path, schema, searched_by=searched_by)
        self._sizes = sizes

    def stage(self, df: DataFrame, staging_dir: str) -> None:
        self._stage_buckets(df, staging_dir, self._sizes)

    def stage_merged(self, files: Sequence[str], staging_dir: str) -> None:
        df = self._scan(files)
        self._stage_buckets(
            df,
            staging_dir,
            dict(df.groupBy(col(self.by).cast("string")).count().collect()),
        )

    def _stage_buckets(
        self, df: DataFrame, staging_dir: str, sizes: Mapping[str, int]
    ) -> None:
        bucket_counts = {
            date: n
            for date, size in sizes.items()
            if (n := math.isqrt(size // BUCKET_UNIT_ROWS)) > 1
        }
        if not bucket_counts:
            super().stage(df, staging_dir)
            return
        num_buckets = from_json(lit(json.dumps(bucket_counts)), "map<string, int>")[
            col(self.by).cast("string")
        ]
        bucket = pmod(
            xxhash64(self.searched_by[0]), coalesce(num_buckets, lit(1))
        ).alias("bucket")
        nested_root = StoragePath(self.spark, f"{staging_dir}-buckets")
        flat_root = StoragePath(self.spark, staging_dir)
        bucketed_df = df.select(*self.schema.names, bucket).hint(
            "rebalance", self.by, "bucket"
        )
        self._as_grouped(bucketed_df, "bucket").parquet(nested_root.path)
        # Move the bucket ID from the directory to the file name so readers do not infer an extra partition column.
        for date_dir in nested_root.children():
            for bucket_dir in (nested_root / date_dir).children():
                for file in list((nested_root / f"{date_dir}/{bucket_dir}").children()):
                    new_name = file.replace(
                        "part-", f"part-{bucket_dir.replace('=', '')}-", 1
                    )
                    (nested_root / f"{date_dir}/{bucket_dir}/{file}").move_to(
                        flat_root / f"{date_dir}/{new_name}"
                    )


class KeyIndex(PartitionedTable):
    """A table for key lookups, hash-partitioned by key with a Bloom filter for each row group."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(
            spark, path, f"{schema}, bucket int", by="bucket", searched_by=[key]
        )
        self.key = key

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`, with their positions."""
        if not self.has_files():
            return self._located_in([])
        keys = KeySet(lookup_df, self.key)
        buckets = keys.listed and {
            str(zlib.crc32(str(key).encode()) % INDEX_BUCKETS) for key in keys.listed
        }
        return keys.rows_in(self.located(buckets))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            df.withColumn(self.by, crc32(col(self.key).cast("string")) % INDEX_BUCKETS)
        )


def build_position_bitmasks(positions_df: DataFrame) -> DataFrame:
    """Encode row positions as one bitmask per 64-row block of each file.

    One row per position would repeat the file name millions of times. That compresses well in Parquet but expands to
    gigabytes when broadcast. Without a broadcast, the join would shuffle the retained rows out of their buckets.
    """
    return positions_df.groupBy("_file", expr(_RUN).alias("_run")).agg(
        bit_or(expr(_BIT)).alias("_mask")
    )


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct values as strings. Meant for partition or file names that Spark will list anyway."""
    return sorted(
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    )


def collect_date_partitions(df: DataFrame) -> list[str]:
    """Collect the distinct `date` partition values in `df`. The result is bounded to one value per calendar day."""
    return collect_partition_values(df, "date")
