"""Read the proxy's log files from a storage container: JSON documents under `logs/` and JSONL under `raw/`.

Rows use the schema of the corresponding input table, with `blob_path` relative to the container. Files deleted
before they are read are skipped.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    timestamp_micros,
    unix_micros,
    url_decode,
)

from meterline.filesystem import StoragePath
from meterline.operators.literals import isin_literals, literal_rows
from meterline.operators.numbering import row_index_in_partition
from meterline.scratch import materialize, materialize_sequentially
from meterline.session import clone_session
from meterline.sources.manifest import Manifest, batch_by_file_count
from meterline.sources.request_logs import LOG_FOLDER
from meterline.sources.tables import SCHEMAS, escape_glob

RAW_FOLDER = "raw/"

# JSONL files up to this size are read whole, many per task. Larger files are read in splits.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Placeholder emitted as line 0 of a corrupt compressed file, which is then quarantined.
UNREADABLE_FILE = "(unreadable file)"

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(//[^/]*)?"


class Container:
    """Reader for a log container on any file system that Spark supports."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root).qualified().rstrip("/")
        self.whole_file_bytes = whole_file_bytes

    def listing(self, prefix: str = RAW_FOLDER) -> DataFrame:
        """Return the current `Manifest.files` under `prefix`, without opening any log files."""
        manifest = Manifest(self.spark, self.root, prefix)
        return manifest.files(manifest.discover())

    def listings(self, prefix: str) -> list[DataFrame]:
        """Return the `listing` in one or more batches, each small enough for a single Spark read."""
        manifest = Manifest(self.spark, self.root, prefix)
        return [
            manifest.files(batch)
            for batch in list(batch_by_file_count(manifest.discover())) or [[]]
        ]

    def places_of(self, files_df: DataFrame) -> list[str]:
        """Return the folder and file paths to scan for these `listing` rows, skipping any that no longer exist."""
        scan_paths = sorted(
            path for (path,) in files_df.select("place").distinct().collect()
        )
        return [
            path
            for path in scan_paths
            if StoragePath(self.spark, f"{self.root}/{path}").exists()
        ]

    def documents(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read `blob_path`, `landed_at` and `body` for the files in a `listing` (default: all files under `logs/`).

        Other files in the same folders are also read and returned, unless they predate the oldest requested file.
        """
        files_df = self.listing(LOG_FOLDER) if files_df is None else files_df
        # Spark skips zero-byte files when scanning.
        is_empty = col("size_bytes") == 0
        documents_df = files_df.filter(is_empty).select(
            "blob_path", "landed_at", lit("").alias("body")
        )
        if scan_paths := self.places_of(files_df.filter(~is_empty)):
            min_landed_at = timestamp_micros(
                lit(files_df.agg(unix_micros(F.min("landed_at"))).first()[0])
            )
            contents_df = self._files(scan_paths).filter(
                col("landed_at") >= min_landed_at
            )
            documents_df = documents_df.union(
                contents_df.select(
                    "blob_path", "landed_at", col("content").cast("string")
                )
            )
        return documents_df

    def lines(
        self, path_filter: Column, folders: Sequence[str] = (RAW_FOLDER,)
    ) -> DataFrame:
        """Read `blob_path`, `line_no` and `line_text` from the files under `folders` that match `path_filter`.

        Line text is never shuffled or materialized, regardless of file size. `folders` may also contain file paths.
        """
        if not folders:
            return literal_rows(self.spark, [], SCHEMAS["call_lines"])
        is_archive = col("blob_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
        is_large = col("size_bytes") > self.whole_file_bytes
        files_df = self._files(folders).filter(path_filter)
        conditions = [is_archive & ~is_large, is_archive & is_large, is_large]
        has_small_archives, has_large_archives, has_large_files = files_df.agg(
            *map(bool_or, conditions)
        ).first()

        line_dfs = [
            _split_into_lines(
                self._text(folders, wholetext=True).filter(
                    path_filter & ~is_large & ~is_archive
                )
            )
        ]
        if has_small_archives:
            text_df = self._text(
                folders, wholetext=True, ignoreCorruptFiles=True
            ).filter(path_filter & ~is_large & is_archive)
            corrupt_df = files_df.filter(~is_large & is_archive).join(
                text_df.filter(length("value") >= 0), "blob_path", "anti"
            )
            line_dfs += [
                _split_into_lines(text_df),
                _build_unreadable_file_rows(corrupt_df),
            ]
        if has_large_files:
            splits_df = self._text(
                folders, _clone_session_with_task_per_split(self.spark)
            ).filter(path_filter & is_large)
            if has_large_archives:
                is_corrupt = isin_literals(
                    "blob_path",
                    _find_corrupt_archives(
                        files_df.filter(is_large & is_archive), splits_df
                    ),
                )
                splits_df = splits_df.filter(~is_corrupt)
                line_dfs.append(
                    _build_unreadable_file_rows(files_df.filter(is_corrupt))
                )
            line_dfs.append(_add_line_numbers(splits_df))
        return reduce(DataFrame.union, line_dfs)

    def line_groups(self, prefix: str) -> Iterator[DataFrame]:
        """Iterate over the `lines` of all files under `prefix`, one DataFrame per `listings` batch."""
        return map(self._listed_lines, self.listings(prefix))

    def lines_below(self, prefix: str) -> DataFrame:
        """Read the `lines` of all files under `prefix`, staging them in a scratch table if they span several batches."""
        if len(listings := self.listings(prefix)) == 1:
            return self.lines(lit(True), [prefix])
        return materialize_sequentially(map(self._listed_lines, listings), self.spark)

    def _listed_lines(self, files_df: DataFrame) -> DataFrame:
        return self.lines(lit(True), self.places_of(files_df))

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [escape_glob(f"{self.root}/{folder}") for folder in folders]

    def _files(self, folders: Sequence[str]) -> DataFrame:
        """Read binary files with their metadata. Filters on the metadata prune files before they are opened."""
        reader = (
            self.spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**_LISTING_OPTIONS)
        )
        return reader.load(self._paths(folders)).select(
            self._relative(_decode_uri("_metadata.file_path")).alias("blob_path"),
            col("_metadata.file_size").alias("size_bytes"),
            col("_metadata.file_modification_time").alias("landed_at"),
            "content",
        )

    def _text(
        self,
        folders: Sequence[str],
        spark: SparkSession | None = None,
        wholetext: bool = False,
        **options: bool,
    ) -> DataFrame:
        """Read text into `value` with file metadata. Filters on the metadata prune files before they are opened."""
        text_df = (
            (spark or self.spark)
            .read.options(**_LISTING_OPTIONS, **options)
            .text(self._paths(folders), wholetext)
        )
        return text_df.select(
            self._relative(_decode_uri("_metadata.file_path")).alias("blob_path"),
            col("_metadata.file_size").alias("size_bytes"),
            col("_metadata.file_block_start").alias("split"),
            "value",
        )

    def _relative(self, path: Column) -> Column:
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self.root)
        return substr(
            regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""), lit(len(root) + 2)
        )


def _split_into_lines(text_df: DataFrame) -> DataFrame:
    """Split whole files into lines and strip any byte order mark, matching Spark's line reader."""
    lines = split(regexp_replace("value", r"\A\x{FEFF}|(\r\n?|\n)\z", ""), r"\r\n?|\n")
    indexed_df = text_df.select(
        "blob_path", posexplode(lines).alias("index", "line_text")
    )
    return indexed_df.select(
        "blob_path", (col("index") + 1).cast("bigint").alias("line_no"), "line_text"
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number lines in two passes: count the lines per split, then add each split's offset to its row indexes."""
    split_window = Window.partitionBy("blob_path").orderBy("split")
    counts_df = lines_df.groupBy("blob_path", "split").count()
    offsets_df = counts_df.select(
        "blob_path",
        "split",
        (F.sum("count").over(split_window) - col("count")).alias("before"),
    )
    # There is one offset per scan task. Materialize them so Spark knows their size and can choose a broadcast join.
    joined_df = lines_df.withColumn("row", row_index_in_partition()).join(
        materialize(offsets_df), ["blob_path", "split"]
    )
    line_no = col("before") + col("row") + 1
    return joined_df.select(
        "blob_path", line_no.alias("line_no"), col("value").alias("line_text")
    )


def _clone_session_with_task_per_split(spark: SparkSession) -> SparkSession:
    """Clone the session so scans run one task per split, with split boundaries independent of the core count."""
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _find_corrupt_archives(archives_df: DataFrame, lines_df: DataFrame) -> list[str]:
    """Find corrupt archives by fully reading batches of one file per core and bisecting any batch that fails."""

    def find_corrupt_paths(paths: list[str]) -> list[str]:
        try:
            lines_df.filter(isin_literals("blob_path", paths)).count()
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            mid = len(paths) // 2
            return (
                find_corrupt_paths(paths[:mid]) + find_corrupt_paths(paths[mid:])
                if mid
                else paths
            )
        return []

    archive_paths = (
        path for (path,) in archives_df.select("blob_path").toLocalIterator()
    )
    batches = iter(
        lambda: list(
            islice(
                archive_paths, archives_df.sparkSession.sparkContext.defaultParallelism
            )
        ),
        [],
    )
    return [path for batch in batches for path in find_corrupt_paths(batch)]


def _build_unreadable_file_rows(files_df: DataFrame) -> DataFrame:
    return files_df.select("blob_path", lit(0), lit(UNREADABLE_FILE))


def _decode_uri(uri: str) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
