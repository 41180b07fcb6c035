"""JSONL line sources for the ETL, backed by either the `call_lines` table or the raw files."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from meterline.filesystem import StoragePath
from meterline.operators.literals import isin_literals, literal_rows
from meterline.scratch import materialize
from meterline.sources.folders import RAW_FOLDER, Container
from meterline.sources.manifest import LISTING_COLUMNS, Manifest
from meterline.sources.tables import SCHEMAS, read_table

# Maximum number of file paths to collect into an IN filter for scan pruning.
MAX_NAMED_FILES = 10_000


class LineSource(ABC):
    """Base class for line sources. Each call re-reads storage, so long-running jobs pick up newly landed files."""

    # Whether reading lines requires Spark to list files. If so, jobs should avoid requesting all files at once.
    reads_files = False

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return `blob_path`, `size_bytes` and `landed_at` for all files."""

    @abstractmethod
    def lines_where(self, path_filter: Column) -> DataFrame:
        """Return `blob_path`, `line_no` and `line_text` for files whose `blob_path` matches `path_filter`."""

    def changes(self) -> DataFrame:
        """Return the `listing`, excluding files known to be unchanged since the last successful run."""
        return self.listing()

    @contextmanager
    def listed_once(self, manifest_dir: str) -> Iterator["LineSource"]:
        """Yield the source for one run. On success, its listing becomes the baseline for the next run's `changes`."""
        yield self

    def around(self, files: DataFrame) -> "LineSource":
        """Return a source that covers at least the given files, where they exist."""
        return self

    def lines(self) -> DataFrame:
        return self.lines_where(lit(True))

    def with_versions(self, files: DataFrame) -> DataFrame:
        """Return each distinct `blob_path` in `files` with its size and modification time (null if unlisted)."""
        return (
            files.select("blob_path")
            .distinct()
            .join(self.listing(), "blob_path", "left")
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the lines for each `blob_path` in `files`. Missing files produce no rows."""
        paths_df = files.select("blob_path").distinct()
        source = self.around(files)
        paths = [row.blob_path for row in paths_df.take(MAX_NAMED_FILES + 1)]
        if len(paths) <= MAX_NAMED_FILES:
            return source.lines_where(isin_literals("blob_path", paths))
        # Paths are prefixed by date, so a range filter still prunes the scan.
        requested_df = materialize(paths_df)
        min_path, max_path = requested_df.agg(
            F.min("blob_path"), F.max("blob_path")
        ).first()
        return source.lines_where(col("blob_path").between(min_path, max_path)).join(
            requested_df, "blob_path", "left_semi"
        )


class TableLineSource(LineSource):
    """Line source backed by the `raw_blobs` and `call_lines` tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def listing(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "raw_blobs")

    def lines_where(self, path_filter: Column) -> DataFrame:
        return read_table(self._spark, self._data_dir, "call_lines").filter(path_filter)

    def with_versions(self, files: DataFrame) -> DataFrame:
        """Add file metadata from `raw_blobs` if it exists. The table is optional for notification-driven jobs."""
        if StoragePath(self._spark, f"{self._data_dir}/raw_blobs.parquet").exists():
            return super().with_versions(files)
        empty_listing_df = literal_rows(self._spark, [], SCHEMAS["raw_blobs"])
        return empty_listing_df.unionByName(
            files.select("blob_path").distinct(), allowMissingColumns=True
        )


class ManifestLineSource(LineSource):
    """Line source for `files` listed by a `Manifest`. `new_files` optionally gives the new or modified subset."""

    reads_files = True

    def __init__(
        self, container: Container, files: DataFrame, new_files: DataFrame | None = None
    ):
        self._container = container
        self._files = files
        self._new = files if new_files is None else new_files

    def listing(self) -> DataFrame:
        return self._files.select(*LISTING_COLUMNS)

    def changes(self) -> DataFrame:
        return self._new.select(*LISTING_COLUMNS)

    def lines_where(self, path_filter: Column) -> DataFrame:
        return self._container.lines(
            path_filter, self._container.places_of(self._files.filter(path_filter))
        )


class FileLineSource(LineSource):
    """Line source backed by the files under `raw/` in a container."""

    reads_files = True

    def __init__(self, container: Container):
        self._container = container

    def listing(self) -> DataFrame:
        return self._container.listing().select(*LISTING_COLUMNS)

    def lines_where(self, path_filter: Column) -> DataFrame:
        return self._container.lines(path_filter)

    def lines(self) -> DataFrame:
        return self._container.lines_below(RAW_FOLDER)

    @contextmanager
    def listed_once(self, manifest_dir: str) -> Iterator[LineSource]:
        manifest = Manifest(
            self._container.spark, self._container.root, RAW_FOLDER, manifest_dir
        )
        folders = manifest.discover()
        changed_folders = manifest.unsettled(folders)
        yield ManifestLineSource(
            self._container,
            manifest.files(folders),
            manifest.new_files(changed_folders),
        )
        manifest.settle(changed_folders)

    def around(self, files: DataFrame) -> LineSource:
        """Return a source that lists only the parent folders of `files`. Paths outside `raw/` are never followed."""
        parents = (
            files.select(regexp_extract("blob_path", r"(?s)\A(.*)/", 1))
            .distinct()
            .toLocalIterator()
        )
        folder_names = (
            f"{parent}/"
            for (parent,) in parents
            if posixpath.normpath(parent) == parent
        )
        manifest = Manifest(self._container.spark, self._container.root, RAW_FOLDER)
        folders = manifest.look_into(
            name for name in folder_names if name.startswith(RAW_FOLDER)
        )
        return ManifestLineSource(self._container, manifest.files(folders))
