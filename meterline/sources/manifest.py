"""File manifest for a container, built one folder at a time and stored as a table.

Spark's readers hold the full recursive listing of a path in driver memory, and its file streams track every file
name indefinitely. This module instead lists, persists and releases one folder at a time. Each listing is named by
its content hash, so an unchanged folder is detected by name alone, without comparing or writing any rows.

    <path>/<folder path hash>/<listing hash>.json.gz    one line per file
    <path>/<folder path hash>/<listing hash>.settled    marker that a job has processed all listed files
"""

import gzip
import hashlib
import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from meterline.filesystem import Entry, StoragePath
from meterline.functions.times import SECONDS_PER_DAY
from meterline.operators.literals import literal_rows
from meterline.scratch import new_scoped_scratch_path

# Maximum number of files per batch of folders. A folder that exceeds the limit is read on its own.
MAX_FILES_AT_ONCE = 200_000

# After a week without new files in a folder, long-running jobs refresh its listing only once a day.
QUIET_AFTER_SECONDS = 7 * SECONDS_PER_DAY
QUIET_INTERVAL_SECONDS = SECONDS_PER_DAY

LISTING_COLUMNS = ["blob_path", "size_bytes", "landed_at"]

_LINE_SCHEMA = "blob_path string, size_bytes bigint, millis bigint, place string"
_LISTING, _SETTLED = ".json.gz", ".settled"

Item = TypeVar("Item")


class FolderListing(NamedTuple):
    """Folder snapshot: `files` is the non-recursive file count and `listing` is the listing path without a suffix."""

    name: str
    files: int
    listing: str


class Manifest:
    """Listings of `top` and its subfolders in a container, stored under `path` (default: a scratch folder)."""

    def __init__(
        self, spark: SparkSession, root: str, top: str, path: str | None = None
    ):
        self.spark = spark
        self._root = root
        self._top = top
        self._path = path or new_scoped_scratch_path(spark)
        self._quiet: dict[str, tuple[float, FolderListing]] = {}

    def discover(self) -> list[FolderListing]:
        """List folders recursively and return those that contain files, sorted by name."""
        if not StoragePath(self.spark, top := f"{self._root}/{self._top}").exists():
            raise FileNotFoundError(top)
        self._quiet = {
            name: cached
            for name, cached in self._quiet.items()
            if cached[0] > time.time()
        }
        listings = [folder for _, folder in self._quiet.values()]
        pending = [self._top]
        while pending:
            if (name := pending.pop()) not in self._quiet:
                listings += self._list(name, pending)
        return sorted(listings)

    def look_into(self, names: Iterable[str]) -> list[FolderListing]:
        """List the given folders non-recursively, skipping missing ones. Names must end in a slash."""
        return [folder for name in names for folder in self._list(name, [])]

    def files(self, folders: Sequence[FolderListing]) -> DataFrame:
        """Return each file's `LISTING_COLUMNS` and `place`, the path to scan for it without listing subfolders."""
        return self._read([folder.listing for folder in folders])

    def unsettled(self, folders: Sequence[FolderListing]) -> list[FolderListing]:
        """Return the folders whose current listing has not been marked as processed."""
        return [
            folder
            for folder in folders
            if not StoragePath(self.spark, folder.listing + _SETTLED).exists()
        ]

    def new_files(self, folders: Sequence[FolderListing]) -> DataFrame:
        """Return files that are new, or differ in size or modification time, since their folder was last processed."""
        previous_listings = []
        for folder in folders:
            listing_dir = folder.listing.rpartition("/")[0]
            markers = [
                entry
                for entry in StoragePath(self.spark, listing_dir).entries()
                if entry.name.endswith(_SETTLED)
            ]
            if latest_marker := max(
                markers, key=attrgetter("modified_millis"), default=None
            ):
                previous_listings.append(
                    f"{listing_dir}/{latest_marker.name.removesuffix(_SETTLED)}"
                )
        return self.files(folders).join(
            self._read(previous_listings), LISTING_COLUMNS, "anti"
        )

    def settle(self, folders: Sequence[FolderListing]) -> None:
        """Mark all files in these listings as processed."""
        for folder in self.unsettled(folders):
            StoragePath(self.spark, folder.listing + _SETTLED).create()

    def _list(self, name: str, subfolders: list[str]) -> list[FolderListing]:
        """Persist a folder's listing if it contains files, and append its child folders to `subfolders`."""
        path = StoragePath(self.spark, f"{self._root}/{name}")
        entries = [] if path.is_file() else path.entries()
        subfolders += [f"{name}{entry.name}/" for entry in entries if entry.is_folder]
        if not (files := [entry for entry in entries if not entry.is_folder]):
            return []
        is_leaf = len(files) == len(entries)
        lines = "".join(
            _format_manifest_line(name, file, is_leaf) for file in files
        ).encode()
        folder = FolderListing(
            name,
            len(files),
            f"{self._path}/{_digest(path.path.encode())}/{_digest(lines)}",
        )
        if not (
            listing_path := StoragePath(self.spark, folder.listing + _LISTING)
        ).exists():
            listing_path.write(gzip.compress(lines, compresslevel=1))
        idle_seconds = time.time() - max(file.modified_millis for file in files) / 1_000
        if is_leaf and name != self._top and idle_seconds > QUIET_AFTER_SECONDS:
            self._quiet[name] = (time.time() + QUIET_INTERVAL_SECONDS, folder)
        return [folder]

    def _read(self, listings: Sequence[str]) -> DataFrame:
        paths = [listing + _LISTING for listing in listings]
        manifest_df = (
            self.spark.read.json(paths, _LINE_SCHEMA)
            if paths
            else literal_rows(self.spark, [], _LINE_SCHEMA)
        )
        return manifest_df.select(
            "blob_path",
            "size_bytes",
            timestamp_millis("millis").alias("landed_at"),
            "place",
        )


def batch_by_file_count(
    items: Iterable[Item], count_files: Callable[[Item], int] = attrgetter("files")
) -> Iterator[list[Item]]:
    """Batch consecutive folders or dates up to `MAX_FILES_AT_ONCE` files. An oversized item gets its own batch."""
    batch, file_count = [], 0
    for item in items:
        if batch and file_count + count_files(item) > MAX_FILES_AT_ONCE:
            yield batch
            batch, file_count = [], 0
        batch.append(item)
        file_count += count_files(item)
    if batch:
        yield batch


def _format_manifest_line(folder: str, file: Entry, is_leaf: bool) -> str:
    """Serialize a file entry as a JSON line. Files in non-leaf folders are read by path to avoid recursive listing."""
    path = folder + file.name
    record = {
        "blob_path": path,
        "size_bytes": file.size_bytes,
        "millis": file.modified_millis,
    }
    return json.dumps(record | {"place": folder if is_leaf else path}) + "\n"


def _digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()[:32]
