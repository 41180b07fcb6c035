"""Transactions across the tables in a directory. A failure at any point neither loses nor duplicates data.

    <state>/staged/     new files, fully written before any table is modified
    <state>/changes/    a numbered commit record per transaction: the job, its metadata, and added and removed files
    <state>/retired/    an archive of the files that each transaction replaced

A transaction is committed as soon as its record exists. Publishing then only moves files, and the next job completes
that step if this one is interrupted. Commit numbers are unique, so when two jobs start from the same state, the second
fails before modifying any table. Like Spark's own commit protocol, this requires storage with atomic renames.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from meterline.concurrency import run_concurrently
from meterline.filesystem import StoragePath
from meterline.operators.spread import estimated_bytes
from meterline.scratch import materialize
from meterline.sinks.parquet import (
    PLACE,
    PartitionedTable,
    Table,
    collect_partition_values,
    build_position_bitmasks,
)

# Files below SMALL_FILE_BYTES are compacted once a directory contains MAX_SMALL_FILES of them.
SMALL_FILE_BYTES = 8 * 1024 * 1024
MAX_SMALL_FILES = 48

_MERGING = "merge small files"


class TableOwnershipError(ValueError):
    """Raised when a job targets a table owned by a different type of job."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. This job made no changes and is safe to retry."""


class Transaction:
    """The pending table changes of a single run, which are not visible to readers before the commit.

    `notes` holds small metadata values, such as counters, that carry over from one transaction to the next.
    """

    def __init__(self, staging_root: StoragePath, number: int, notes: dict):
        self.number = number
        self.notes = notes
        self.writes: list[Callable[[], None]] = []
        self.staged: dict[str, Table] = {}
        self.retired: list[str] = []
        self.has_new_setting = False
        self._staging = staging_root
        self._thinned: dict[str, PartitionedTable] = {}

    def set(self, name: str, value: dict) -> None:
        """Set a metadata value that must be committed even if no files are added or removed."""
        self.has_new_setting |= self.notes.get(name) != value
        self.notes[name] = value

    def claim(self, table: Table, name: str) -> None:
        """Claim ownership of `table` as `name`. Raise if it has files but no earlier transaction claimed that name."""
        if f"keeps {name}" not in self.notes and table.has_files():
            raise TableOwnershipError(
                f"{table.path} was written by another kind of job. Choose a new output folder."
            )
        self.notes[f"keeps {name}"] = True

    def append(self, table: Table, df: DataFrame) -> None:
        self.writes.append(lambda: table.stage(df, self._folder_for(table)))

    def append_now(self, table: PartitionedTable, df: DataFrame) -> DataFrame:
        """Stage an append eagerly and return the staged rows, so that callers need not materialize them again."""
        table.stage(df, staging_dir := self._folder_for(table))
        return PartitionedTable(table.spark, staging_dir, table.schema, table.by).read()

    def remove(self, table: PartitionedTable, deletes_df: DataFrame) -> None:
        """Delete rows by the positions that `table.located` returned. Only the affected files are rewritten."""

        def rewrite_affected_files() -> None:
            # The planner estimates zero bytes for a DataFrame that it knows is empty.
            if estimated_bytes(deletes_df) == 0:
                return
            delete_masks = materialize(build_position_bitmasks(deletes_df))
            if files := collect_partition_values(delete_masks, PLACE[0]):
                table.stage_without(files, delete_masks, self._folder_for(table))
                self.retired.extend(f"{table.path}/{file}" for file in files)
                self._thinned[table.path] = table

        self.writes.append(rewrite_affected_files)

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Delete the existing rows in `partitions`, or in the whole table by default."""
        if table.has_files():
            self.retired.extend(
                [table.path] if partitions is None else table.folders(partitions)
            )

    def replace(
        self,
        table: PartitionedTable,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite `partitions`, or the whole table by default, with `df`."""

        def stage_replacement() -> None:
            table.stage(df, staging_dir := self._folder_for(table))
            if StoragePath(table.spark, staging_dir).is_empty() and (
                cleared := table.partitions(partitions)
            ):
                self._stage_empty_file(table, cleared[0])

        self.clear(table, partitions)
        self.writes.append(stage_replacement)

    def merge_files(self, table: Table, files: list[str]) -> None:
        self.writes.append(lambda: table.stage_merged(files, self._folder_for(table)))
        self.retired.extend(f"{table.path}/{file}" for file in files)

    def write(self, spark: SparkSession) -> None:
        """Stage all new files."""
        run_concurrently(spark, *self.writes)
        retired_paths = frozenset(self.retired)
        for path, table in self._thinned.items():
            if all(
                StoragePath(spark, src).is_empty()
                for src, target in self.staged.items()
                if target.path == path
            ):
                files = (
                    f"{part}/{name}"
                    for part in table.folders()
                    for name in StoragePath(spark, part).children()
                )
                if all(file in retired_paths for file in files):
                    self._stage_empty_file(table, table.partitions()[0])

    def _stage_empty_file(self, table: PartitionedTable, partition: str) -> None:
        """Stage an empty Parquet file, because readers cannot infer the schema of a table with no files."""
        table.empty().drop(table.by).write.parquet(
            f"{self._folder_for(table)}/{table.by}={partition}"
        )

    def _folder_for(self, table: Table) -> str:
        staging_dir = f"{self._staging.path}/{uuid.uuid4().hex}"
        self.staged[staging_dir] = table
        return staging_dir


class TransactionLog:
    """The commit log for the tables under `root`, stored in the subdirectory given by `state`."""

    def __init__(self, spark: SparkSession, root: str, state: str = "state"):
        self.spark = spark
        self.root = root
        self._state = f"{root}/{state}"

    @contextmanager
    def change(self, job: str) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error. Read the tables inside the block."""
        last_commit = self._last_record()
        if (
            last_commit["number"]
            and not self._published_mark(last_commit["number"]).exists()
        ):
            self._publish(last_commit)
        staging_root = StoragePath(
            self.spark, f"{self._state}/staged/{uuid.uuid4().hex}"
        )
        transaction = Transaction(
            staging_root, last_commit["number"] + 1, last_commit["notes"]
        )
        try:
            yield transaction
            transaction.write(self.spark)
            if self._record(transaction.number).exists():
                raise ConcurrentCommitError(
                    f"Another job has changed {self.root} in the meantime. Run this one again."
                )
        except Exception:
            staging_root.remove()
            raise
        compaction_candidates = (
            {} if job == _MERGING else self._growing_folders(transaction)
        )
        self._commit(job, transaction)
        staging_root.remove()
        self._merge_small_files(compaction_candidates)

    def keeps(self, name: str) -> bool:
        """Return whether a committed transaction has claimed a table under `name`."""
        return f"keeps {name}" in self.notes()

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._last_record()["notes"]

    def history(self) -> DataFrame:
        """Return the `number`, `job` and timestamp of each commit."""
        commits = Table(
            self.spark,
            f"{self._state}/changes",
            "number bigint, job string, committed_at timestamp",
        )
        return (
            self.spark.read.json(commits.path, commits.schema)
            if commits.has_files()
            else commits.empty()
        )

    def _commit(self, job: str, change: Transaction) -> None:
        """Record and publish the transaction, unless it adds no files, removes no files and changes no settings."""
        non_empty_dirs = [
            path
            for path in change.staged
            if not StoragePath(self.spark, path).is_empty()
        ]
        if non_empty_dirs or change.retired or change.has_new_setting:
            commit = {
                "number": change.number,
                "job": job,
                "committed_at": datetime.now(UTC).isoformat(),
                "notes": change.notes,
                "retired": list(map(self._relative, change.retired)),
                "added": {
                    self._relative(path): self._relative(change.staged[path].path)
                    for path in non_empty_dirs
                },
            }
            self._record(change.number).write(json.dumps(commit).encode())
            self._publish(commit)

    def _publish(self, commit: dict) -> None:
        root = StoragePath(self.spark, self.root)
        archive_dir = StoragePath(
            self.spark, f"{self._state}/retired/{commit['number']}"
        )
        for relative_path in commit["retired"]:
            if not (archive_path := archive_dir / relative_path).exists():
                (root / relative_path).move_to(archive_path)
        for staging_dir, table_dir in commit["added"].items():
            (root / staging_dir).move_into(root / table_dir)
        self._published_mark(commit["number"]).create()

    def _growing_folders(self, change: Transaction) -> dict[str, Table]:
        """Return the directories of existing tables that the transaction appends to, each mapped to its table."""
        tables_by_dir = {}
        for staging_dir, table in change.staged.items():
            if table.has_files():
                names = (
                    StoragePath(self.spark, staging_dir).children()
                    if isinstance(table, PartitionedTable)
                    else [""]
                )
                tables_by_dir |= {
                    f"{table.path}/{name}".rstrip("/"): table for name in names
                }
        return {
            directory: tables_by_dir[directory]
            for directory in tables_by_dir.keys() - change.retired
        }

    def _merge_small_files(self, tables_by_dir: dict[str, Table]) -> None:
        files_to_compact = defaultdict(list)
        for directory, table in tables_by_dir.items():
            path = StoragePath(self.spark, directory)
            entries = (
                path.entries()
                if any(islice(path.children(), MAX_SMALL_FILES - 1, None))
                else []
            )
            small_files = [
                f"{directory}/{entry.name}"
                for entry in entries
                if entry.size_bytes < SMALL_FILE_BYTES
            ]
            if len(small_files) >= MAX_SMALL_FILES:
                files_to_compact[table] += [
                    file.removeprefix(f"{table.path}/") for file in small_files
                ]
        if files_to_compact:
            with self.change(_MERGING) as transaction:
                for table, files in files_to_compact.items():
                    transaction.merge_files(table, files)

    def _last_record(self) -> dict:
        """Return the latest commit. Numbers are contiguous, so exponential search avoids listing the whole log."""
        upper = 1
        while self._record(upper).exists():
            upper *= 2
        number = (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._record(n).exists(),
            )
            - 1
        )
        return (
            json.loads(self._record(number).read())
            if number
            else {"number": 0, "notes": {}}
        )

    def _record(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self._state}/changes/{number}.json")

    def _published_mark(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self._state}/changes/_{number}.published")

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")
