"""Tests that multi-table transactions apply atomically and exactly once, with I/O limited to the affected files."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from meterline.operators import key_set
from meterline.sinks import changes
from meterline.sinks.changes import (
    TransactionLog,
    ConcurrentCommitError,
    TableOwnershipError,
)
from meterline.sinks.parquet import KeyIndex, PartitionedTable, Table
from tests.support.storage import track_row_counts, inject_write_failure
from tests.support.tables import list_files_under


@pytest.fixture
def log(spark, tmp_path) -> TransactionLog:
    return TransactionLog(spark, str(tmp_path))


@pytest.fixture
def dated(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, f"{tmp_path}/dated", "id bigint, date date")


@pytest.fixture
def plain(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/plain", "id bigint")


@pytest.fixture
def rows(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1).withColumn(
        "date", lit(date(2026, 3, 1))
    )


def read_ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_next_transaction_recovers_interrupted_commit_exactly_once(
    log, dated, plain, rows, tmp_path
):
    for start in (0, 3):
        with log.change("add") as txn:
            txn.append(dated, rows(start, start + 3))
    original_files = list_files_under(tmp_path / "dated")
    with inject_write_failure("dated"), log.change("move") as txn:
        txn.remove(dated, dated.locate(rows(4, 5), "id"))
        txn.append(plain, rows(4, 5))
        txn.notes["moved"] = 1
    for _ in range(2):
        with log.change("nothing") as txn:
            assert (read_ids(dated), read_ids(plain), txn.notes) == (
                [0, 1, 2, 3, 5],
                [4],
                {"moved": 1},
            )
    assert (
        len(original_files & list_files_under(tmp_path / "dated"))
        == len(list_files_under(tmp_path / "state/retired"))
        == 1
    )
    assert sorted(log.history().dropna().select("number", "job").collect()) == [
        (1, "add"),
        (2, "add"),
        (3, "move"),
    ]


def test_bulk_delete_writes_little_more_than_retained_rows(
    spark, log, dated, rows, tmp_path
):
    for start in (0, 5_000):
        with log.change("add") as txn:
            txn.append(dated, rows(start, start + 5_000))
    with track_row_counts(spark, tmp_path / "events") as counts, log.change(
        "thin"
    ) as txn:
        deletes_df = dated.located().filter("id % 7 > 0 AND id >= 200")
        txn.remove(dated, deletes_df.union(deletes_df))
    retained_ids = [
        row_id for row_id in range(10_000) if row_id % 7 == 0 or row_id < 200
    ]
    assert read_ids(dated) == retained_ids
    assert counts["written"] < len(retained_ids) + 200


def test_failed_write_leaves_all_tables_unchanged(log, dated, plain, rows, tmp_path):
    with pytest.raises(PySparkException, match="lost"), log.change("add") as txn:
        txn.append(dated, rows(0, 3))
        txn.append(
            plain, rows(0, 3).withColumn("id", raise_error("lost").cast("bigint"))
        )
    assert not list_files_under(tmp_path) and log.history().isEmpty()


def test_second_concurrent_commit_is_rejected(log, plain, rows):
    with pytest.raises(ConcurrentCommitError), log.change("slow") as slow_txn:
        slow_txn.append(plain, rows(0, 1))
        with log.change("quick") as quick_txn:
            quick_txn.append(plain, rows(1, 2))
    assert read_ids(plain) == [1]


def test_externally_written_table_cannot_be_claimed(log, plain, rows):
    plain.append(rows(0, 1))
    with pytest.raises(TableOwnershipError), log.change("add") as txn:
        txn.claim(plain, "ids")


def test_small_files_in_unpartitioned_table_are_compacted(
    log, plain, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_SMALL_FILES", 3)
    for start in range(4):
        with log.change("add") as txn:
            txn.append(plain, rows(start, start + 1))
    assert (
        read_ids(plain) == [0, 1, 2, 3]
        and len(list_files_under(tmp_path / "plain")) == 2
    )


def test_index_lookup_skips_files_without_matching_keys(
    spark, log, tmp_path, monkeypatch
):
    def make_keys_df(start: int, end: int):
        return spark.range(start, end, numPartitions=1).select(
            md5(col("id").cast("string")).alias("key"), "id"
        )

    index = KeyIndex(spark, f"{tmp_path}/index", "key string, id bigint", "key")
    edge_cases_df = spark.sql(
        "VALUES ('it\\'s é', -1L), (repeat('long', 999), -2L), (NULL, -3L) AS odd(key, id)"
    )
    with log.change("add") as txn:
        txn.append(index, make_keys_df(0, 40_000))
        txn.append(index, make_keys_df(40_000, 40_080).union(edge_cases_df.dropna()))
    with track_row_counts(spark, tmp_path / "events") as counts:
        matched_rows = index.rows_for(
            make_keys_df(40_070, 40_570).union(edge_cases_df.filter("id != -2"))
        ).collect()
    assert (
        sorted(row.id for row in matched_rows) == [-1, *range(40_070, 40_080)]
        and counts["read"] < 1_000
    )

    assert sorted(row.id for row in index.rows_for(edge_cases_df).collect()) == [-2, -1]
    monkeypatch.setattr(key_set, "MAX_LISTED_KEYS", 1)
    assert sorted(
        row.id for row in index.rows_for(make_keys_df(39_999, 40_001)).collect()
    ) == [39_999, 40_000]
