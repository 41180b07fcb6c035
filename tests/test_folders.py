"""Tests for reading log files directly from a container. All file contents are synthetic."""

import gzip
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from meterline.sources import line_sources
from meterline.sources.folders import UNREADABLE_FILE, Container
from meterline.sources.line_sources import FileLineSource
from tests.support.compare import get_physical_plan
from tests.support.tables import write_files

FILES = {
    "raw/2026-04-01/a b+c%20.jsonl": "\ufeffone\r\n\r\nthree\u2028still three\nfour\n",
    "raw/2026-04-01/deep [1]/é.jsonl": "\n\nthird, without a line end",
    "raw/2026-04-02/long.log": "".join(
        f"line {line_no}\n" for line_no in range(1, 301)
    ),
    "raw/2026-04-02/empty.jsonl": "",
    "private/keys.jsonl": "not a log",
}
LINES = {
    "raw/2026-04-01/a b+c%20.jsonl": ["one", "", "three\u2028still three", "four"],
    "raw/2026-04-01/deep [1]/é.jsonl": ["", "", "third, without a line end"],
    "raw/2026-04-02/long.log": [f"line {line_no}" for line_no in range(1, 301)],
}


def expected_numbered_lines(*paths: str) -> list[tuple]:
    return sorted(
        (path, line_no, text)
        for path in paths
        for line_no, text in enumerate(LINES[path], 1)
    )


@pytest.fixture
def root(tmp_path) -> str:
    return write_files(tmp_path / "my container", FILES)


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10_000])
def test_line_numbers_are_independent_of_file_splits(
    spark, setting, root, whole_file_bytes
):
    setting("spark.sql.files.maxPartitionBytes", 256)
    assert sorted(
        FileLineSource(Container(spark, root, whole_file_bytes)).lines().collect()
    ) == expected_numbered_lines(*LINES)


@pytest.mark.parametrize("max_named_files", [1, 100])
def test_reads_requested_files_and_skips_missing_or_out_of_prefix_paths(
    spark, monkeypatch, root, max_named_files
):
    monkeypatch.setattr(line_sources, "MAX_NAMED_FILES", max_named_files)
    valid_paths = list(LINES)[:2]
    paths = [
        *valid_paths,
        valid_paths[0],
        "raw/2030-01-01/gone.jsonl",
        "private/keys.jsonl",
        "raw/../private/keys.jsonl",
    ]
    files_df = spark.createDataFrame([(path,) for path in paths], "blob_path string")
    source = FileLineSource(Container(spark, root))
    assert sorted(source.lines_of(files_df).collect()) == expected_numbered_lines(
        *valid_paths
    )
    assert sorted(
        source.lines_of(files_df.filter(col("blob_path") == valid_paths[1])).collect()
    ) == expected_numbered_lines(valid_paths[1])
    assert source.lines_of(files_df.limit(0)).count() == 0


def test_large_file_lines_are_numbered_in_parallel_without_shuffling_text(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 100_000)
    root = write_files(
        tmp_path,
        {"raw/day.jsonl": "".join(f"{line_no:<999}\n" for line_no in range(1, 2_001))},
    )
    lines_df = FileLineSource(Container(spark, root, whole_file_bytes=100_000)).lines()
    with_partition_id_df = lines_df.select(
        "line_no", col("line_text").cast("int"), spark_partition_id()
    )
    rows = sorted(with_partition_id_df.collect())
    assert [row[:2] for row in rows] == [
        (line_no, line_no) for line_no in range(1, 2_001)
    ]
    assert len({row[2] for row in rows}) == 20
    assert not re.search(
        r"\bExchange|parquet \[[^]]*value", get_physical_plan(with_partition_id_df)
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000])
def test_corrupt_gzip_is_reported_without_blocking_other_files(
    spark, tmp_path, whole_file_bytes
):
    root = write_files(tmp_path, {"raw/plain.jsonl": "plain"})
    archive = gzip.compress(b"one\ntwo\n")
    (tmp_path / "raw/whole.jsonl.gz").write_bytes(archive)
    (tmp_path / "raw/cut.jsonl.gz").write_bytes(archive[:-12])
    assert sorted(
        FileLineSource(Container(spark, root, whole_file_bytes)).lines().collect()
    ) == [
        ("raw/cut.jsonl.gz", 0, UNREADABLE_FILE),
        ("raw/plain.jsonl", 1, "plain"),
        ("raw/whole.jsonl.gz", 1, "one"),
        ("raw/whole.jsonl.gz", 2, "two"),
    ]


def test_listing(spark, root):
    sizes = dict(
        Container(spark, root).listing().select("blob_path", "size_bytes").collect()
    )
    assert sizes == {
        path: len(FILES[path].encode()) for path in FILES if path.startswith("raw/")
    }


def test_documents_are_read_as_whole_files(spark, tmp_path):
    bodies = {
        "logs/2026/04/01/a b.json": '{\n  "id": "é"\n}\n',
        "logs/notes.txt": "text",
        "logs/no é+%20.json": "",
    }
    documents_df = Container(spark, write_files(tmp_path, bodies)).documents()
    assert dict(documents_df.select("blob_path", "body").collect()) == bodies
