import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from meterline.concurrency import run_concurrently
from meterline.conversations.tool_definitions import CATALOGUE_SCHEMA
from meterline.scratch import materialize, scratch_scope, get_scratch_root
from meterline.sinks.json_document import MetricFormat, write_json_document
from meterline.sinks.parquet import PartitionedTable, Table
from meterline.sinks.tool_catalogue import ToolCatalogue
from meterline.sinks.watermark import Watermark, WatermarkLog
from tests.support.tables import parse_utc, list_files_under

SCHEMA = "date date, amount int"
DAYS = [date(2026, 3, day) for day in (1, 2, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(spark.createDataFrame([(day, 1) for day in DAYS], SCHEMA))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    for table_cls in (Table, PartitionedTable):
        df = table_cls(spark, str(tmp_path / "missing"), SCHEMA).read()
        assert (df.dtypes, df.count()) == ([("date", "date"), ("amount", "int")], 0)


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, table, tmp_path
):
    files_before = list_files_under(tmp_path / "date=2026-03-03")
    table.replace(
        spark.createDataFrame([(DAYS[0], 2)], SCHEMA), ["2026-03-01", "2026-03-02"]
    )
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        (1, DAYS[2]),
        (2, DAYS[0]),
    ]
    assert list_files_under(tmp_path / "date=2026-03-03") == files_before
    assert table.read(["2026-03-01", "2026-03-02", "2030-01-01"]).collect() == [
        (DAYS[0], 2)
    ]


def test_replace_with_empty_dataframe_truncates_table(table):
    table.replace(table.empty())
    assert table.read().count() == 0


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            table.read().withColumn("amount", raise_error("lost").cast("int"))
        )
    assert table.read().count() == 3


@pytest.mark.parametrize("kind", [Table, PartitionedTable])
def test_uncommitted_output_from_killed_run_is_not_published(spark, tmp_path, kind):
    # Completed task output is staged at this path until the job commits.
    uncommitted_table = kind(
        spark, str(tmp_path / "_temporary/0/task_202604010000_0001_m_000000"), SCHEMA
    )
    uncommitted_table.append(spark.createDataFrame([(DAYS[0], 1)], SCHEMA))
    table = kind(spark, str(tmp_path), SCHEMA)
    table.append(spark.createDataFrame([(DAYS[0], 2)], SCHEMA))
    assert table.read().collect() == [(DAYS[0], 2)]


def test_watermark_never_moves_backwards(spark, tmp_path):
    log = WatermarkLog(spark, str(tmp_path / "watermark"))
    assert log.read() == Watermark()
    for blob, day in (("raw/b", 1), ("raw/a", 5), (None, 6), ("raw/b", 2)):
        log.advance(Watermark(blob, parse_utc(f"2026-04-0{day}T00:00:00.000001")))
    assert log.read() == Watermark("raw/b", parse_utc("2026-04-02T00:00:00.000001"))


def test_interrupted_catalogue_merge_loses_no_entries(spark, tmp_path, monkeypatch):
    def make_tools_df(**days: int):
        rows = [
            (name, name, "", "{}", parse_utc(f"2026-04-0{day}"))
            for name, day in days.items()
        ]
        return spark.createDataFrame(rows, CATALOGUE_SCHEMA)

    def append_then_fail(self, df):
        original_append(self, df)
        raise OSError("stopped")

    original_append = Table.append
    catalogue = ToolCatalogue(spark, str(tmp_path / "tools"), str(tmp_path / "log"))
    catalogue.merge(make_tools_df(a=5, b=5, c=5))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "append", append_then_fail)
        catalogue.merge(make_tools_df(d=5))
    assert catalogue.read().count() == 4

    changes_df = catalogue.merge(make_tools_df(a=1, b=9, e=5)).select(
        "tool_hash", "change"
    )
    assert dict(changes_df.collect()) == {
        "a": "updated",
        "b": "kept",
        "c": "kept",
        "d": "kept",
        "e": "inserted",
    }
    assert (
        sorted(spark.read.parquet(catalogue.path).collect())
        == make_tools_df(a=1, b=5, c=5, d=5, e=5).collect()
    )


def test_failed_rewrite_preserves_published_catalogue(spark, tmp_path, monkeypatch):
    def make_tools_df(day: int):
        return spark.createDataFrame(
            [("a", "a", "", "{}", parse_utc(f"2026-04-0{day}"))], CATALOGUE_SCHEMA
        )

    def fail_non_log_append(self, df):
        failing_df = df.withColumn("name", raise_error("lost").cast("string"))
        original_append(self, df if self.path.endswith("log") else failing_df)

    original_append = Table.append
    catalogue = ToolCatalogue(spark, str(tmp_path / "tools"), str(tmp_path / "log"))
    catalogue.merge(make_tools_df(5))
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(Table, "append", fail_non_log_append)
        catalogue.merge(make_tools_df(1))
    assert spark.read.parquet(catalogue.path).collect() == make_tools_df(5).collect()
    catalogue.merge(make_tools_df(9))
    assert spark.read.parquet(catalogue.path).collect() == make_tools_df(1).collect()


def test_merge_preserves_externally_written_catalogue_entries(spark, tmp_path):
    existing_df, new_df = (
        spark.createDataFrame(
            [(name, "", "", "{}", parse_utc("2026-04-01"))], CATALOGUE_SCHEMA
        )
        for name in "ab"
    )
    existing_df.write.parquet(str(tmp_path / "tools"))
    ToolCatalogue(spark, str(tmp_path / "tools"), str(tmp_path / "log")).merge(new_df)
    assert spark.read.parquet(str(tmp_path / "tools")).count() == 2


@pytest.mark.parametrize("users", [0, 2, 40])
def test_json_document_is_single_file_regardless_of_task_count(
    spark, tmp_path, tiny_tasks, users
):
    spend = {f'us"er]\n{number}.0': number / 2 or None for number in range(users)}
    rows = [
        (metric, name, value)
        for metric in ("names", "spend")
        for name, value in spend.items()
    ]
    df = spark.createDataFrame(
        [*rows, ("count", "", 1e9)], "metric string, item string, value double"
    )
    formats = {
        "period": MetricFormat.TEXT,
        "count": MetricFormat.NUMBER,
        "names": MetricFormat.LIST,
        "spend": MetricFormat.MAP,
    }
    write_json_document(df, formats, str(tmp_path / "summary.json"))
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["summary.json"]
    document = json.loads((tmp_path / "summary.json").read_text())
    assert document == {
        "period": None,
        "count": 10**9,
        "names": sorted(spend),
        "spend": spend,
    }


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists_on_disk(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file:")).exists()

    outer_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert exists_on_disk(scoped_files)
    assert exists_on_disk(outer_files) and not exists_on_disk(scoped_files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**settings: str):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_scratch_root(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session())
