"""Tests for per-folder file discovery in a container. All file contents are synthetic."""

import json
import os

import pytest

from meterline.filesystem import StoragePath
from meterline.plans import etl
from meterline.plans.backfill import backfill_from_container, backfill_requests
from meterline.plans.lake import Lake
from meterline.plans.request_load import ContainerLoader, load_requests
from meterline.plans.request_store import RequestStore
from meterline.queries.inputs import RUN_TIME
from meterline.sources import manifest as manifests
from meterline.sources.folders import Container
from meterline.sources.line_sources import FileLineSource
from meterline.sources.manifest import Manifest
from meterline.sources.tables import stream_table
from meterline.streaming.etl import start_notification_ingestion
from meterline.streaming.runner import await_all
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    list_files_under,
    make_table_df,
    append_rows,
    write_files,
)


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record which container folders are listed, in call order."""

    def spy_entries(self: StoragePath):
        if "/box/" in self.path:
            folders.append(self.path.partition("/box/")[2])
        return original_entries(self)

    folders = []
    original_entries = StoragePath.entries
    monkeypatch.setattr(StoragePath, "entries", spy_entries)
    return folders


@pytest.fixture
def opened(monkeypatch) -> set[tuple]:
    """Record the batches of folder and file paths passed to Spark readers."""

    def spy_paths(self: Container, folders):
        batches.add(tuple(folders))
        return original_paths(self, folders)

    batches, original_paths = set(), Container._paths
    monkeypatch.setattr(Container, "_paths", spy_paths)
    return batches


def test_manifest_compares_only_changed_folders_and_returns_new_or_modified_files(
    spark, tmp_path
):
    def discover_and_commit() -> tuple[list[str], dict]:
        folders = manifest.unsettled(manifest.discover())
        file_sizes = dict(
            manifest.new_files(folders).select("blob_path", "size_bytes").collect()
        )
        manifest.settle(folders)
        return [folder.name for folder in folders], file_sizes

    contents = {
        "raw/1/a": "a",
        "raw/2/b: é": "",
        "raw/2/c": "c",
        "raw/3/d": "d",
        "raw/3/_hidden": "",
        "raw/loose": "x",
    }
    manifest = Manifest(
        spark,
        write_files(tmp_path / "box", contents),
        "raw/",
        str(tmp_path / "manifest"),
    )
    assert discover_and_commit()[1] == {
        path: len(text) for path, text in contents.items() if "_hidden" not in path
    }
    assert discover_and_commit() == ([], {})
    write_files(tmp_path / "box", {"raw/1/late": "late", "raw/2/b: é": "grown"})
    assert discover_and_commit() == (
        ["raw/1/", "raw/2/"],
        {"raw/1/late": 4, "raw/2/b: é": 5},
    )
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path / "box"), "logs/").discover()


def test_long_running_job_lists_inactive_folders_once_a_day(
    spark, tmp_path, listed, monkeypatch
):
    manifest = Manifest(
        spark,
        write_files(tmp_path / "box", {"raw/old/a": "a", "raw/new/b": "b"}),
        "raw/",
    )
    os.utime(tmp_path / "box/raw/old/a", (0, 0))
    assert manifest.discover() == manifest.discover() and (
        listed.count("raw/old/"),
        listed.count("raw/new/"),
    ) == (1, 2)
    tomorrow = manifests.time.time() + manifests.QUIET_INTERVAL_SECONDS + 1
    with monkeypatch.context() as patch:
        patch.setattr(manifests.time, "time", lambda: tomorrow)
        manifest.discover()
    assert listed.count("raw/old/") == 2


def test_batched_container_load_matches_single_load(
    spark, tmp_path, opened, monkeypatch
):
    def make_body(request_id: str, day: int) -> str:
        return json.dumps(
            {
                "id": request_id,
                "kwargs": {
                    "start_time": f"2026-03-0{day}",
                    "litellm_session_id": request_id,
                },
            }
        )

    monkeypatch.setattr(manifests, "MAX_FILES_AT_ONCE", 2)
    bodies = {
        "logs/1/a.json": make_body("a", 3),
        "logs/1/b.json": "",
        "logs/2/c.json": make_body("c", 1),
        "logs/notes": "text",
    }
    store = RequestStore(spark, str(tmp_path / "out"))
    loader = ContainerLoader(
        Container(spark, write_files(tmp_path / "box", bodies)), store
    )
    loader.run()
    assert opened == {("logs/notes",), ("logs/1/",), ("logs/2/",)}
    logs_df = make_table_df(
        spark,
        "request_logs",
        [{"blob_path": path, "body": text} for path, text in bodies.items()],
    )
    assert_same_rows(
        store.table.read(), load_requests(logs_df, str(tmp_path / "plain"))
    )
    assert_same_rows(
        *[
            spark.read.parquet(f"{tmp_path}/{name}/restricted/quarantine")
            for name in ("out", "plain")
        ]
    )

    opened.clear()
    write_files(tmp_path / "box", {"logs/1/b.json": make_body("b", 2)})
    loader.run()
    assert opened == {("logs/1/",)} and store.table.read().count() == 3


def test_export_backfill_runs_in_batches_and_reloads_only_changed_files(
    spark, tmp_path, opened, monkeypatch
):
    def make_line(request_id: str, day: int) -> str:
        return json.dumps(
            {
                "request_id": request_id,
                "startTime": f"2026-03-0{day}",
                "session_id": request_id,
            }
        )

    def run_backfill() -> dict[str, str]:
        opened.clear()
        return dict(
            backfill_from_container(container, store)
            .select("request_label", "change")
            .collect()
        )

    monkeypatch.setattr(manifests, "MAX_FILES_AT_ONCE", 2)
    contents = {
        "2025/a": make_line("a", 3),
        "2025/cut": make_line("b", 4)[:9],
        "2026/c": make_line("c", 1),
        "2026/d": make_line("a", 2),
    }
    container = Container(spark, write_files(tmp_path / "box", contents))
    store = RequestStore(spark, f"{tmp_path}/out")
    assert run_backfill() == {
        "req_00001": "inserted",
        "req_00002": "inserted",
    } and opened == {("2025/",), ("2026/",)}
    lines = [
        {"blob_path": path, "line_no": 1, "line_text": text}
        for path, text in contents.items()
    ]
    unbatched_df = backfill_requests(
        make_table_df(spark, "spend_lines", lines), str(tmp_path / "plain")
    )
    assert_same_rows(store.table.read(), unbatched_df.drop("change"))
    assert set(run_backfill().values()) == {"kept"} and not opened

    write_files(
        tmp_path / "box", {"2025/cut": f"{make_line('b', 4)}\n{make_line('c', 5)}"}
    )
    assert run_backfill() == {
        "req_00001": "updated",
        "req_00002": "kept",
        "req_00003": "inserted",
    }
    assert (
        opened == {("2025/",)}
        and spark.read.parquet(f"{tmp_path}/out/restricted/export_quarantine").isEmpty()
    )


def test_reads_all_lines_of_large_container_with_batched_listing(
    spark, tmp_path, opened, monkeypatch
):
    contents = {
        "raw/1/a": "x\ny",
        "raw/1/b": "",
        "raw/2/c": "long line\n" * 9,
        "raw/2/deep/d": "z",
        "raw/e": "\n\nw",
    }
    source = FileLineSource(
        Container(spark, write_files(tmp_path / "box", contents), whole_file_bytes=50)
    )
    unbatched_rows = sorted(source.lines().collect())
    opened.clear()
    monkeypatch.setattr(manifests, "MAX_FILES_AT_ONCE", 2)
    assert (
        sorted(source.lines().collect()) == unbatched_rows and len(unbatched_rows) == 15
    )
    assert opened == {("raw/e",), ("raw/1/",), ("raw/2/c", "raw/2/deep/")}


def test_daily_run_lists_once_and_skips_event_ingested_files_unless_they_grew(
    spark, tmp_path, listed, opened
):
    paths = [f"raw/2026-04-0{day}/a.jsonl" for day in (1, 2)]
    source = FileLineSource(
        Container(spark, write_files(tmp_path / "box", dict.fromkeys(paths, "{}\n")))
    )
    lake = Lake(spark, str(tmp_path / "out"))
    urls = [f"https://store.example/box/{path}" for path in paths]
    events = [
        {"event_id": "e", "payload": {"url": url}}
        for url in [*urls, urls[0].replace("/a.", "/gone.")]
    ]
    append_rows(tmp_path, "blob_events", events)
    await_all(
        start_notification_ingestion(
            stream_table(spark, str(tmp_path), "blob_events"),
            "box",
            source,
            lake,
            RUN_TIME,
        )
    )
    assert sorted(listed) == ["raw/2026-04-01/", "raw/2026-04-02/"]
    untouched_files = list_files_under(tmp_path / "out/model_responses/date=2026-04-01")
    etl.advance_watermark(lake, ["2026-04-02"], RUN_TIME)

    write_files(tmp_path / "box", {paths[1]: "{}\n{}\n"})
    listed.clear()
    opened.clear()
    *_, reload_report_df = etl.daily_run(source, lake, RUN_TIME)
    assert [
        (row.date.day, row.grown_blobs, row.model_responses_after)
        for row in reload_report_df.collect()
    ] == [(2, 1, 2)]
    assert sorted(listed) == [
        "raw/",
        "raw/2026-04-01/",
        "raw/2026-04-02/",
    ] and opened == {("raw/2026-04-02/",)}
    assert (
        list_files_under(tmp_path / "out/model_responses/date=2026-04-01")
        == untouched_files
        != set()
    )
