"""Tests for request table history, repricing and repair, using synthetic logs and deliberately corrupted data."""

import json
import shutil
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.functions.pricing import LIST_PRICES, PriceList
from meterline.operators import key_set
from meterline.plans.backfill import backfill_from_container, backfill_requests
from meterline.plans.reprice import reprice_requests
from meterline.plans.request_history import EVENTS, changes_by_date
from meterline.plans.request_load import ContainerLoader, load_requests
from meterline.plans.request_repair import (
    CorruptLabelsError,
    find_integrity_issues,
    repair_requests,
)
from meterline.plans.request_store import RequestStore
from meterline.queries.request_logs import FIRST_LOAD
from meterline.sources.folders import Container
from meterline.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected_export import ExpectedExport
from tests.support.expected_requests import ExpectedRequests
from tests.support.expected_values import group_by
from tests.support.storage import list_data_files
from tests.support.tables import (
    list_files_under,
    make_table_df,
    load_rows,
    write_files,
    write_tables,
)


def make_document(name: str, day: int, model: str = "opus", cached: int = 0) -> dict:
    payload = {
        "model": model,
        "metadata": {"usage_object": {"cache_read_input_tokens": cached}},
    }
    kwargs = {
        "start_time": f"2026-03-0{day}",
        "litellm_session_id": name,
        "standard_logging_object": payload,
    }
    return {
        "blob_path": f"logs/{day}/{name}.json",
        "body": json.dumps({"id": name, "kwargs": kwargs}),
    }


def write_single_row_file(folder: Path, **row: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([row]), folder / f"part-{'-'.join(row.values())}.parquet"
    )


@pytest.fixture
def store(spark, tmp_path) -> RequestStore:
    return RequestStore(spark, str(tmp_path / "out"))


@pytest.fixture
def load(spark, store):
    return lambda *documents: load_requests(
        make_table_df(spark, "request_logs", list(documents)), store.log.root
    )


@pytest.mark.parametrize("name", ["request_table_history"])
def test_history_matches_snapshot_diffs(result, any_data_dir, tmp_path):
    def build_snapshot(data_dir: str) -> dict[str, tuple]:
        rows = ExpectedExport(data_dir).backfill_request_history()
        return {
            row["request_id"]: (row["date"], row["start_time"], row["blob_path"])
            for row in rows
        }

    initial_logs = [
        file
        for file in load_rows(any_data_dir, "request_logs")
        if file["landed_at"] < FIRST_LOAD
    ]
    initial_dir = write_tables(tmp_path / "loaded", request_logs=initial_logs)
    backfill_dir = write_tables(
        tmp_path / "filled",
        request_logs=initial_logs,
        spend_lines=load_rows(any_data_dir, "spend_lines"),
    )
    steps = zip(
        ["load", "backfill", "load"],
        pairwise([{}, *map(build_snapshot, [initial_dir, backfill_dir, any_data_dir])]),
    )
    actual, expected = collect_rows(result), []
    change_numbers = sorted({row["change_number"] for row in actual})
    for number, (job, (old, new)) in zip(
        change_numbers,
        [step for step in steps if step[1][0] != step[1][1]],
        strict=True,
    ):
        event_counts, request_counts = Counter(), Counter(
            day for day, *_ in new.values()
        )
        for request_id, (day, *_) in new.items() - old.items():
            previous_day = old.get(request_id, [None])[0]
            move_events = [(day, "moved_in"), (previous_day, "moved_out")]
            event_counts.update(
                {None: [(day, "inserted")], day: [(day, "updated")]}.get(
                    previous_day, move_events
                )
            )
        for day in {day for day, _ in event_counts}:
            counts = {event: event_counts[day, event] for event in EVENTS}
            expected.append(
                {
                    "change_number": number,
                    "job": job,
                    "date": day,
                    **counts,
                    "requests": request_counts[day],
                }
            )
    assert_same_rows(actual, expected)


def test_date_correction_appears_in_history_for_both_dates(store, load):
    load(make_document("a", 1), make_document("b", 1))
    load(make_document("a", 2), make_document("b", 1, "haiku"))
    changes = [
        (row.date.day, *row[3:]) for row in changes_by_date(store, after=1).collect()
    ]
    assert sorted(changes) == [(1, 0, 1, 0, 1, 1), (2, 0, 0, 1, 0, 1)]


@pytest.mark.parametrize("name", ["reprice_requests"])
def test_repriced_totals_match_brute_force(result, any_data_dir):
    expected = []
    for (day, model), rows in group_by(
        ExpectedRequests(any_data_dir).load_requests(), "date", "model"
    ).items():
        savings, haiku_spend = (
            sum(row[name] for row in rows) for name in ("cache_savings", "spend_haiku")
        )
        is_haiku = model == "Claude Haiku"
        repriced = sum(
            bool(row["spend_haiku"] or (is_haiku and row["cache_savings"]))
            for row in rows
        )
        before = {"cache_savings_before": savings, "spend_haiku_before": haiku_spend}
        after = {
            "cache_savings": savings * (1.25 if is_haiku else 1),
            "spend_haiku": haiku_spend * 1.25,
        }
        expected.append(
            {
                "date": day,
                "model": model,
                "requests": len(rows),
                "repriced": repriced,
                **before,
                **after,
            }
        )
    assert_same_rows(result, expected)


def test_reprice_applies_to_existing_and_new_rows_and_skips_unaffected_partitions(
    store, load, tmp_path
):
    def read_cache_savings() -> list[float]:
        return [
            row.cache_savings
            for row in store.table.read().orderBy("request_label").collect()
        ]

    load(make_document("a", 1, cached=10**6), make_document("b", 2))
    files_before = list_files_under(tmp_path / "out/requests/date=2026-03-02")
    assert store.price_list() == LIST_PRICES
    for _ in range(2):
        reprice_requests(store, PriceList(standard_input=5.3))
    assert read_cache_savings() == pytest.approx([5, 0])

    # This price change affects no existing rows, but must still apply to the next load.
    reprice_requests(store, PriceList(standard_input=5.3, haiku_cached_input=0.3))
    load(
        make_document("c", 3, "haiku", cached=10**6),
        make_document("d", 3, cached=10**6),
    )
    assert read_cache_savings() == pytest.approx([5, 0, 0.5, 5])
    assert list_files_under(tmp_path / "out/requests/date=2026-03-02") == files_before
    assert [row.job for row in sorted(store.log.history().collect())] == [
        "load",
        "reprice",
        "reprice",
        "load",
    ]


def test_repair_restores_deleted_table_when_key_filter_uses_join(
    spark, store, odd_data_dir, tmp_path, monkeypatch
):
    logs_df, export_df = (
        read_table(spark, odd_data_dir, name)
        for name in ("request_logs", "spend_lines")
    )
    load_requests(logs_df, store.log.root, read_table(spark, odd_data_dir, "user_map"))
    original_rows = collect_rows(
        backfill_requests(export_df, store.log.root).drop("change")
    )
    shutil.rmtree(tmp_path / "out/requests")
    monkeypatch.setattr(key_set, "MAX_LISTED_KEYS", 3)
    repair_report = repair_requests(store, logs_df, export_df).collect()
    assert sorted(repair_report) == sorted(
        ("request", row["request_label"], "lost", True) for row in original_rows
    )
    assert_same_rows(store.table.read(), original_rows)


def test_repair_only_changes_missing_duplicate_and_stale_rows(spark, store, tmp_path):
    def write_documents(*documents: dict) -> None:
        write_files(
            tmp_path / "box", {file["blob_path"]: file["body"] for file in documents}
        )

    def get_partition_file(day: int) -> Path:
        (file,) = list_data_files(tmp_path / "out/requests", f"date=2026-03-0{day}")
        return file

    write_documents(
        *[
            make_document(name, day)
            for day, name in enumerate(["lost", "doubled", "stale", "sound", "gone"], 1)
        ]
    )
    line = json.dumps({"request_id": "exported", "startTime": "2026-03-07"})
    logs = Container(spark, f"{tmp_path}/box")
    export = Container(spark, write_files(tmp_path / "old", {"a": line}))
    ContainerLoader(logs, store).run()
    backup = get_partition_file(3).read_bytes()
    write_documents(make_document("stale", 6))
    ContainerLoader(logs, store).run()
    backfill_from_container(export, store)
    original_rows = collect_rows(store.table.read())
    intact_file = get_partition_file(4)
    map_files = list_files_under(tmp_path / "out/restricted/request_map")
    assert find_integrity_issues(store).isEmpty()

    shutil.copy(
        get_partition_file(2), get_partition_file(2).with_name("part-copy.parquet")
    )
    (tmp_path / "out/requests/date=2026-03-03/part-backup.parquet").write_bytes(backup)
    for file in (
        *map(get_partition_file, (1, 5, 6, 7)),
        tmp_path / "box/logs/5/gone.json",
    ):
        file.unlink()
    write_documents(make_document("never merged", 1), make_document("lost", 8))

    assert [
        row[2:] for row in sorted(repair_requests(store, logs, export).collect())
    ] == [
        ("lost", True),
        ("doubled", True),
        ("stale", True),
        ("lost", False),
        ("lost", True),
    ]
    assert_same_rows(
        store.table.read(),
        [row for row in original_rows if row["request_label"] != "req_00005"],
    )
    assert (
        get_partition_file(4) == intact_file
        and list_files_under(tmp_path / "out/restricted/request_map") == map_files
    )


def test_corrupt_label_maps_are_reported_and_block_repair(store, load, tmp_path):
    load(make_document("a", 1), make_document("b", 2))
    restricted = tmp_path / "out/restricted"
    shutil.rmtree(restricted / "session_map")
    write_single_row_file(
        restricted / "session_map/bucket=0", session_label="sess_0001", session_id="a"
    )
    write_single_row_file(
        restricted / "session_map/bucket=0", session_label="sess_0003", session_id="a"
    )
    write_single_row_file(
        restricted / "request_map/bucket=0", request_label="req_00003", request_id="c"
    )
    for alias in ("ann", "bob"):
        write_single_row_file(
            restricted / "user_map", user_label="user_001", user_alias=alias
        )
    assert sorted(find_integrity_issues(store).collect()) == [
        ("request", "req_00003", "unissued"),
        ("request", "req_00003", "unversioned"),
        ("session", "sess_0002", "unmapped"),
        ("session", "sess_0003", "ambiguous"),
        ("session", "sess_0003", "unissued"),
        ("user", "user_001", "shared"),
    ]
    files_before = list_files_under(tmp_path)
    with pytest.raises(CorruptLabelsError, match="from a backup"):
        repair_requests(store)
    assert list_files_under(tmp_path) == files_before


def test_new_store_has_no_integrity_issues_or_history(store, tmp_path):
    assert (
        repair_requests(store).isEmpty()
        and changes_by_date(store).isEmpty()
        and not (tmp_path / "out").exists()
    )
