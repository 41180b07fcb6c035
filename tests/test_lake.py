"""Tests that incremental lake loads scale with the changed data and match the batch result."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterline.conversations import revision
from meterline.operators import key_set
from meterline.plans.lake import ANALYTIC_TABLES, Lake
from meterline.queries.inputs import RUN_TIME
from meterline.sinks import changes, parquet
from tests.support.odd_logs import EdgeCaseLogGenerator
from tests.support.storage import (
    track_row_counts,
    inject_write_failure,
    assert_files_untouched,
)
from tests.support.tables import make_table_df
from tests.test_streaming import assert_lake_matches, make_shuffled_batches

DATE_PARTITION = "date=2026-03-01"


def call_lines(
    file_stem: str, session_ids: list[str], call_indices: range
) -> list[dict]:
    """Build synthetic conversations where each call resends the history plus one new tool call and its result."""

    def make_tool_messages(call_id: str) -> list[dict]:
        tool_call = {"id": call_id, "function": {"name": "search", "arguments": "{}"}}
        return [
            {"role": "assistant", "tool_calls": [tool_call]},
            {"role": "tool", "tool_call_id": call_id, "content": call_id},
        ]

    def make_call_json(session_id: str, index: int) -> str:
        history = [
            message
            for turn in range(call_indices.start, index + 1)
            for message in make_tool_messages(f"{session_id}-{turn}")
        ]
        metadata = {
            "id": f"{session_id}-{index}",
            "session_id": session_id,
            "startTime": f"2026-03-01T10:{index:02}:00",
        }
        return json.dumps(
            {**metadata, "messages": history, "tools": [{"name": "search"}]}
        )

    return make_file_lines(
        file_stem,
        [
            make_call_json(session_id, index)
            for session_id in session_ids
            for index in call_indices
        ],
    )


def make_calls_without_session(offset_seconds: list[int]) -> list[dict]:
    """Build synthetic calls that each contain a tool call and the result of the one made two seconds earlier."""

    def make_call_json(offset: int) -> str:
        tool_result = {
            "role": "tool",
            "tool_call_id": f"use-{offset - 2}",
            "content": f"result {offset}",
        }
        tool_use = {"role": "assistant", "tool_calls": [{"id": f"use-{offset}"}]}
        return json.dumps(
            {
                "id": f"r{offset}",
                "startTime": 1_772_359_200 + offset,
                "messages": [tool_result, tool_use],
            }
        )

    return make_file_lines(
        f"from-{offset_seconds[0]:06}", list(map(make_call_json, offset_seconds))
    )


def make_file_lines(file_stem: str, texts: list[str]) -> list[dict]:
    path = f"raw/2026-03-01/{file_stem}.jsonl"
    return [
        {"blob_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def extend(lake: Lake, *batches: list[dict]) -> None:
    for lines in batches:
        lake.extend(make_table_df(lake.spark, "call_lines", lines), RUN_TIME)


def list_partition_files(lake: Lake, *tables: str) -> set[Path]:
    return {
        file
        for table in tables
        for file in Path(lake.root, table, DATE_PARTITION).rglob("part-*")
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


def test_batch_does_not_read_or_rewrite_calls_and_messages_of_other_sessions(lake):
    other_lines = call_lines("1", ["a", "z"], range(30))
    active_sessions = [f"m{index}" for index in range(12)]
    first_batch = call_lines("2", active_sessions, range(2))
    second_batch = call_lines("3", [*active_sessions, "new"], range(2, 4))
    extend(lake, other_lines)
    with assert_files_untouched(
        lake.spark,
        list_partition_files(lake, *ANALYTIC_TABLES, "state/lines", "state/turns"),
    ):
        extend(lake, first_batch, second_batch)
    assert_lake_matches(lake, other_lines + first_batch + second_batch)


def test_changing_one_session_rewrites_only_its_bucket(lake, monkeypatch):
    monkeypatch.setattr(parquet, "BUCKET_UNIT_ROWS", 5)
    history = call_lines("2", [f"s{n}" for n in range(40)], range(5, 7))
    late_lines = call_lines("1", ["s7"], range(1))
    lake.rebuild(make_table_df(lake.spark, "call_lines", history), RUN_TIME)
    files_by_table = {
        table: list_partition_files(lake, table)
        for table in ("sessions", "messages", "tool_calls")
    }
    sessions_by_file = {
        file: pq.read_table(file)["session_id"].to_pylist()
        for files in files_by_table.values()
        for file in files
    }
    extend(lake, late_lines)
    for table, files in files_by_table.items():
        (replaced_file,) = files - list_partition_files(lake, table)
        assert len(files) == 4 and "s7" in sessions_by_file[replaced_file]
    assert_lake_matches(lake, history + late_lines)


def test_io_for_out_of_order_sessionless_calls_is_independent_of_history_size(
    spark, tmp_path
):
    def measure_batch_io(history_size: int) -> tuple[int, int]:
        lake = Lake(spark, str(tmp_path / str(history_size)))
        now = 2 * history_size
        history = make_calls_without_session(list(range(0, now, 2))) + call_lines(
            "0", ["named"], range(2)
        )
        recent_lines = make_calls_without_session(list(range(now + 100, now + 200, 2)))
        batch = make_calls_without_session(
            [now + 181, now + 191, *range(now + 200, now + 300, 2)]
        )
        extend(lake, history, recent_lines)
        with track_row_counts(spark, tmp_path / f"events-{history_size}") as row_counts:
            extend(lake, batch)
        assert_lake_matches(lake, history + recent_lines + batch)
        return row_counts["read"], row_counts["written"]

    small_history_io = measure_batch_io(500)
    large_history_io = measure_batch_io(5_000)
    assert (
        large_history_io == pytest.approx(small_history_io, rel=0.05)
        and 0 < large_history_io[1] < 5_000
    )


def test_tool_result_joins_to_latest_call_with_same_id_across_batches(lake):
    def make_call_json(start_time: int, *messages: dict) -> str:
        return json.dumps(
            {
                "id": f"r{start_time}",
                "startTime": start_time,
                "messages": messages,
                "tools": [{}],
            }
        )

    def make_tool_use(*call_ids: str) -> dict:
        tool_calls = [
            {"id": call_id, "function": {"name": index}}
            for index, call_id in enumerate(call_ids)
        ]
        return {"role": "assistant", "tool_calls": tool_calls}

    def make_tool_result(call_id: str, content: str) -> dict:
        return {"role": "tool", "tool_call_id": call_id, "content": content}

    initial_calls = [
        make_call_json(
            1,
            make_tool_use("twice", "again", "twice", "stays"),
            make_tool_result("stays", "s"),
        ),
        make_call_json(2, make_tool_result("again", "old")),
    ]
    first_batch = make_file_lines(
        "a",
        [
            *initial_calls,
            make_call_json(9, make_tool_use(""), {"content": "sent late first"}),
            make_call_json(5)[:9],
        ],
    )
    second_batch = make_file_lines(
        "b",
        [
            make_call_json(
                4,
                make_tool_result("twice", "late"),
                make_tool_use("again"),
                {"content": "sent late first"},
            )
        ],
    )
    complete_line = {**first_batch[-1], "line_text": make_call_json(5)}
    extend(lake, first_batch, [*second_batch, complete_line])
    assert_lake_matches(lake, [*first_batch[:-1], complete_line, *second_batch])
    assert lake.table("files").read().groupBy().sum("lines", "bad_lines").first() == (
        5,
        0,
    )


def test_handles_out_of_order_and_duplicate_lines_above_max_listed_keys(
    lake, monkeypatch
):
    monkeypatch.setattr(key_set, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(revision, "SEPARATE_SCANS", 1)
    lines = EdgeCaseLogGenerator(seed=6).call_lines(120)
    first_batch, second_batch = make_shuffled_batches(lines, 2)
    extend(lake, first_batch, second_batch + first_batch[:20] + second_batch[:5])
    assert_lake_matches(lake, lines)
    assert lake.table("files").read().groupBy().sum("lines").first()[0] == len(lines)


def test_retry_restores_all_sessions_in_partition_emptied_by_failed_write(lake):
    initial_lines = call_lines("2", ["a", "b"], range(5, 7))
    late_lines = call_lines("1", ["a"], range(2))
    extend(lake, initial_lines)
    with inject_write_failure("sessions"):
        extend(lake, late_lines)
    assert lake.table("sessions").read().isEmpty()
    extend(lake, late_lines)
    assert_lake_matches(lake, initial_lines + late_lines)


def test_small_files_are_compacted(lake, monkeypatch):
    monkeypatch.setattr(changes, "MAX_SMALL_FILES", 3)
    batches = [call_lines(file_stem, ["a"], range(2)) for file_stem in "123"]
    extend(lake, *batches[:2])
    assert (
        len(list_partition_files(lake, "model_responses")) == 2
        and lake.table("model_responses").read().count() == 4
    )
    extend(lake, batches[2])
    assert len(list_partition_files(lake, "model_responses")) == 1
    assert_lake_matches(lake, sum(batches, []))
