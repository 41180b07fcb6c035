"""Check the JSON log queries against pure Python reference implementations."""

import json
from functools import cache

import pyarrow as pa
import pytest

from meterline.queries.catalogue import QUERIES
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected_conversations import ExpectedConversations, parse_file_date
from tests.support.expected_requests import ExpectedRequests
from tests.support.expected_values import (
    to_compact_json,
    group_by,
    parse_json_object,
    project,
)
from tests.support.tables import load_rows

TABLES = ("sessions", "messages", "tool_calls", "model_responses")


@cache
def load_expected_conversations(data_dir: str) -> ExpectedConversations:
    return ExpectedConversations(
        load_rows(data_dir, "call_lines"), load_rows(data_dir, "user_map")
    )


def assert_matches_expected(result: pa.Table, expected: list[dict]) -> None:
    assert_same_rows(result, project(expected, result.column_names))


def load_watermark(data_dir: str) -> dict:
    checkpoints = group_by(load_rows(data_dir, "ingest_checkpoint"), "checkpoint_path")
    return checkpoints.get(
        ("checkpoints/watermark.json",), [{"last_processed_blob": ""}]
    )[0]


def expected_conversations_for_files(
    data_dir: str, path_filter
) -> ExpectedConversations:
    return ExpectedConversations(
        [
            line
            for line in load_rows(data_dir, "call_lines")
            if path_filter(line["blob_path"])
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_request_logs",
        "request_log_rejects",
        "request_log_unreadable_numbers",
        "upsert_user_map",
        "load_requests",
        "reveal_user_spend",
        "reveal_pseudonyms",
    ],
)
def test_document_query(result, any_data_dir, name):
    assert_matches_expected(result, getattr(ExpectedRequests(any_data_dir), name)())


@pytest.mark.parametrize(
    "name",
    [
        "parse_call_records",
        "call_attribution",
        "etl_model_responses",
        "etl_messages",
        "etl_tool_calls",
        "etl_sessions",
        "message_fingerprints",
        "history_redundancy",
        "finetune_export",
        "link_user_identities",
        "stitch_conversations",
        "tool_usage",
        "mcp_server_usage",
        "skill_usage",
        "tools_offered_vs_called",
        "tool_transitions",
        "agent_usage",
        "etl_stream",
        "publish_conversation_tables",
    ],
)
def test_conversation_query(result, any_data_dir, name):
    assert_matches_expected(
        result, getattr(load_expected_conversations(any_data_dir), name)()
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_call_records",
        "etl_tool_calls",
        "finetune_export",
        "stitch_conversations",
        "link_user_identities",
    ],
)
def test_result_is_unchanged_when_sessions_span_partitions(
    spark, odd_data_dir, tiny_tasks, name
):
    assert_matches_expected(
        QUERIES[name](spark, odd_data_dir).toArrow(),
        getattr(load_expected_conversations(odd_data_dir), name)(),
    )


@pytest.mark.parametrize("name", ["etl_tool_definitions"])
def test_tool_definitions(result, any_data_dir):
    rows = [
        {**row, "input_schema": to_compact_json(json.loads(row["input_schema"]), True)}
        for row in collect_rows(result)
    ]
    assert_same_rows(
        rows,
        project(
            load_expected_conversations(any_data_dir).etl_tool_definitions(),
            result.column_names,
        ),
    )


@pytest.mark.parametrize("name", ["upsert_tool_definitions"])
def test_upsert_tool_definitions(result, any_data_dir):
    last_blob = load_watermark(any_data_dir)["last_processed_blob"]
    processed = expected_conversations_for_files(
        any_data_dir, lambda path: path <= last_blob
    )
    stored_first_seen = {
        row["tool_hash"]: row["first_seen"] for row in processed.etl_tool_definitions()
    }
    expected = [
        {
            **row,
            "change": {None: "inserted", row["first_seen"]: "kept"}.get(
                stored_first_seen.get(row["tool_hash"]), "updated"
            ),
        }
        for row in load_expected_conversations(any_data_dir).etl_tool_definitions()
    ]
    assert_matches_expected(result, expected)


@pytest.mark.parametrize("name", ["call_line_audit"])
def test_call_line_audit(result, any_data_dir):
    listed_blobs = {
        (blob["blob_path"],): [] for blob in load_rows(any_data_dir, "raw_blobs")
    }
    expected = []
    for (path,), lines in (
        listed_blobs | group_by(load_rows(any_data_dir, "call_lines"), "blob_path")
    ).items():
        non_blank = [line for line in lines if line["line_text"].strip(" \t\r\n")]
        bad_line_nos = [
            line["line_no"]
            for line in non_blank
            if parse_json_object(line["line_text"]) is None
        ]
        counts = {
            "lines": len(lines),
            "records": len(non_blank) - len(bad_line_nos),
            "blank_lines": len(lines) - len(non_blank),
        }
        error_stats = {
            "bad_lines": len(bad_line_nos),
            "first_bad_line": min(bad_line_nos, default=None),
        }
        expected.append(
            {"blob_path": path, "date": parse_file_date(path), **counts, **error_stats}
        )
    assert_matches_expected(result, expected)


@pytest.mark.parametrize("name", ["etl_batch"])
def test_batch_report(result, any_data_dir):
    last_blob = max(
        (line["blob_path"] for line in load_rows(any_data_dir, "call_lines")),
        default=None,
    )
    expected = [
        {**row, "watermark": last_blob}
        for row in load_expected_conversations(any_data_dir).rows_per_date().values()
    ]
    assert_matches_expected(result, expected)


@pytest.mark.parametrize("name", ["reconcile_conversation_tables"])
def test_incrementally_built_tables_reconcile(result, any_data_dir):
    rows = collect_rows(result)
    counts = load_expected_conversations(any_data_dir).rows_per_date()
    assert [row for row in rows if row["problem"]] == []
    assert {
        (row["date"], row["table_name"]): row["stored_rows"]
        for row in rows
        if row["table_name"] in TABLES
    } == {
        (day, table): counts[day][table]
        for day in counts
        for table in TABLES
        if counts[day][table]
    }


@pytest.mark.parametrize("name", ["etl_on_notifications"])
def test_notifications_report(result, any_data_dir):
    urls = [
        (event["payload"] or {}).get("url") or ""
        for event in load_rows(any_data_dir, "blob_events")
    ]
    event_paths = {
        url.partition("/usage-lake/")[2] for url in urls if url.endswith(".jsonl")
    }
    expected = expected_conversations_for_files(
        any_data_dir, lambda path: path in event_paths
    ).rows_per_date()
    assert_matches_expected(result, list(expected.values()))


@pytest.mark.parametrize("name", ["etl_catch_up"])
def test_catch_up_report(result, any_data_dir):
    last_blob = load_watermark(any_data_dir)["last_processed_blob"]
    new_paths = {
        blob["blob_path"]
        for blob in load_rows(any_data_dir, "raw_blobs")
        if blob["blob_path"] > last_blob
    }
    conversations = load_expected_conversations(any_data_dir)
    counts = conversations.rows_per_date()
    expected = [
        {
            **counts.get(day, dict.fromkeys(TABLES, 0)),
            "date": day,
            "new_blobs": sum(parse_file_date(path) == day for path in new_paths),
            "new_records": sum(
                call["date"] == day and call["blob_path"] in new_paths
                for call in conversations.calls
            ),
            "watermark": max(new_paths),
        }
        for day in set(map(parse_file_date, new_paths))
    ]
    assert_matches_expected(result, expected)


@pytest.mark.parametrize("name", ["etl_late_files"])
def test_late_files_report(result, any_data_dir):
    watermark = load_watermark(any_data_dir)
    last_blob = watermark["last_processed_blob"]
    blobs_up_to_watermark = [
        blob
        for blob in load_rows(any_data_dir, "raw_blobs")
        if blob["blob_path"] <= last_blob
    ]
    late_paths = {
        blob["blob_path"]
        for blob in blobs_up_to_watermark
        if blob["landed_at"] > watermark["processed_at"]
    }
    states = {
        "before": expected_conversations_for_files(
            any_data_dir, lambda path: path <= last_blob and path not in late_paths
        ),
        "after": expected_conversations_for_files(
            any_data_dir, lambda path: path <= last_blob
        ),
    }
    counts = {
        state: conversations.rows_per_date() for state, conversations in states.items()
    }
    expected = [
        {
            "date": day,
            "late_blobs": sum(parse_file_date(path) == day for path in late_paths),
            **{
                f"{table}_{state}": counts[state].get(day, {}).get(table, 0)
                for table in TABLES
                for state in states
            },
        }
        for day in set(map(parse_file_date, late_paths))
    ]
    assert_matches_expected(result, expected)
