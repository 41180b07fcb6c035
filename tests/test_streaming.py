"""Tests that streaming results match batch results regardless of micro-batch splits, ordering, failures and restarts."""

import json
import random
import time
from datetime import UTC, datetime

from meterline.plans.lake import ANALYTIC_TABLES, Lake
from meterline.plans.request_store import RequestStore
from meterline.queries import streams
from meterline.queries.inputs import RUN_TIME
from meterline.sources.line_sources import TableLineSource
from meterline.sources.tables import stream_table
from meterline.streaming import spend
from meterline.streaming.etl import start_line_ingestion, start_notification_ingestion
from meterline.streaming.requests import start_request_refresh
from meterline.streaming.runner import await_all
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expected_conversations import ExpectedConversations
from tests.support.expected_requests import ExpectedRequests
from tests.support.expected_values import parse_json_object, project
from tests.support.odd_logs import PATHS, EdgeCaseLogGenerator
from tests.support.storage import (
    list_data_files,
    inject_write_failure,
    assert_files_untouched,
)
from tests.support.tables import parse_utc, list_files_under, make_table_df, append_rows

SPEND_JOBS = {
    spend.CurrentEntries: streams.STREAM_DEDUPE_SQL,
    spend.DailySpend: streams.STREAM_DAILY_SPEND_SQL,
    spend.SessionStats: streams.STREAM_SESSION_STATS_SQL,
    spend.FailureRate: streams.STREAM_FAILURE_RATE_SQL,
}


def make_shuffled_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[index::num_batches] for index in range(num_batches)]


def assert_table_is_current(streaming_table: spend.StreamingTable, data_dir) -> None:
    expected = run_sql(SPEND_JOBS[type(streaming_table)], str(data_dir))
    assert_same_rows(
        streaming_table.table.read().select(expected.column_names), expected
    )


def assert_lake_matches(lake: Lake, lines: list[dict]) -> None:
    expected = ExpectedConversations(lines)
    for name in (*ANALYTIC_TABLES, "tool_definitions"):
        actual_df = lake.spark.read.parquet(f"{lake.root}/{name}").drop("input_schema")
        assert_same_rows(
            actual_df, project(getattr(expected, f"etl_{name}")(), actual_df.columns)
        )
    malformed_lines = [
        line
        for line in lines
        if line["line_text"].strip(" \t")
        and parse_json_object(line["line_text"]) is None
    ]
    assert_same_rows(lake.table("quarantine").read().drop("date"), malformed_lines)


def run_spend_streams(
    spark, data_dir, jobs=tuple(SPEND_JOBS)
) -> list[spend.StreamingTable]:
    """Process all available spend logs in `data_dir` and assert that the queries use no stateful operators."""
    logs_df = stream_table(spark, str(data_dir), "spend_logs", files_per_batch=1)
    output_dir = str(data_dir / "out")
    queries = [
        spend.start_request_tables_stream(
            logs_df,
            output_dir,
            [job.name for job in jobs if job is not spend.FailureRate],
        )
    ]
    if spend.FailureRate in jobs:
        queries.append(spend.FailureRate(spark, output_dir).start(logs_df))
    await_all(*queries)
    assert not any(
        progress.stateOperators
        for query in queries
        for progress in query.recentProgress
    )
    return [job(spark, output_dir) for job in jobs]


def make_entry(
    log_id: int, request_id: str, session_id: str, day: int, amount: float = 1.0
) -> dict:
    times = dict.fromkeys(["start_time", "end_time"], parse_utc(f"2026-03-0{day}"))
    return {
        "log_id": log_id,
        "request_id": request_id,
        "session_id": session_id,
        "spend": amount,
        **times,
    }


def test_spend_streams_handle_out_of_order_data_and_write_failures(spark, tmp_path):
    first, second, third = make_shuffled_batches(
        EdgeCaseLogGenerator(seed=2).spend_logs(400), 3
    )
    append_rows(tmp_path, "spend_logs", first)
    _, daily_spend, _, failure_rate = run_spend_streams(spark, tmp_path)
    append_rows(tmp_path, "spend_logs", second)
    for streaming_table in (daily_spend, failure_rate):
        with inject_write_failure(f"out/{streaming_table.name}"):
            await_all(
                streaming_table.start(stream_table(spark, str(tmp_path), "spend_logs"))
            )
    append_rows(tmp_path, "spend_logs", third + first[:20])
    for streaming_table in run_spend_streams(spark, tmp_path):
        assert_table_is_current(streaming_table, tmp_path)


def test_date_correction_moves_row_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    entries = [
        ("moves", "long", 1),
        ("b", "long", 2),
        ("c", "long", 3),
        ("d", "other", 2),
        ("e", "other", 3),
    ]
    append_rows(
        tmp_path,
        "spend_logs",
        [
            make_entry(log_id, *values)
            for log_id, values in enumerate([*entries, ("f", "last", 3)])
        ],
    )
    run_spend_streams(spark, tmp_path)
    files_before = {
        job.name: list_files_under(tmp_path / "out" / job.name / "date=2026-03-03")
        for job in SPEND_JOBS
    }

    append_rows(tmp_path, "spend_logs", [make_entry(9, "moves", "new", 4)])
    for streaming_table in run_spend_streams(spark, tmp_path):
        assert_table_is_current(streaming_table, tmp_path)
        assert (
            list_files_under(
                tmp_path / "out" / streaming_table.name / "date=2026-03-03"
            )
            == files_before[streaming_table.name]
            != set()
        )


def test_correction_reads_no_unrelated_requests_and_preserves_sum_precision(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        "spend_logs",
        [
            make_entry(number, f"r{number}", "s", 1 + number % 3, 0.1)
            for number in range(300)
        ],
    )
    run_spend_streams(spark, tmp_path, [spend.CurrentEntries])
    unrelated_files = list_data_files(
        tmp_path / "out", "entries", "state/requests/versions"
    )
    append_rows(
        tmp_path,
        "spend_logs",
        [
            make_entry(300, "r15x", "s", 2, 1e300),
            make_entry(301, "r16x", "s", 2, 123_456_789.123),
        ],
    )
    run_spend_streams(spark, tmp_path, [spend.DailySpend, spend.SessionStats])

    append_rows(
        tmp_path,
        "spend_logs",
        [make_entry(302, "r15x", "s", 2, 0.0), make_entry(303, "r16x", "s", 2, 0.0)],
    )
    with assert_files_untouched(
        spark,
        unrelated_files | list_data_files(tmp_path / "out", "state/sessions/members"),
    ):
        (daily_spend,) = run_spend_streams(spark, tmp_path, [spend.DailySpend])
    assert [row.spend for row in daily_spend.table.read().collect()] == [10.0] * 3
    for job in spend.REQUEST_TABLES.values():
        assert_table_is_current(job(spark, str(tmp_path / "out")), tmp_path)


def test_newly_added_table_is_backfilled_from_latest_records(spark, tmp_path):
    append_rows(
        tmp_path,
        "spend_logs",
        [make_entry(1, "corrected", "s", 1), make_entry(2, "stays", "s", 2)],
    )
    run_spend_streams(spark, tmp_path, [spend.DailySpend])
    append_rows(tmp_path, "spend_logs", [make_entry(3, "corrected", "s", 3)])
    for streaming_table in run_spend_streams(
        spark, tmp_path, spend.REQUEST_TABLES.values()
    ):
        assert_table_is_current(streaming_table, tmp_path)


def test_request_batch_reuses_session_label_without_reading_earlier_requests(
    spark, tmp_path
):
    def ingest_requests(*hours: int) -> None:
        calls = [
            {"start_time": f"2026-03-01T0{hour}", "litellm_session_id": f"s{hour // 2}"}
            for hour in hours
        ]
        bodies = [
            json.dumps({"id": call["start_time"], "kwargs": call}) for call in calls
        ]
        append_rows(
            tmp_path,
            "request_logs",
            [{"blob_path": "logs/a.json", "body": body} for body in bodies],
        )
        await_all(
            start_request_refresh(
                stream_table(spark, str(tmp_path), "request_logs"), store, every=None
            )
        )

    store = RequestStore(spark, str(tmp_path / "out"))
    ingest_requests(1, 2)
    existing_files = list_data_files(
        tmp_path / "out",
        "requests",
        "restricted/request_map",
        "restricted/state/versions",
    )
    with assert_files_untouched(spark, existing_files):
        ingest_requests(3, 4)
    labels = (
        store.table.read()
        .orderBy("start_time")
        .select("request_label", "session_label")
        .collect()
    )
    assert labels == [
        (f"req_0000{request}", f"sess_000{session}")
        for request, session in enumerate([1, 2, 2, 3], 1)
    ]


def test_request_stream_keeps_labels_stable(spark, tmp_path):
    def run_stream() -> list[dict]:
        store = RequestStore(
            spark, output_dir, make_table_df(spark, "user_map", tables["user_map"])
        )
        await_all(
            start_request_refresh(
                stream_table(spark, str(tmp_path), "request_logs"), store, every=None
            )
        )
        return collect_rows(store.read_with_origins().drop("source"))

    def read_label_mappings() -> set[tuple]:
        map_dfs = [
            spark.read.parquet(f"{output_dir}/restricted/{name}_map")
            for name in ("user", "session", "request")
        ]
        return {row[:2] for map_df in map_dfs for row in map_df.collect()}

    output_dir = str(tmp_path / "out")
    tables = EdgeCaseLogGenerator(seed=3).tables()
    append_rows(tmp_path, "user_map", tables["user_map"])
    files = tables["request_logs"]
    append_rows(tmp_path, "request_logs", files[-20:])
    run_stream()
    initial_mappings = read_label_mappings()
    append_rows(tmp_path, "request_logs", files[:150])
    with inject_write_failure("requests"):
        run_stream()
    append_rows(tmp_path, "request_logs", files[150:-20])
    rows = run_stream()

    expected = ExpectedRequests(str(tmp_path))
    raw_id_by_label = dict(read_label_mappings())
    assert initial_mappings < read_label_mappings() and len(raw_id_by_label) == len(
        read_label_mappings()
    )
    actual_rows = [
        {
            **row,
            "session_id": raw_id_by_label.get(row["session_label"], ""),
            "user": raw_id_by_label.get(row["user_label"]),
        }
        for row in rows
    ]
    expected_rows = [
        {**row, "user": None if row["user_label"] == "user_000" else row["user_alias"]}
        for row in expected.load_requests()
    ]
    columns = [name for name in actual_rows[0] if not name.endswith("_label")]
    assert_same_rows(project(actual_rows, columns), project(expected_rows, columns))
    for id_col, label_col in (
        ("user", "user_label"),
        ("session_id", "session_label"),
        ("request_id", "request_label"),
    ):
        assert len({row[id_col] for row in actual_rows}) == len(
            {row[label_col] for row in actual_rows}
        )
    quarantine_df = spark.read.parquet(f"{output_dir}/restricted/quarantine").drop(
        "body"
    )
    assert_same_rows(
        quarantine_df, project(expected.request_log_rejects(), quarantine_df.columns)
    )


def test_etl_stream_handles_out_of_order_data_and_write_failure(spark, tmp_path):
    def run_stream() -> None:
        await_all(
            start_line_ingestion(
                stream_table(spark, str(tmp_path), "call_lines"), lake, RUN_TIME
            )
        )

    lake = Lake(spark, str(tmp_path / "lake"))
    lines = EdgeCaseLogGenerator(seed=4).call_lines(200)
    late_lines = [line for line in lines if line["blob_path"] == PATHS[0]]
    first, second = make_shuffled_batches(
        [line for line in lines if line not in late_lines], 2
    )
    append_rows(tmp_path, "call_lines", first)
    run_stream()
    append_rows(tmp_path, "call_lines", second)
    with inject_write_failure("messages"):
        run_stream()
    run_stream()
    files_before = list_files_under(tmp_path / "lake/messages/date=2026-03-28")

    append_rows(tmp_path, "call_lines", late_lines)
    run_stream()
    assert_lake_matches(lake, lines)
    assert (
        files_before
        and list_files_under(tmp_path / "lake/messages/date=2026-03-28") == files_before
    )
    assert lake.watermark.read().last_processed_blob == max(PATHS)


def test_notifications_ingest_each_file_once_and_defer_missing_files(spark, tmp_path):
    def notify_and_ingest(*paths: str) -> None:
        payloads = [{"url": f"https://store.example/box/{path}"} for path in paths]
        append_rows(
            tmp_path,
            "blob_events",
            [
                {"event_id": "e", "event_time": RUN_TIME, "payload": item}
                for item in payloads
            ],
        )
        events_df = stream_table(spark, str(tmp_path), "blob_events")
        await_all(
            start_notification_ingestion(
                events_df, "box", TableLineSource(spark, str(tmp_path)), lake, RUN_TIME
            )
        )

    def get_lines_for_paths(*paths: str) -> list[dict]:
        return [line for line in lines if line["blob_path"] in paths]

    lake = Lake(spark, str(tmp_path / "lake"))
    lines = EdgeCaseLogGenerator(seed=5).call_lines(150)
    append_rows(tmp_path, "call_lines", get_lines_for_paths(PATHS[0], PATHS[2]))
    with inject_write_failure("sessions"):
        notify_and_ingest(PATHS[0], PATHS[0], PATHS[1])
    notify_and_ingest("raw/gone.jsonl")
    files_before = list_files_under(tmp_path / "lake")
    notify_and_ingest(PATHS[0])
    assert list_files_under(tmp_path / "lake") == files_before

    append_rows(tmp_path, "call_lines", get_lines_for_paths(PATHS[1]))
    notify_and_ingest(PATHS[1])
    assert_lake_matches(lake, get_lines_for_paths(PATHS[0], PATHS[1]))


def test_running_stream_ingests_new_lines_and_falls_back_to_processing_time(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    started_at = datetime.now(UTC).replace(microsecond=0)
    append_rows(tmp_path, "call_lines", [])
    query = start_line_ingestion(
        stream_table(spark, str(tmp_path), "call_lines"), lake, every="1 second"
    )
    try:
        time.sleep(1)
        append_rows(
            tmp_path,
            "call_lines",
            [
                {
                    "blob_path": "raw/a",
                    "line_no": 1,
                    "line_text": '{"startTime": "soon"}',
                }
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    (session,) = collect_rows(lake.table("sessions").read())
    assert started_at <= session["start_time"].replace(tzinfo=UTC) <= datetime.now(UTC)
    assert session["date"] == session["start_time"].date()
