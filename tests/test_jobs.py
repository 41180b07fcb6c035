"""Tests for batch job output: idempotent reruns, quarantined records, and no raw IDs in pseudonymized data."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.metrics.filters import View
from meterline.plans import spend_load
from meterline.plans.dashboard import HEADLINE_PANELS, publish_dashboard
from meterline.plans.etl import run_etl
from meterline.plans.finetune_export import export_conversations, write_chat_lines
from meterline.plans.lake import Lake
from meterline.plans.request_load import load_requests
from meterline.plans.tool_report import publish_tool_report
from meterline.privacy.pseudonyms import labels_as_identifiers, open_user_map
from meterline.queries.catalogue import equivalent_sql
from meterline.queries.inputs import RUN_TIME, read_requests
from meterline.queries.request_logs import FORTNIGHT_OF_MAIN_MODELS
from meterline.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expected_conversations import ExpectedConversations, parse_file_date
from tests.support.expected_requests import ExpectedRequests
from tests.support.expected_values import group_by, project
from tests.support.storage import inject_write_failure
from tests.support.tables import (
    list_files_under,
    make_table_df,
    load_rows,
    write_requests,
)


def test_spend_load_quarantines_invalid_rows_and_is_idempotent(
    spark, odd_data_dir, tmp_path
):
    logs_df = read_table(spark, odd_data_dir, "spend_logs")
    first_run_rows = collect_rows(spend_load.load_spend_logs(logs_df, str(tmp_path)))
    assert_same_rows(spend_load.load_spend_logs(logs_df, str(tmp_path)), first_run_rows)
    expected = [
        {
            "log_id": row["log_id"],
            "reason": "no_start" if row["request_id"] else "no_id",
        }
        for row in load_rows(odd_data_dir, "spend_logs")
        if not (row["request_id"] and row["start_time"])
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("log_id", "reason"),
        expected,
    )


def test_usage_cube_sql_matches_request_counts(spark, odd_data_dir, tmp_path):
    requests_df = read_requests(spark, odd_data_dir)
    spend_load.publish_usage_cube(requests_df, str(tmp_path))
    failure_count = spark.sql(
        "SELECT sum(requests) FROM usage_cube WHERE status = 'failure'"
    ).first()[0]
    assert failure_count == View(statuses=["failure"]).of(requests_df).count()


def test_request_load_is_idempotent_with_stored_user_map(spark, odd_data_dir, tmp_path):
    logs_df = read_table(spark, odd_data_dir, "request_logs")
    first_run_rows = collect_rows(
        load_requests(
            logs_df, str(tmp_path), read_table(spark, odd_data_dir, "user_map")
        )
    )
    assert_same_rows(load_requests(logs_df, str(tmp_path)), first_run_rows)
    user_map_df = open_user_map(
        spark, str(tmp_path), read_table(spark, odd_data_dir, "user_map")
    ).read()
    expected = ExpectedRequests(odd_data_dir).upsert_user_map()
    assert sorted(user_map_df.collect()) == sorted(
        (row["user_label"], row["user_alias"]) for row in expected
    )


def expected_fortnight_requests(data_dir: str) -> list[dict]:
    view = FORTNIGHT_OF_MAIN_MODELS
    requests = ExpectedRequests(data_dir).load_requests()
    return [
        row
        for row in requests
        if view.date_from <= row["date"] <= view.date_to and row["model"] in view.models
    ]


def test_published_panels_match_view_metrics(spark, data_dir, tmp_path):
    logs_df, user_map_df = (
        read_table(spark, data_dir, name) for name in ("request_logs", "user_map")
    )
    requests_df = load_requests(logs_df, str(tmp_path / "store"), user_map_df)
    report_dir = Path(
        publish_dashboard(
            requests_df, str(tmp_path / "reports"), FORTNIGHT_OF_MAIN_MODELS
        ).folder
    )
    table_dirs = [path for path in report_dir.glob("*/*") if path.is_dir()]
    panels = {
        path.name: collect_rows(labels_as_identifiers(spark.read.parquet(str(path))))
        for path in table_dirs
    }
    all_rows = ExpectedRequests(data_dir).load_requests()
    view_rows = expected_fortnight_requests(data_dir)
    assert len(panels) == 34 and all(panels.values())

    (info,) = panels.pop("view_info")
    assert (info["requests"], info["total_requests"], info["window_days"]) == (
        len(view_rows),
        len(all_rows),
        14,
    )
    daily_spend = {
        day: sum(row["spend"] for row in rows)
        for (day,), rows in group_by(view_rows, "date").items()
    }
    assert {
        row["date"]: row["spend"] for row in panels.pop("spend_calendar")
    } == pytest.approx(daily_spend)
    all_dir = write_requests(tmp_path / "all", all_rows)
    view_dir = write_requests(tmp_path / "view", view_rows)
    for name, rows in panels.items():
        assert_same_rows(
            rows,
            run_sql(
                equivalent_sql(name), all_dir if name == "filter_domains" else view_dir
            ),
        )


@pytest.mark.parametrize("name", ["dashboard_report"])
def test_dashboard_headlines_match_view_metrics(result, any_data_dir, tmp_path):
    write_requests(tmp_path, expected_fortnight_requests(any_data_dir))
    expected = [
        {
            "panel": panel,
            "metric": metric,
            "value": None if value is None else float(value),
        }
        for panel in HEADLINE_PANELS
        for metric, value in run_sql(equivalent_sql(panel), str(tmp_path))
        .to_pylist()[0]
        .items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("view", "is_empty"), [(View(), False), (View(users=["nobody"]), True)]
)
def test_dashboard_writes_every_tab_without_raw_ids(
    spark, small_data_dir, tmp_path, view, is_empty
):
    requests_df = load_requests(
        read_table(spark, small_data_dir, "request_logs"), str(tmp_path / "store")
    )
    report = publish_dashboard(requests_df, str(tmp_path / "reports"), view)
    headlines = {
        (panel, metric): value for panel, metric, value in report.headlines.collect()
    }
    assert len(headlines) == 27
    assert (headlines["overview_kpis", "requests"] == 0) == is_empty
    assert (headlines["latency_percentiles", "p50"] is None) == is_empty

    tabs = {folder.name for folder in Path(report.folder).iterdir()}
    assert tabs == {
        "overview",
        "cost",
        "time",
        "users",
        "sessions",
        "cache",
        "filters",
        "headlines",
    }
    files = [
        *Path(report.folder).rglob("part-*"),
        *(tmp_path / "store/requests").rglob("part-*"),
    ]
    published_values = {
        value
        for file in files
        for row in pq.read_table(file).to_pylist()
        for value in row.values()
    }
    source_requests = ExpectedRequests(small_data_dir).kept
    raw_ids = {
        row[column]
        for row in source_requests
        for column in ("user_alias", "session_id", "request_id")
    }
    assert published_values & raw_ids <= {"", "unknown"}


def test_etl_overwrites_only_input_partitions_and_advances_watermark_last(
    spark, tmp_path
):
    def run_batch(*lines: tuple[str, dict]):
        rows = [
            {"blob_path": path, "line_no": 1, "line_text": json.dumps(call)}
            for path, call in lines
        ]
        return run_etl(
            make_table_df(spark, "call_lines", rows), str(tmp_path), RUN_TIME
        )

    lake = Lake(spark, str(tmp_path))
    call_with_tool = {
        "messages": [{"role": "assistant", "tool_calls": [{"id": "c"}]}],
        "tools": [{"name": "t"}],
    }
    run_batch(
        ("raw/2026-04-01/a", call_with_tool), ("raw/2026-04-02/a", call_with_tool)
    )
    untouched_files = list_files_under(tmp_path / "tool_calls/date=2026-04-02")
    assert run_batch(("raw/2026-04-01/b", {})).collect() == [
        (date(2026, 4, 1), 1, 1, 0, 0, 1, 1, "raw/2026-04-01/b")
    ]
    assert [row.date for row in lake.table("tool_calls").read().collect()] == [
        date(2026, 4, 2)
    ]
    assert list_files_under(tmp_path / "tool_calls/date=2026-04-02") == untouched_files

    with inject_write_failure("sessions"):
        run_batch(("raw/2026-04-03/a", {}))
    assert lake.watermark.read().last_processed_blob == "raw/2026-04-02/a"


def test_tool_report_covers_only_requested_date_range(spark, odd_data_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    end_date = date(2026, 3, 28)
    lake.rebuild(read_table(spark, odd_data_dir, "call_lines"), RUN_TIME)
    table_dirs = list(
        Path(
            publish_tool_report(lake, str(tmp_path / "reports"), date_to=end_date)
        ).iterdir()
    )
    lines = [
        line
        for line in load_rows(odd_data_dir, "call_lines")
        if parse_file_date(line["blob_path"]) <= end_date
    ]
    assert len(table_dirs) == 5
    for table_dir in table_dirs:
        actual_df = spark.read.parquet(str(table_dir))
        assert_same_rows(
            actual_df,
            project(
                getattr(ExpectedConversations(lines), table_dir.name)(),
                actual_df.columns,
            ),
        )


def test_export_has_one_conversation_per_line(spark, odd_data_dir, tmp_path):
    user_map = open_user_map(spark, str(tmp_path))
    export_dir = tmp_path / "conversations"
    turns_df = export_conversations(
        read_table(spark, odd_data_dir, "call_lines"),
        str(export_dir),
        user_map,
        RUN_TIME,
    )
    lines = [
        line
        for part in export_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    conversations = [json.loads(line) for line in lines]
    expected = group_by(
        collect_rows(turns_df.orderBy("turn_index")), "session_label", "date"
    )
    assert len(conversations) == len(expected) > 0
    for conversation in conversations:
        assert set(conversation) == {
            "session_label",
            "date",
            "user_label",
            "model",
            "messages",
        }
        expected_turns = expected[
            conversation["session_label"], date.fromisoformat(conversation["date"])
        ]
        assert conversation["messages"] == [
            {"role": turn["role"], "content": turn["content"]}
            for turn in expected_turns
        ]
    labels = {row.user_label for row in user_map.read().collect()}
    assert labels == {conversation["user_label"] for conversation in conversations} - {
        "user_000"
    }


def test_long_conversation_is_written_as_one_line_without_collect_list(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.files.maxRecordsPerFile", 100)
    monkeypatch.delattr(F, "collect_list")
    turns_df = spark.range(12_003).selectExpr(
        "if(id < 12000, 'long', string(id)) AS session_label",
        "DATE '2026-04-01' AS date",
        "int(if(id < 12000, 11999 - id, 0)) AS turn_index",
        *[f"']}}' AS {column}" for column in ("user_label", "model", "role")],
        "concat(turn_index, '\\n') AS content",
    )
    write_chat_lines(turns_df, str(tmp_path / "export"))
    lines = [
        json.loads(line)
        for part in (tmp_path / "export").glob("part-*")
        for line in part.open()
    ]
    contents = {
        line["session_label"]: [turn["content"] for turn in line["messages"]]
        for line in lines
    }
    assert len(lines) == 4 and contents["12001"] == ["0\n"]
    assert contents["long"] == [f"{turn_index}\n" for turn_index in range(12_000)]
