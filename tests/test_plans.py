"""Tests for the physical plan properties that determine query performance on large inputs."""

import json
import re
from datetime import date

import pytest

from meterline.conversations.messages import (
    MAX_STORED_CHARS,
    get_first_occurrences,
    explode_messages,
)
from meterline.metrics.filters import View
from meterline.plans.spend_load import load_spend_logs
from meterline.queries.catalogue import QUERIES
from meterline.queries.inputs import RUN_TIME, read_calls
from meterline.sources.call_lines import parse_calls
from meterline.sources.tables import read_table
from tests.support.compare import get_physical_plan
from tests.support.expected_values import to_text
from tests.support.tables import make_table_df


@pytest.fixture(autouse=True)
def full_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 1_000)


def test_metric_query_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_physical_plan(QUERIES["reasoning_daily"](spark, data_dir))
    assert re.search(r"ReadSchema: (.*)", plan)[1] == (
        "struct<log_id:bigint,request_id:string,start_time:timestamp,"
        "usage_object:struct<completion_tokens_details:struct<reasoning_tokens:bigint>>>"
    )
    assert "IsNotNull(start_time)" in re.search(r"PushedFilters: \[(.*?)\]", plan)[1]


def test_view_start_date_is_pushed_down_to_raw_log_scan(spark, data_dir):
    plan = get_physical_plan(QUERIES["filter_requests"](spark, data_dir))
    assert (
        "GreaterThanOrEqual(start_time"
        in re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    )


def test_view_of_stored_table_prunes_date_partitions(spark, odd_data_dir, tmp_path):
    requests_df = load_spend_logs(
        read_table(spark, odd_data_dir, "spend_logs"), str(tmp_path)
    )
    plan = get_physical_plan(View(date(2026, 2, 1), date(2026, 2, 28)).of(requests_df))
    assert "2026-02-28" in re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    calls_df = read_calls(spark, data_dir, "messages").filter(
        "session_id != 'unknown' AND cost_usd > 0"
    )
    assert (
        get_physical_plan(get_first_occurrences(calls_df)).count(
            "StructField(response_ms"
        )
        == 1
    )


def test_raw_lines_and_message_histories_are_not_shuffled_for_large_input(
    spark, data_dir, setting
):
    setting("spark.sql.files.maxPartitionBytes", 2_048)
    first_stage = get_physical_plan(
        get_first_occurrences(read_calls(spark, data_dir, "messages"))
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in first_stage and "FileScan" in first_stage


def test_long_content_is_truncated_before_sort_or_shuffle(spark):
    contents = ["[" + "x" * 50_000, [{"type": "text", "text": "é" * 50_000}]]
    call_json = json.dumps(
        {"messages": [{"role": "user", "content": content} for content in contents]}
    )
    calls_df = parse_calls(
        make_table_df(
            spark, "call_lines", [{"blob_path": "a", "line_text": call_json}]
        ),
        RUN_TIME,
        ["messages"],
    )
    assert (
        max(len(row.message.content) for row in explode_messages(calls_df).collect())
        < MAX_STORED_CHARS + 10
    )
    stored_contents = [
        row.content
        for row in get_first_occurrences(calls_df).orderBy("position").collect()
    ]
    assert stored_contents == [
        to_text(content)[:MAX_STORED_CHARS] for content in contents
    ]
