"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, when

from meterline.conversations.history import most_resent_messages
from meterline.metrics import sketches
from meterline.metrics.cost import QUARTILES
from meterline.metrics.latency import PERCENTILES
from meterline.queries.inputs import RUN_TIME, read_requests
from meterline.sources.call_lines import parse_calls
from tests.support.compare import get_single_row, collect_rows
from tests.support.expected_conversations import ExpectedConversations
from tests.support.expected_values import group_by
from tests.support.tables import load_rows


def assert_ranks_are_close(
    row: dict, values: list[float], probabilities: dict[str, float]
) -> None:
    sorted_values = np.sort(values)
    assert row["requests"] == len(sorted_values)
    for name, probability in probabilities.items():
        assert row[name] in sorted_values
        assert (
            np.searchsorted(sorted_values, row[name], "left")
            <= (probability + 0.001) * len(sorted_values) + 1
        )
        assert (
            np.searchsorted(sorted_values, row[name], "right")
            >= (probability - 0.001) * len(sorted_values) - 1
        )


@pytest.mark.parametrize("name", ["approx_latency_percentiles"])
def test_latency_percentiles(spark, result, any_data_dir):
    latency_rows = [
        row
        for row in collect_rows(read_requests(spark, any_data_dir))
        if row["latency"]
    ]
    groups = group_by(
        latency_rows + [{**row, "model": "(all)"} for row in latency_rows],
        "date",
        "model",
    )
    rows = collect_rows(result)
    assert len(rows) == len(groups)
    for row in rows:
        assert_ranks_are_close(
            row,
            [request["latency"] for request in groups[row["date"], row["model"]]],
            PERCENTILES,
        )


@pytest.mark.parametrize("name", ["approx_spend_quartiles"])
def test_spend_quartiles(spark, result, any_data_dir):
    groups = group_by(
        [
            row
            for row in collect_rows(read_requests(spark, any_data_dir))
            if row["spend"] > 0
        ],
        "model",
    )
    rows = collect_rows(result)
    assert len(rows) == len(groups)
    for row in rows:
        costs = [request["spend"] for request in groups[row["model"],]]
        assert (row["min_spend"], row["max_spend"]) == (min(costs), max(costs))
        assert_ranks_are_close(row, costs, QUARTILES)


@pytest.mark.parametrize("name", ["approx_active_counts"])
def test_active_counts(spark, result, any_data_dir):
    groups = group_by(collect_rows(read_requests(spark, any_data_dir)), "date")
    rows = collect_rows(result)
    assert {(row["date"],): row["requests"] for row in rows} == {
        day: len(group) for day, group in groups.items()
    }
    for row in rows:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            window_requests = [
                request
                for (day,), group in groups.items()
                if 0 <= (row["date"] - day).days < window_days
                for request in group
            ]
            for metric, column in (("users", "user_alias"), ("sessions", "session_id")):
                exact_count = len(
                    {request[column] for request in window_requests} - {""}
                )
                assert abs(row[metric + suffix] - exact_count) <= max(
                    2, 0.03 * exact_count
                )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    requests_df = spark.range(300_000).selectExpr(
        "DATE '2026-01-01' AS date",
        "'m' AS model",
        "id + 1D AS spend",
        "string(id) AS session_id",
        "string(id % 50000) AS user_alias",
    )
    counts = get_single_row(sketches.approx_active_counts(requests_df))
    assert (
        abs(counts["sessions_7d"] / 300_000 - 1) < 0.03
        and abs(counts["users"] / 50_000 - 1) < 0.03
    )
    assert_ranks_are_close(
        get_single_row(sketches.approx_spend_quartiles(requests_df)),
        list(range(1, 300_001)),
        QUARTILES,
    )


@pytest.mark.parametrize("name", ["approx_resent_messages"])
def test_resent_messages(result, any_data_dir):
    exact_counts = Counter(
        message["fingerprint"]
        for message in ExpectedConversations(load_rows(any_data_dir, "call_lines")).sent
    )
    rows = collect_rows(result)
    assert {
        fingerprint
        for fingerprint, count in exact_counts.items()
        if count >= 0.004 * exact_counts.total()
    } <= {row["fingerprint"] for row in rows}
    for row in rows:
        assert row["total_sent"] == exact_counts.total()
        assert exact_counts[row["fingerprint"]] >= 0.002 * exact_counts.total()
        assert (
            abs(row["times_sent"] - exact_counts[row["fingerprint"]])
            <= 0.001 * exact_counts.total()
        )


def test_finds_frequent_message_when_cardinality_exceeds_sketch_capacity(spark):
    content = when(col("id") % 250 == 0, "frequent").otherwise(col("id").cast("string"))
    lines_df = spark.range(100_000).select(
        lit("raw/a").alias("blob_path"),
        col("id").alias("line_no"),
        format_string('{"messages": [{"content": "%s"}]}', content).alias("line_text"),
    )
    top_message = get_single_row(
        most_resent_messages(parse_calls(lines_df, RUN_TIME, ["messages"]))
    )
    assert (
        top_message["total_sent"] == 100_000
        and abs(top_message["times_sent"] - 400) <= 100
    )
