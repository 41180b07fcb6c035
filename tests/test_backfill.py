"""Tests for loading the JSONL spend log export and merging it into the live request table."""

import json

import pytest

from meterline.plans.backfill import backfill_requests
from meterline.plans.request_load import load_requests
from meterline.plans.spend_load import load_spend_lines
from meterline.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.expected_export import ExpectedExport
from tests.support.expected_values import project
from tests.support.storage import inject_write_failure
from tests.support.tables import list_files_under, make_table_df


@pytest.mark.parametrize("name", ["load_spend_lines", "backfill_request_history"])
def test_export_query_matches_brute_force(result, any_data_dir, name):
    assert_same_rows(
        result,
        project(getattr(ExpectedExport(any_data_dir), name)(), result.column_names),
    )


def test_quarantining_invalid_lines_is_idempotent(spark, odd_data_dir, tmp_path):
    expected = ExpectedExport(odd_data_dir)
    for _ in range(2):
        loaded_df = load_spend_lines(
            read_table(spark, odd_data_dir, "spend_lines"), str(tmp_path)
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine_df.columns == ["blob_path", "line_no", "line_text", "reason"]
    assert_same_rows(
        quarantine_df,
        project(
            [entry for entry in expected.entries if entry["reason"]],
            quarantine_df.columns,
        ),
    )
    assert loaded_df.count() == len(expected.load_spend_lines())


def test_backfill_can_be_retried_after_failure_during_file_swap(spark, tmp_path):
    def run_backfill() -> dict[str, tuple]:
        return {
            row.request_label: (row.date.day, row.change)
            for row in backfill_requests(export_df, output_dir).collect()
        }

    output_dir = str(tmp_path)
    documents = [
        {
            "blob_path": f"logs/{request_id}.json",
            "body": json.dumps({"id": request_id, "kwargs": {"start_time": day}}),
        }
        for request_id, day in (
            ("moves", "2026-03-02"),
            ("stays", "2026-03-02"),
            ("ties", "2026-03-03"),
        )
    ]
    lines = [
        {
            "blob_path": day,
            "line_no": 1,
            "line_text": json.dumps({"request_id": request_id, "startTime": day}),
        }
        for request_id, day in (
            ("new", "2026-03-01"),
            ("ties", "2026-03-03"),
            ("moves", "2026-03-04"),
        )
    ]
    export_df = make_table_df(spark, "spend_lines", lines)
    load_requests(make_table_df(spark, "request_logs", documents), output_dir)
    original_files = list_files_under(tmp_path / "requests/date=2026-03-03")
    with inject_write_failure("requests"):
        run_backfill()

    expected_days = {"req_00001": 4, "req_00002": 2, "req_00003": 3, "req_00004": 1}
    assert run_backfill() == {
        label: (day, "kept") for label, day in expected_days.items()
    }
    assert spark.read.parquet(f"{output_dir}/requests").count() == 4
    assert spark.read.parquet(f"{output_dir}/restricted/request_map").count() == 4
    assert list_files_under(tmp_path / "requests/date=2026-03-03") == original_files
