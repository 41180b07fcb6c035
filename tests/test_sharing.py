"""The bill and the published conversation tables."""

from collections import Counter
from datetime import datetime

import pytest

from meterline.plans.bill import LogSources, publish_bill
from meterline.plans.lake import Lake
from meterline.plans.shared_conversations import SharedConversations
from meterline.queries.inputs import RUN_TIME, REQUESTS_CTE
from meterline.sources.tables import read_table
from tests.support import expected_values as rules
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expected_conversations import ExpectedConversations
from tests.support.expected_export import ExpectedExport
from tests.support.expected_requests import ExpectedRequests, derived_values
from tests.support.tables import list_files_under, load_rows

SUM_COLUMNS = ("spend", "prompt_tokens", "completion_tokens")


def parse_start_time(document: dict) -> datetime | None:
    value = rules.get_first_value(document, "startTime", "start_time")
    return (
        rules.parse_iso_time(value)
        if isinstance(value, str)
        else rules.parse_epoch_time(rules.parse_number(value))
    )


def load_billable_records(data_dir: str) -> list[dict]:
    """Return billable call records, ordered by descending tie-break priority."""
    calls = ExpectedConversations(load_rows(data_dir, "call_lines")).calls
    return [
        {
            **call,
            **dict(
                zip(
                    SUM_COLUMNS,
                    (call["cost_usd"], call["input_tokens"], call["output_tokens"]),
                )
            ),
            "user_alias": call["user_id"],
            "team": "No Team" if call["team"] == "unknown" else call["team"],
            "model_raw": call["model"],
            "cache_read": 0,
        }
        for call in reversed(calls)
        if call["request_id"] != "unknown" and parse_start_time(call["document"])
    ]


def expected_bill(data_dir: str) -> list[dict]:
    candidates = [
        *ExpectedRequests(data_dir).load_requests(),
        *collect_rows(run_sql(f"{REQUESTS_CTE} SELECT * FROM requests", data_dir)),
        *ExpectedExport(data_dir).load_spend_lines(),
        *[call | derived_values(call) for call in load_billable_records(data_dir)],
    ]
    latest_calls = [
        max(versions, key=lambda call: call["start_time"])
        for versions in rules.group_by(candidates, "request_id").values()
    ]
    user_labels = rules.build_user_labels(
        rules.extend_user_map(load_rows(data_dir, "user_map"), latest_calls)
    )
    calls = [
        call
        | {
            "month": call["date"].replace(day=1),
            "user_label": user_labels.get(call["user_alias"], "user_000"),
        }
        for call in latest_calls
    ]
    return [
        group[0]
        | {"requests": len(group)}
        | {name: sum(call[name] for call in group) for name in SUM_COLUMNS}
        for group in rules.group_by(
            calls, "month", "team", "user_label", "model"
        ).values()
    ]


@pytest.mark.parametrize("name", ["consolidated_bill"])
def test_bill_deduplicates_calls_across_all_sources(result, any_data_dir):
    assert_same_rows(
        result, rules.project(expected_bill(any_data_dir), result.column_names)
    )


def test_bill_is_idempotent_and_quarantines_rejected_records(
    spark, odd_data_dir, tmp_path
):
    sources = LogSources(
        *[read_table(spark, odd_data_dir, name) for name in LogSources._fields]
    )
    first_run_rows = collect_rows(
        publish_bill(
            sources, str(tmp_path), read_table(spark, odd_data_dir, "user_map")
        )
    )
    assert_same_rows(publish_bill(sources, str(tmp_path)), first_run_rows)
    nonblank_lines = [
        line
        for line in load_rows(odd_data_dir, "call_lines")
        if line["line_text"].strip(" \t\r\n")
    ]
    assert Counter(
        row.source
        for row in spark.read.parquet(
            f"{tmp_path}/restricted/bill_quarantine"
        ).collect()
    ) == {
        "request_logs": len(ExpectedRequests(odd_data_dir).request_log_rejects()),
        "spend_logs": sum(
            not (row["request_id"] and row["start_time"])
            for row in collect_rows(sources.spend_logs)
        ),
        "spend_lines": sum(
            bool(entry["reason"]) for entry in ExpectedExport(odd_data_dir).entries
        ),
        "call_lines": len(nonblank_lines) - len(load_billable_records(odd_data_dir)),
    }


def test_published_tables_replace_raw_ids_with_labels(spark, odd_data_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    shared = SharedConversations(spark, str(tmp_path / "shared"))
    lake.rebuild(read_table(spark, odd_data_dir, "call_lines"), RUN_TIME)
    lake_files = list_files_under(tmp_path / "lake")
    shared.publish(lake, read_table(spark, odd_data_dir, "user_map"))
    partition_files = list_files_under(tmp_path / "shared/messages/date=2026-03-27")
    shared.publish(lake, dates=["2026-03-28"])

    expected = ExpectedConversations(
        load_rows(odd_data_dir, "call_lines"), load_rows(odd_data_dir, "user_map")
    )
    for name, rows in expected.published_tables().items():
        published_df, original_df = (
            spark.read.parquet(f"{tmp_path}/{folder}/{name}")
            for folder in ("shared", "lake")
        )
        assert not {"user_id", "user_alias", "session_id", "request_id"} & set(
            published_df.columns
        )
        assert len(published_df.columns) == len(original_df.columns)
        assert_same_rows(published_df, rules.project(rows, published_df.columns))
    assert_same_rows(shared.tool_definitions.read(), lake.tool_definitions.read())
    assert list_files_under(tmp_path / "lake") == lake_files
    assert (
        list_files_under(tmp_path / "shared/messages/date=2026-03-27")
        == partition_files
        != set()
    )
    with pytest.raises(ValueError, match="raw ids"):
        SharedConversations(spark, lake.root).publish(lake)
