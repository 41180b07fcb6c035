"""Expected per-user and per-model summaries, computed by running the usage summary SQL on each view's requests."""

import json
from pathlib import Path

import pytest

from meterline.metrics.summary import SUMMARY_SHAPES
from meterline.queries.inputs import LABELLED_REQUESTS_CTE
from meterline.queries.questions import USAGE_SUMMARY_SQL
from meterline.sinks.json_document import MetricFormat
from tests.support.compare import run_sql
from tests.support.expected_values import group_by
from tests.support.tables import append_rows, write_requests


def assert_views_are_summarised(rows: list[dict], data_dir: str, tmp_dir: Path) -> None:
    requests = run_sql(
        f"{LABELLED_REQUESTS_CTE} SELECT * FROM labelled", data_dir
    ).to_pylist()
    scopes = {
        "user": group_by(requests, "user_label"),
        "model": group_by(requests, "model"),
    }
    views = {
        (scope, *subject): group
        for scope, groups in scopes.items()
        for subject, group in groups.items()
    }
    assert sorted((row["scope"], row["subject"]) for row in rows) == sorted(views)
    for index, row in enumerate(rows):
        view_requests, summary = views[row["scope"], row["subject"]], json.loads(
            row["summary"]
        )
        assert (row["requests"], row["spend"]) == pytest.approx(
            (len(view_requests), sum(request["spend"] for request in view_requests))
        )
        assert list(summary) == list(SUMMARY_SHAPES) and summary == _expected_summary(
            view_requests, tmp_dir / f"view-{index}"
        )


def _expected_summary(requests: list[dict], data_dir: Path) -> dict:
    labels = {row["user_label"] for row in requests}
    append_rows(
        data_dir,
        "user_map",
        [{"user_label": label, "user_alias": label} for label in labels],
    )
    document = {}
    metric_rows = run_sql(
        USAGE_SUMMARY_SQL, write_requests(data_dir, requests)
    ).to_pylist()
    for (metric,), rows in group_by(metric_rows, "metric").items():
        values = {
            row["item"]: row["value"] and pytest.approx(row["value"], rel=1e-9)
            for row in rows
        }
        values_by_format = {
            MetricFormat.NUMBER: values.get(""),
            MetricFormat.TEXT: min(values),
            MetricFormat.LIST: sorted(values),
            MetricFormat.MAP: values,
        }
        document[metric] = values_by_format[SUMMARY_SHAPES[metric]]
    return document
