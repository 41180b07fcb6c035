"""Tests for the usage summary document and question answering with and without an LLM. All models are stubbed."""

import io
import json
import re
import urllib.request

import pytest

from meterline.metrics.filters import View
from meterline.metrics.summary import SUMMARY_SHAPES
from meterline.models.language import ChatEndpoint, RetryPolicy
from meterline.plans import paged_answers, questions
from meterline.plans.view_questions import ask_about_each_view
from meterline.privacy.pseudonyms import open_user_map
from meterline.queries.catalogue import QUERIES, equivalent_sql
from meterline.queries.inputs import LABELLED_REQUESTS_CTE, read_requests
from meterline.sinks.json_document import MetricFormat
from meterline.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expected_views import assert_views_are_summarised
from tests.support.tables import write_requests


def expected_facts(data_dir: str, view_dir) -> list[dict]:
    """Compute the expected example facts by running the metric SQL on the first quarter's labelled requests."""
    view_sql = f"{LABELLED_REQUESTS_CTE} SELECT * FROM labelled WHERE date BETWEEN '2026-01-01' AND '2026-03-31'"
    requests = run_sql(view_sql, data_dir).to_pylist()
    requests_dir = write_requests(view_dir, requests)
    users, models, spikes, daily_cache = (
        sorted(
            run_sql(equivalent_sql(name), requests_dir).to_pylist(),
            key=lambda row: row.get("rank", 0),
        )
        for name in ("user_leaderboard", "model_value", "spend_spikes", "cache_daily")
    )
    scored_users = sorted(
        (user for user in users if user["efficiency"] is not None),
        key=lambda user: -user["efficiency"],
    )
    weekdays = [
        f"{day:%A}"
        for day in sorted(
            (row["date"] for row in requests), key=lambda day: day.weekday()
        )
    ]
    busiest_weekdays = sorted(
        dict.fromkeys(weekdays), key=lambda day: -weekdays.count(day)
    )
    facts = [
        *[("top_spender", row["user_alias"], "", row["spend"]) for row in users[:1]],
        *[
            ("best_value_model", row["model"], "", row["output_per_dollar"])
            for row in models[:1]
        ],
        *[
            ("spending_spikes", row["user_alias"], str(row["date"]), row["ratio"])
            for row in spikes
        ],
        *[
            ("cache_trend", "", str(row["date"]), row["cache_pct"])
            for row in daily_cache
        ],
        *[
            ("busiest_day", day, "", float(weekdays.count(day)))
            for day in busiest_weekdays[:1]
        ],
        *[
            ("most_efficient", row["user_alias"], "", row["efficiency"])
            for row in scored_users[:1]
        ],
    ]
    return [dict(zip(("question", "subject", "day", "value"), fact)) for fact in facts]


@pytest.mark.parametrize("name", ["answer_example_questions"])
def test_example_facts_match_metrics(result, any_data_dir, tmp_path):
    assert_same_rows(result, expected_facts(any_data_dir, tmp_path))


@pytest.mark.parametrize("name", ["ask_the_data"])
def test_predefined_questions_are_answered_without_a_model(
    result, any_data_dir, tmp_path
):
    answers = {row["question"]: row["answer"] for row in collect_rows(result)}
    assert answers.keys() == questions.ANSWER_TEMPLATES.keys() and set(
        result["answered_by"].to_pylist()
    ) == {"summary"}
    facts = {fact["question"]: fact for fact in expected_facts(any_data_dir, tmp_path)}
    if facts:
        assert (
            "{subject} spent ${value:,.2f}.".format_map(facts["top_spender"])
            in answers.values()
        )
        assert (
            "{subject}, with {value:,.0f} requests.".format_map(facts["busiest_day"])
            in answers.values()
        )
    else:
        assert set(answers.values()) == {questions.NO_REQUESTS_MESSAGE}


def test_paginated_prompts_cover_all_users(spark, data_dir, monkeypatch):
    def list_users_stub(_instructions: str, prompt: str) -> str:
        details = prompt.partition("Details:")[2]
        assert (
            len(details.splitlines()) < 30
            and "@" not in prompt
            and "total_requests=" in prompt
        )
        return " ".join(sorted(set(re.findall(r"user_\d+|Wh[oy]\?", details))))

    monkeypatch.setattr(paged_answers, "LINES_PER_PAGE", 20)
    monkeypatch.setattr(paged_answers, "NOTES_PER_PAGE", 8)
    answers_df = QUERIES["ask_the_data"](
        spark, data_dir, ["Who?", "Why?"], View(), list_users_stub
    ).orderBy("position")
    user_labels = run_sql(
        f"{LABELLED_REQUESTS_CTE} SELECT DISTINCT user_label FROM labelled ORDER BY 1",
        data_dir,
    )[0]
    all_labels = " ".join(user_labels.to_pylist())
    assert len(user_labels) > 100
    expected = [
        (1, "Who?", f"Who? {all_labels}", "model", None),
        (2, "Why?", f"Why? {all_labels}", "model", None),
    ]
    assert answers_df.collect() == expected


def test_page_that_exhausts_retries_fails_only_its_own_question(spark, monkeypatch):
    def flaky_stub(_instructions: str, prompt: str) -> str:
        attempts.append(prompt)
        if attempts.count(prompt) < 3 or (
            prompt.endswith("Doomed?") and "line 3" in prompt
        ):
            raise TimeoutError("no reply")
        return "Fine."

    attempts = []
    monkeypatch.setattr(paged_answers, "LINES_PER_PAGE", 3)
    questions_df = spark.sql("VALUES ('Lucky?'), ('Doomed?') AS asked(question)")
    lines_df = spark.range(5).selectExpr("concat('line ', id) AS line")
    answers_df = paged_answers.answer_from_pages(
        questions_df,
        lines_df.limit(1),
        lines_df,
        flaky_stub,
        RetryPolicy(3, pause_seconds=0),
    )
    assert sorted(answers_df.collect()) == [
        ("Doomed?", None, "TimeoutError: no reply"),
        ("Lucky?", "Fine.", None),
    ]


def test_each_view_prompt_uses_its_own_summary(spark, odd_data_dir, tmp_path):
    def echo_stub(instructions: str, prompt: str) -> str:
        return "" if "the user user_000:" in prompt else f"{instructions}\n{prompt}"

    user_map = open_user_map(
        spark, str(tmp_path), read_table(spark, odd_data_dir, "user_map")
    )
    requests_df = questions.labelled_view(read_requests(spark, odd_data_dir), user_map)
    rows = collect_rows(
        ask_about_each_view(
            requests_df, echo_stub, str(tmp_path / "answers"), retries=RetryPolicy(2, 0)
        )
    )
    assert_views_are_summarised(rows, odd_data_dir, tmp_path)
    for row in rows:
        if row["subject"] == "user_000":
            assert (row["status"], row["answer"], row["error"]) == (
                "failed",
                None,
                "The reply was empty.",
            )
        else:
            assert (row["status"], row["error"]) == (
                "answered",
                None,
            ) and "@" not in row["answer"]
            assert row["answer"].endswith(
                f"{row['summary']}\n\nWhat is unusual about this {row['scope']}?"
            )
    with pytest.raises(FileExistsError):
        ask_about_each_view(requests_df, echo_stub, str(tmp_path / "answers"))


def test_summary_document_contains_all_metrics_and_no_user_aliases(
    spark, small_data_dir, tmp_path
):
    summary_df = QUERIES["usage_summary"](spark, small_data_dir)
    questions.write_summary(summary_df, str(tmp_path))
    text = (tmp_path / questions.SUMMARY_FILE).read_text()
    document = json.loads(text)
    assert (
        list(document) == list(SUMMARY_SHAPES)
        and len(document) == 19
        and "@" not in text
    )
    rows = collect_rows(summary_df)
    for metric, metric_format in SUMMARY_SHAPES.items():
        values = {row["item"]: row["value"] for row in rows if row["metric"] == metric}
        expected_by_format = {
            MetricFormat.NUMBER: values.get(""),
            MetricFormat.TEXT: min(values),
            MetricFormat.LIST: sorted(values),
            MetricFormat.MAP: values,
        }
        assert document[metric] == expected_by_format[metric_format]


def test_chat_endpoint_sends_prompt_and_omits_api_key_from_repr(monkeypatch):
    def urlopen_stub(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "Because."}}]})
        )

    sent_requests = []
    monkeypatch.setattr(urllib.request, "urlopen", urlopen_stub)
    # The URL, API key and response are dummy values.
    model = ChatEndpoint(
        "https://proxy.example/v1/chat/completions", "small", api_key="not-a-key"
    )
    assert model("Be brief.", "Why?") == "Because."
    assert [
        message["content"] for message in json.loads(sent_requests[0].data)["messages"]
    ] == ["Be brief.", "Why?"]
    assert sent_requests[0].get_header(
        "Authorization"
    ) == "Bearer not-a-key" and "not-a-key" not in repr(model)
