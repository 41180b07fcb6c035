"""Validate fitted models against NumPy, holdout data, and synthetic data with known structure."""

import json
import random
from datetime import date

import numpy as np
import pytest

from meterline.models.forecast import spend_forecast
from meterline.models.topics import NO_TOPIC
from meterline.queries import models
from meterline.queries.inputs import read_requests
from tests.support.compare import collect_rows
from tests.support.expected_conversations import ExpectedConversations
from tests.support.expected_values import group_by
from tests.support.tables import load_rows, write_tables


def to_matrix(rows: list[dict], *columns: str) -> np.ndarray:
    return np.array(
        [[row[name] for name in columns] for row in rows], dtype=float
    ).reshape(-1, len(columns))


@pytest.mark.parametrize("name", ["fit_token_prices"])
def test_fitted_token_prices_minimize_rmse(spark, result, any_data_dir):
    paid_by_model = group_by(
        [
            row
            for row in collect_rows(read_requests(spark, any_data_dir))
            if row["spend"] > 0
        ],
        "model_raw",
    )
    fits = collect_rows(result)
    assert {(fit["model_raw"],): fit["requests"] for fit in fits} == {
        model: len(rows) for model, rows in paid_by_model.items() if len(rows) >= 30
    }
    for fit in fits:
        rows = paid_by_model[fit["model_raw"],]
        tokens = (
            to_matrix(
                rows, "prompt_tokens", "completion_tokens", "cache_read", "cache_create"
            )
            / 1e6
        )
        tokens[:, 0] -= tokens[:, 2] + tokens[:, 3]
        spend = to_matrix(rows, "spend")[:, 0]
        prices = [
            fit[f"{token_type}_price"]
            for token_type in ("input", "output", "cache_read", "cache_create")
        ]
        rmse_values = [
            np.sqrt(np.mean((tokens @ coefs - spend) ** 2))
            for coefs in (prices, np.linalg.lstsq(tokens, spend)[0])
        ]
        assert rmse_values == pytest.approx([fit["rmse"]] * 2, rel=1e-6)


def test_latency_model_outperforms_per_label_linear_baseline_on_holdout(
    spark, data_dir
):
    requests = collect_rows(read_requests(spark, data_dir))
    valid_rows = [
        row
        for row in requests
        if row["status"] == "success" and 0 < (row["latency"] or 0) < 300
    ]
    train_by_model = group_by(
        [row for row in valid_rows if row["date"] < models.LATENCY_CUTOFF], "model"
    )
    baselines = {
        key[0]: np.polyfit(*to_matrix(rows, "completion_tokens", "latency").T, 1)
        for key, rows in train_by_model.items()
    }
    holdout = [row for row in valid_rows if row["date"] >= models.LATENCY_CUTOFF]
    baseline_errors = [
        np.clip(np.polyval(baselines[row["model"]], row["completion_tokens"]), 0, 300)
        - row["latency"]
        for row in holdout
    ]

    predictions = collect_rows(models.predict_latency(spark, data_dir))
    assert sorted(row["request_id"] for row in predictions) == sorted(
        row["request_id"] for row in holdout
    )
    assert np.mean(
        [abs(row["predicted_latency"] - row["latency"]) for row in predictions]
    ) < np.mean(np.abs(baseline_errors))


@pytest.mark.parametrize("name", ["predict_latency"])
def test_every_valid_holdout_request_gets_latency_prediction_in_range(
    spark, result, any_data_dir
):
    holdout = [
        row
        for row in collect_rows(read_requests(spark, any_data_dir))
        if row["date"] >= models.LATENCY_CUTOFF
    ]
    expected_ids = [
        row["request_id"]
        for row in holdout
        if row["status"] == "success" and 0 < (row["latency"] or 0) < 300
    ]
    assert sorted(result["request_id"].to_pylist()) == sorted(expected_ids)
    assert all(
        0 <= latency <= 300 for latency in result["predicted_latency"].to_pylist()
    )


def test_latency_prediction_falls_back_to_training_mean_then_zero(spark):
    def predict(*rows: tuple) -> dict:
        schema = "request_id string, date date, model string, completion_tokens bigint, latency double"
        requests_df = spark.createDataFrame(rows, schema).selectExpr(
            "*", "model AS model_raw", "'success' AS status"
        )
        predictions_df = models.latency.predict_latency(requests_df, cutoff)
        return dict(predictions_df.select("request_id", "predicted_latency").collect())

    train_date = date(2026, 1, 1)
    cutoff = date(2026, 2, 1)
    train = [
        ("", train_date, "line", 10, 1.0),
        ("", train_date, "line", 20, 2.0),
        ("", train_date, "point", 5, 9.0),
    ]
    holdout = [
        ("a", cutoff, "line", 50, 99.0),
        ("b", cutoff, "line", 9_000, 1.0),
        ("c", cutoff, "point", 7, 1.0),
    ]
    assert predict(*train, *holdout) == pytest.approx({"a": 5.0, "b": 300.0, "c": 4.0})
    assert predict(*holdout) == {"a": 0.0, "b": 0.0, "c": 0.0}


def test_latency_model_does_not_overfit_many_small_similar_routes(spark):
    rng = np.random.default_rng(0)
    train_date = date(2026, 1, 1)
    cutoff = date(2026, 2, 1)
    tokens = rng.exponential(400, 4_200).astype(int)
    latencies = np.maximum(6 + tokens / 50 + rng.normal(0, 1.5, len(tokens)), 0.1)
    rows = [
        (
            str(i),
            train_date if i < 1_200 else cutoff,
            "label",
            f"route {i % 100}",
            "success",
            *observation,
        )
        for i, observation in enumerate(zip(tokens.tolist(), latencies.tolist()))
    ]
    columns = [
        "request_id",
        "date",
        "model",
        "model_raw",
        "status",
        "completion_tokens",
        "latency",
    ]
    predictions = collect_rows(
        models.latency.predict_latency(spark.createDataFrame(rows, columns), cutoff)
    )
    baseline_errors = (
        np.polyval(np.polyfit(tokens[:1_200], latencies[:1_200], 1), tokens[1_200:])
        - latencies[1_200:]
    )
    mae = np.mean(
        [abs(row["predicted_latency"] - row["latency"]) for row in predictions]
    )
    assert mae <= 1.03 * np.mean(np.abs(baseline_errors))


def test_forecast_matches_regression_on_weekday_and_linear_trend(spark):
    days = np.arange(30)
    spend = np.random.default_rng(0).random(30) + (days % 7 == 5) * 4 + days * 0.1
    spend[3] = 0
    rows = [
        ("m", date(2026, 1, day + 1), amount)
        for day, amount in enumerate(spend.tolist())
        if amount
    ]
    requests_df = spark.createDataFrame(
        [*rows, ("new", date(2026, 1, 29), 1.0)],
        "model string, date date, spend double",
    )
    design_matrix = np.c_[np.eye(7)[days % 7], days]
    expected = design_matrix[25:] @ np.linalg.lstsq(design_matrix[:25], spend[:25])[0]
    forecast = (
        spend_forecast(requests_df, date(2026, 1, 1), date(2026, 1, 25), days_ahead=5)
        .orderBy("date")
        .collect()
    )
    assert [row.forecast_spend for row in forecast] == pytest.approx(expected)


@pytest.mark.parametrize("name", ["user_segments"])
def test_user_segments_converge_and_are_no_worse_than_equal_size_bins(
    spark, result, any_data_dir
):
    requests_by_user = group_by(
        collect_rows(read_requests(spark, any_data_dir)), "user_alias"
    )
    eligible_users = {
        alias: rows
        for (alias,), rows in sorted(requests_by_user.items())
        if alias != "unknown" and len(rows) >= 10
    }
    users = sorted(collect_rows(result), key=lambda user: user["user_alias"])
    assert [user["user_alias"] for user in users] == list(eligible_users)
    if not users:
        return
    points = to_matrix(users, "weekend_share", "early_share", "midday_share")
    segments = to_matrix(users, "segment")[:, 0]
    for point, rows in zip(points, eligible_users.values()):
        time_flags = [
            (row["date"].weekday() > 4, row["hour"] < 8, 8 <= row["hour"] < 16)
            for row in rows
        ]
        assert point == pytest.approx(np.mean(time_flags, axis=0))

    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(users)), segments.astype(int)]
    assert np.max(assigned_distances - distances.min(axis=1)) <= 0.01
    baseline_bins = np.array_split(
        points[np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")], 4
    )
    assert (
        np.sum(assigned_distances**2)
        <= sum(np.sum((group - group.mean(axis=0)) ** 2) for group in baseline_bins)
        + 1e-12
    )


@pytest.mark.parametrize("name", ["session_topics"])
def test_topics_account_for_all_sessions_and_cost(result, any_data_dir):
    expected = ExpectedConversations(load_rows(any_data_dir, "call_lines"))
    sessions_with_id = [
        session
        for session in expected.etl_sessions()
        if session["session_id"] != "unknown"
    ]
    stitched_sessions = group_by(
        expected.stitch_conversations(), "root_blob_path", "root_line_no"
    )
    topics = collect_rows(result)
    assert sum(topic["sessions"] for topic in topics) == len(sessions_with_id) + len(
        stitched_sessions
    )
    assert sum(topic["requests"] for topic in topics) == len(expected.calls)
    assert sum(topic["cost_usd"] for topic in topics) == pytest.approx(
        sum(call["cost_usd"] for call in expected.calls)
    )


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Each synthetic chat mixes filler words with words from one of ten subjects, each with a distinct cost.
    # Half of the chats have no session ID.
    rng = random.Random(0)
    lines = []
    for line_no in range(400):
        subject = line_no % 10
        words = [f"subject{subject}word{index}" for index in rng.sample(range(30), 10)]
        text = " ".join(
            ["please", *words, *[f"filler{rng.randrange(200)}" for _ in range(10)]]
        )
        content = text if line_no % 3 else [{"type": "text", "text": text}]
        call = {
            "session_id": f"s{line_no}" if line_no < 200 else None,
            "response_cost": subject,
            "messages": [{"role": "user", "content": content}],
        }
        lines.append(
            {
                "blob_path": "raw/2026-04-01/a",
                "line_no": line_no,
                "line_text": json.dumps(call),
            }
        )

    topics = collect_rows(
        models.session_topics(spark, write_tables(tmp_path, call_lines=lines))
    )
    assert NO_TOPIC not in [topic["topic"] for topic in topics]
    assert sorted((topic["cost_usd"], topic["sessions"]) for topic in topics) == [
        (40.0 * n, 40) for n in range(10)
    ]
    for topic in topics:
        assert {word[:8] for word in topic["keywords"].split()} == {
            f"subject{topic['cost_usd'] / 40:.0f}"
        }
