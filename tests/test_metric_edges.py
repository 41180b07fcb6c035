"""Boundary-condition tests for metrics, checked against hand-calculated values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, when

from meterline.functions.arithmetic import total
from meterline.metrics import cost, latency, overview, sessions, time_patterns, users

MONDAY = date(2026, 3, 2)


@pytest.fixture
def requests(spark):
    def make_requests_df(*rows: dict):
        defaults = {
            "request_id": "r",
            "user_alias": "u",
            "model": "m",
            "date": MONDAY,
            "hour": 0,
            "spend": 0.0,
        }
        schema = "request_id string, user_alias string, model string, date date, hour int, spend double"
        return spark.createDataFrame([defaults | row for row in rows], schema).coalesce(
            2
        )

    return make_requests_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_large_totals_tie_regardless_of_summation_order(spark, partitions):
    # Both users have the same 200,000 amounts, one in ascending and the other in descending order.
    is_first_user = col("id") < 200_000
    step = when(is_first_user, col("id")).otherwise(399_999 - col("id"))
    spend_df = spark.range(400_000, numPartitions=partitions).select(
        when(is_first_user, "a").otherwise("b").alias("user_alias"),
        when(is_first_user, MONDAY).otherwise(MONDAY + timedelta(days=1)).alias("date"),
        ((step * step + 1) / 1e10).alias("spend"),
    )
    expected_total = sum(step * step + 1 for step in range(200_000)) / 10**10
    assert sorted(overview.spend_by_user(spend_df).collect()) == [
        ("a", expected_total, 1),
        ("b", expected_total, 2),
    ]
    assert overview.daily_spend_peak(spend_df).first().peak_date == MONDAY


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2], 0.3),
        ([5e12, 0.1, -5e12], 0.1),
        ([9e19, 9e19], 1.8e20),
        ([1e300, 1.0], 1e300),
        ([None], 0.0),
    ],
)
def test_spend_is_summed_as_decimal_without_overflow(requests, amounts, expected):
    assert (
        requests(*[{"spend": amount} for amount in amounts])
        .agg(total("spend"))
        .first()[0]
        == expected
    )


def test_model_with_exactly_two_percent_share_is_not_grouped_into_other(requests):
    requests_df = requests(
        *[
            {"model": name, "spend": spend}
            for name, spend in (("a", 33.61), ("b", 0.7), ("c", 0.69))
        ]
    )
    shares_df = overview.spend_by_model(requests_df).orderBy("position")
    assert [row.model for row in shares_df.collect()] == ["a", "b", "Other (<2%)"]


@pytest.mark.parametrize(
    ("sunday", "usage_class"), [(0.2, "business-hours"), (0.200001, "automated")]
)
def test_usage_is_automated_only_above_twenty_percent_weekend_share(
    requests, sunday, usage_class
):
    spend_by_weekday = {0: 1.2, 5: 0.1, 6: sunday}
    requests_df = requests(
        *[
            {"date": MONDAY + timedelta(days=day), "spend": spend}
            for day, spend in spend_by_weekday.items()
        ]
    )
    assert time_patterns.weekend_share(requests_df).first().usage_class == usage_class


def test_spend_of_exactly_three_times_baseline_is_not_a_spike(requests):
    daily_spend_by_user = {
        "exactly": [0.7] * 3 + [2.1],
        "exactly and large": [30_000.7] * 3 + [90_002.1],
        "over": [0.7] * 3 + [2.11],
        "too new": [1.0, 9.0],
    }
    rows = [
        {"user_alias": user, "date": MONDAY + timedelta(days=day), "spend": spend}
        for user, daily_spend in daily_spend_by_user.items()
        for day, spend in enumerate(daily_spend)
    ]
    assert [
        row.user_alias for row in users.spend_spikes(requests(*rows)).collect()
    ] == ["over"]


def test_spend_on_whisker_boundary_is_not_an_outlier(requests):
    # Q1 is 12 and Q3 is 14, so the whisker bounds are 9 and 17.
    requests_df = requests(
        *[{"spend": spend} for spend in (9.0, 12.0, 13.0, 14.0, 17.5, 0.0)]
    )
    assert cost.spend_box_by_model(requests_df).collect() == [
        ("m", 5, 12.0, 13.0, 14.0, 9.0, 14.0, 1, 17.5)
    ]
    assert [row.spend for row in cost.spend_outliers(requests_df).collect()] == [17.5]


def test_weeks_and_months_across_year_boundary(requests):
    requests_df = requests(
        {"date": date(2025, 12, 28), "spend": 1.0},
        {"date": date(2026, 1, 1), "spend": 2.0},
    )
    assert sorted(time_patterns.calendar_days(requests_df).collect()) == [
        (date(2025, 12, 28), 2025, 52, 6, 1.0),
        (date(2025, 12, 29), 2026, 1, 0, 0.0),
        (date(2025, 12, 30), 2026, 1, 1, 0.0),
        (date(2025, 12, 31), 2026, 1, 2, 0.0),
        (date(2026, 1, 1), 2026, 1, 3, 2.0),
    ]
    assert sorted(time_patterns.spend_by_period(requests_df).collect()) == [
        ("month", date(2025, 12, 1), 1.0, 1, None),
        ("month", date(2026, 1, 1), 2.0, 1, 100.0),
        ("week", date(2025, 12, 22), 1.0, 1, None),
        ("week", date(2025, 12, 29), 2.0, 1, 100.0),
    ]


def test_calendar_over_long_date_range_sums_to_total_spend(requests):
    requests_df = requests(
        *[
            {"date": MONDAY + timedelta(days=day), "spend": 0.25}
            for day in range(1, 400, 3)
        ]
    )
    calendar_df = time_patterns.calendar_days(
        requests_df, MONDAY, MONDAY + timedelta(days=399)
    )
    assert calendar_df.agg(
        countDistinct("iso_year", "week", "weekday"), F.sum("spend")
    ).first() == (400, 133 * 0.25)


def test_latency_bins_are_right_closed_and_turn_bins_are_left_closed(spark):
    latency_df = spark.createDataFrame(
        [("m", seconds) for seconds in (0.0, 2.0, 2.001, 100.0)], ["model", "latency"]
    )
    assert sorted(latency.latency_histogram(latency_df).collect()) == [
        ("m", 0, 2, 1),
        ("m", 2, 2, 1),
        ("m", 98, 2, 1),
    ]
    turns_df = spark.createDataFrame([(1,), (2,), (3,), (27,)], "turns bigint")
    assert sorted(sessions.session_turns_histogram(turns_df).collect()) == [
        (0, 2, 1),
        (2, 2, 2),
        (26, 2, 1),
    ]
