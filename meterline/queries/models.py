"""Statistical and machine learning models fitted to the logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.models import forecast, latency, prices, segments, topics
from meterline.queries.inputs import REQUESTS_CTE, read_calls, read_requests
from meterline.queries.time_patterns import QUARTER

LATENCY_CUTOFF = date(2026, 3, 1)


def fit_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each routed model's effective token prices from billed spend."""
    return prices.fit_token_prices(read_requests(spark, data_dir))


def predict_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict latency for requests from March 2026 onward using a model trained on earlier requests."""
    return latency.predict_latency(read_requests(spark, data_dir), LATENCY_CUTOFF)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular users into four segments by time of activity."""
    return segments.user_segments(read_requests(spark, data_dir))


def session_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from user messages, with keywords and cost per topic."""
    return topics.session_topics(
        read_calls(spark, data_dir, "messages"), read_calls(spark, data_dir)
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily spend per model for the two weeks after Q1 2026."""
    return forecast.spend_forecast(
        read_requests(spark, data_dir, since=QUARTER[0]), *QUARTER
    )


SPEND_FORECAST_SQL = f"""{REQUESTS_CTE}, series AS (
    SELECT model, step, grid.date, coalesce(sum(spend), 0) AS amount
    FROM (
        SELECT model, step, DATE '2026-01-01' + step::INT AS date
        FROM (
            SELECT model, unnest(range(104)) AS step
            FROM (SELECT DISTINCT model FROM requests WHERE date BETWEEN '2026-01-01' AND '2026-03-31'))) grid
    LEFT JOIN requests USING (model, date) GROUP BY ALL
), centred AS (
    SELECT *,
        step - avg(step) FILTER (step < 90) OVER same_weekday AS shift,
        avg(amount) FILTER (step < 90) OVER same_weekday AS usual
    FROM series WINDOW same_weekday AS (PARTITION BY model, step % 7)
), slopes AS (
    SELECT model, sum(shift * (amount - usual)) / sum(shift * shift) AS slope
    FROM centred WHERE step < 90 GROUP BY model
)
SELECT model, date, greatest(usual + slope * shift, 0) AS forecast_spend, amount AS actual_spend
FROM centred JOIN slopes USING (model) WHERE step >= 90"""
