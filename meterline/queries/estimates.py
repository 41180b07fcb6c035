"""Sketch-based approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from meterline.conversations.history import most_resent_messages
from meterline.metrics import sketches
from meterline.queries.inputs import read_calls, read_requests


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per day and model, with a rank error of at most 0.05%."""
    return sketches.approx_latency_percentiles(read_requests(spark, data_dir))


def approx_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request cost quartiles for each model, with a rank error of at most 0.05%."""
    return sketches.approx_spend_quartiles(read_requests(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active user and session counts, with a standard error below 1%."""
    return sketches.approx_active_counts(read_requests(spark, data_dir))


def approx_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sent messages across all sessions to identify prompt caching candidates."""
    return most_resent_messages(read_calls(spark, data_dir, "messages"))
