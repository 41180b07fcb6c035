"""Session metrics for the request table. A session is identified by its id, can span dates and has no timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, greatest, lit, struct

from meterline.functions.arithmetic import totals
from meterline.functions.times import seconds_between
from meterline.operators.quantiles import exact_quantiles
from meterline.scratch import materialize


def partial_session_stats(requests: DataFrame) -> DataFrame:
    """Compute partial aggregates per session, to be combined by `merge_partial_session_stats`."""
    return (
        requests.filter(col("session_id") != "")
        .groupBy("session_id")
        .agg(
            count("*").alias("turns"),
            *totals("spend", "total_tokens"),
            F.min(struct("start_time", "request_id", "user_alias", "model")).alias(
                "opening"
            ),
            F.max("end_time").alias("end_time"),
        )
    )


def merge_partial_session_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session, dropping sessions with no end time or a negative duration."""
    first_request = F.min("opening")
    end_time = F.max("end_time")
    return (
        partial_stats.groupBy("session_id")
        .agg(
            *totals("turns", "spend", "total_tokens"),
            *[
                first_request[name].alias(name)
                for name in ("user_alias", "model", "start_time")
            ],
            end_time.alias("end_time"),
            (seconds_between(first_request["start_time"], end_time) / 60).alias(
                "duration_min"
            ),
        )
        .filter(col("duration_min") >= 0)
    )


def session_stats(requests: DataFrame) -> DataFrame:
    """Return one row per session with its turns, cost, tokens, duration, and the first request's user and model."""
    return merge_partial_session_stats(partial_session_stats(requests))


def session_kpis(sessions: DataFrame) -> DataFrame:
    """Summarize `session_stats` output in one row: session count, turns, cost (with exact median) and duration."""
    measures = materialize(sessions.select("turns", "spend", "duration_min"))
    return measures.agg(
        count("*").alias("sessions"),
        avg("turns").alias("avg_turns"),
        F.max("turns").alias("max_turns"),
        avg("spend").alias("avg_cost"),
        exact_quantiles(measures, "spend", {"median": 0.5})
        .select("median")
        .scalar()
        .alias("median_cost"),
        avg("duration_min").alias("avg_duration_min"),
        F.max("duration_min").alias("max_duration_min"),
    )


def session_turns_histogram(sessions: DataFrame, bins: int = 25) -> DataFrame:
    """Count `session_stats` rows by number of turns, in approximately `bins` equal-width bins."""
    # The unpartitioned window is safe: it has one row per distinct session length, fewer than sqrt(2n) for n requests.
    global_window = Window.partitionBy()
    turns_range = F.max("turns").over(global_window) - F.min("turns").over(
        global_window
    )
    turns = col("turns")
    return (
        sessions.groupBy(turns)
        .agg(count("*").alias("sessions"))
        .withColumn("bin_width", greatest(ceil(turns_range / bins), lit(1)))
        .groupBy((turns - turns % col("bin_width")).alias("bin_start"), "bin_width")
        .agg(*totals("sessions"))
    )


def session_cost_length(sessions: DataFrame) -> DataFrame:
    """Return the cost and length of each `session_stats` row with positive spend."""
    return sessions.filter(col("spend") > 0).select(
        "session_id", "user_alias", "turns", "spend", "total_tokens"
    )
