"""Per-user metrics, computed for all users at once. Filter the input or the result to select a single user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, count_if, try_divide

from meterline.functions.arithmetic import (
    clip,
    percent,
    percent_or_zero,
    round_half_even,
    round_float_noise,
    totals,
)
from meterline.functions.labels import is_failure
from meterline.metrics.cost import per_dollar, top_model
from meterline.metrics.overview import spend_by
from meterline.operators.numbering import number_rows

TOKEN_TYPES = {
    "Prompt": "prompt_tokens",
    "Completion": "completion_tokens",
    "Cache Read": "cache_read",
    "Cache Create": "cache_create",
}


def user_leaderboard(requests: DataFrame) -> DataFrame:
    """Rank users by spend, with activity metrics and an `efficiency` score from 0 to 100.

    The score gives equal weight to cache savings per dollar and to output tokens per dollar, the latter normalized
    by the maximum across users. Requests without a session are counted as a single session.
    """
    spend = col("spend")
    request_count = col("requests")
    users_df = requests.groupBy("user_alias").agg(
        *totals("spend"),
        count("*").alias("requests"),
        countDistinct("session_id").alias("sessions"),
        *totals("total_tokens", "completion_tokens"),
        avg("latency").alias("avg_latency"),
        count_if(is_failure()).alias("failures"),
        *totals("cache_savings"),
    )
    ranked_df = number_rows(
        users_df, "rank", [round_float_noise(spend).desc(), "user_alias"]
    )
    output_per_dollar = per_dollar(col("completion_tokens"), spend)
    cache_score = clip(per_dollar(col("cache_savings"), spend), 0.0, 1.0)
    output_score = try_divide(
        output_per_dollar, ranked_df.agg(F.max(output_per_dollar)).scalar()
    )
    return ranked_df.select(
        "user_alias",
        "rank",
        *users_df.columns[1:],
        (spend / request_count).alias("cost_per_req"),
        output_per_dollar.alias("output_per_dollar"),
        percent(col("failures"), request_count).alias("failure_rate"),
        round_half_even(
            clip(cache_score * 50 + output_score * 50, 0.0, 100.0), 1
        ).alias("efficiency"),
    )


def user_insight(requests: DataFrame) -> DataFrame:
    """Return each user's spend, request count, cache hit rate, failure rate and mean latency."""
    return requests.groupBy("user_alias").agg(
        *totals("spend"),
        count("*").alias("requests"),
        percent_or_zero(F.sum("cache_read"), F.sum("prompt_tokens")).alias("cache_pct"),
        percent(count_if(is_failure()), count("*")).alias("failure_rate"),
        avg("latency").alias("avg_latency"),
    )


def user_daily_spend(requests: DataFrame) -> DataFrame:
    """Aggregate spend by user and active date."""
    return spend_by(requests, "user_alias", "date")


def user_model_mix(requests: DataFrame) -> DataFrame:
    """Aggregate spend by user and model, with each model's share of the user's total."""
    share_pct = percent(
        col("spend"), F.sum("spend").over(Window.partitionBy("user_alias"))
    )
    return spend_by(requests, "user_alias", "model").withColumn("share_pct", share_pct)


def user_token_mix(requests: DataFrame) -> DataFrame:
    """Sum tokens by user and type, omitting unused types. Types overlap: prompt tokens include cached tokens."""
    return (
        requests.groupBy("user_alias")
        .agg(*[F.sum(column).alias(name) for name, column in TOKEN_TYPES.items()])
        .unpivot("user_alias", list(TOKEN_TYPES), "token_type", "tokens")
        .filter(col("tokens") > 0)
    )


def spend_spikes(
    requests: DataFrame, factor: float = 3, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Find dates when a user's spend exceeds `factor` times their mean over the previous `lookback_days` active days.

    Spikes are only reported once a user has at least `min_days` active days of history.
    """
    trailing_window = (
        Window.partitionBy("user_alias").orderBy("date").rowsBetween(-lookback_days, -1)
    )
    spend = col("spend")
    baseline = col("baseline")
    return (
        spend_by(requests, "user_alias", "date", "model")
        # Share one shuffle between the groupBy and the window. Each user is already down to one row per date and model.
        .repartition("user_alias")
        .groupBy("user_alias", "date")
        .agg(*totals("spend"), top_model())
        .withColumns(
            {
                "baseline": avg(spend).over(trailing_window),
                "history": count("*").over(trailing_window),
            }
        )
        .filter(
            (col("history") >= min_days)
            & (baseline > 0)
            & (round_float_noise(try_divide(spend, baseline)) > factor)
        )
        .select(
            "user_alias",
            "date",
            spend,
            baseline,
            (spend / baseline).alias("ratio"),
            "top_model",
        )
    )
