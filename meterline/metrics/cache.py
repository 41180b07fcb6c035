"""Prompt cache and reasoning token metrics. Hit rates are ratios of sums, not means of ratios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from meterline.functions.arithmetic import percent, percent_or_zero, totals
from meterline.operators.numbering import number_rows


def cache_banner(requests: DataFrame) -> DataFrame:
    """Return one row with total cache read and write tokens, cost savings and the hit rate."""
    return requests.agg(
        *totals("cache_read", "cache_create", "cache_savings"),
        percent_or_zero(F.sum("cache_read"), F.sum("prompt_tokens")).alias("hit_pct"),
    )


def cache_daily(requests: DataFrame) -> DataFrame:
    """Return cached tokens, prompt tokens and the hit rate per date."""
    return requests.groupBy("date").agg(
        *totals("cache_read", "prompt_tokens"), _hit_rate()
    )


def cache_by_user(requests: DataFrame) -> DataFrame:
    """Return the hit rate and savings per user, with `position` ranking users by ascending hit rate."""
    return number_rows(
        _aggregate_by_user(requests), "position", ["cache_pct", "user_alias"]
    )


def cache_best_worst(requests: DataFrame) -> DataFrame:
    """Return the users with the highest and lowest hit rates, breaking ties by name."""
    detail_cols = ("user_alias", "cache_pct", "cache_savings")
    extremes = [
        F.min(struct(score.alias("score"), *detail_cols)).alias(kind)
        for kind, score in (("best", -col("cache_pct")), ("worst", col("cache_pct")))
    ]
    return (
        _aggregate_by_user(requests)
        .agg(*extremes)
        .unpivot([], ["best", "worst"], "kind", "extreme")
        .filter(col("extreme").isNotNull())
        .select("kind", *[f"extreme.{name}" for name in detail_cols])
    )


def reasoning_daily(requests: DataFrame) -> DataFrame:
    """Sum reasoning (extended thinking) tokens per date, omitting dates with none."""
    return (
        requests.filter(col("reasoning_tokens") > 0)
        .groupBy("date")
        .agg(*totals("reasoning_tokens"))
    )


def _aggregate_by_user(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_alias").agg(
        *totals("cache_read", "prompt_tokens", "cache_savings"), _hit_rate()
    )


def _hit_rate() -> Column:
    return percent(F.sum("cache_read"), greatest(F.sum("prompt_tokens"), lit(1))).alias(
        "cache_pct"
    )
