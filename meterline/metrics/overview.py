"""KPIs and trends for the request table. Unpartitioned windows here process only one row per date or model label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    row_number,
    struct,
    when,
)

from meterline.functions.arithmetic import (
    percent,
    percent_or_zero,
    round_float_noise,
    total,
    totals,
)
from meterline.functions.labels import is_failure
from meterline.operators.numbering import number_rows


def spend_by(requests: DataFrame, *dimensions: str) -> DataFrame:
    """Sum `spend` for each combination of `dimensions` present in the requests."""
    return requests.groupBy(*dimensions).agg(*totals("spend"))


def overview_kpis(requests: DataFrame) -> DataFrame:
    """Return one row with spend, requests, active users, tokens, cache savings and failures (all 0 for empty input)."""
    failure_count = count_if(is_failure())
    return requests.agg(
        total("spend").alias("total_spend"),
        count("*").alias("requests"),
        countDistinct("user_alias").alias("active_users"),
        *totals("total_tokens", "cache_savings"),
        failure_count.alias("failures"),
        percent_or_zero(failure_count, count("*")).alias("failure_pct"),
    )


def daily_spend_trend(requests: DataFrame, days: int = 7) -> DataFrame:
    """Return daily spend and its rolling average over the last `days` active dates. Gaps are not zero-filled."""
    rolling_window = Window.orderBy("date").rowsBetween(1 - days, Window.currentRow)
    return spend_by(requests, "date").withColumn(
        "rolling_avg", avg("spend").over(rolling_window)
    )


def daily_spend_peak(requests: DataFrame) -> DataFrame:
    """Return one row with the highest-spend date (the earliest if tied) and the average spend per active date."""
    peak = F.min(struct(-round_float_noise(col("spend")), "date", "spend"))
    return spend_by(requests, "date").agg(
        peak["date"].alias("peak_date"),
        peak["spend"].alias("peak_spend"),
        avg("spend").alias("avg_daily_spend"),
        count("*").alias("active_days"),
    )


def top_spend_days(requests: DataFrame, days: int = 20) -> DataFrame:
    """Return the top `days` dates by spend, breaking ties by earliest date."""
    return (
        spend_by(requests, "date")
        .orderBy(round_float_noise(col("spend")).desc(), "date")
        .limit(days)
    )


def spend_by_model(requests: DataFrame, min_pct: float = 2) -> DataFrame:
    """Return each model's share of spend, largest first. Models below `min_pct` are grouped into one "Other" row."""
    spend = col("spend")
    total_spend = col("overall")
    meets_threshold = round_float_noise(percent(spend, total_spend)) >= min_pct
    return (
        spend_by(requests, "model")
        .withColumn("overall", F.sum(spend).over(Window.partitionBy()))
        .groupBy(
            when(meets_threshold, col("model"))
            .otherwise(f"Other (<{min_pct:g}%)")
            .alias("model"),
            total_spend,
        )
        .agg(*totals("spend"))
        .filter((total_spend > 0) & (spend > 0))
        .select(
            "model",
            "spend",
            percent(spend, total_spend).alias("pct"),
            row_number()
            .over(Window.orderBy(round_float_noise(spend).desc(), "model"))
            .alias("position"),
        )
    )


def daily_requests_by_status(requests: DataFrame) -> DataFrame:
    """Count successful and failed requests per date. Other statuses are not counted."""
    status_counts = [
        count_if(col("status") == status).alias(status)
        for status in ("success", "failure")
    ]
    return requests.groupBy("date").agg(*status_counts)


def spend_by_user(requests: DataFrame) -> DataFrame:
    """Return spend per user, with `position` ranking users by ascending spend."""
    return number_rows(
        spend_by(requests, "user_alias"),
        "position",
        [round_float_noise(col("spend")), "user_alias"],
    )
