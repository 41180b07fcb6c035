"""Usage summary: nineteen key metrics for a set of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    countDistinct,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
    weekday,
)

from meterline.functions.arithmetic import percent, round_half_even, total, totals
from meterline.functions.labels import is_failure
from meterline.functions.times import day_name, month_name
from meterline.metrics.overview import top_spend_days
from meterline.scratch import materialize
from meterline.sinks.json_document import MetricFormat

# Request table columns required by the summary.
SUMMARY_COLUMNS = (
    "session_id",
    "user_alias",
    "model",
    "status",
    "date",
    "hour",
    "spend",
    "latency",
    "total_tokens",
    "prompt_tokens",
    "cache_read",
    "cache_savings",
    "reasoning_tokens",
)

# JSON format of each metric, in output order.
SUMMARY_SHAPES = {
    "period": MetricFormat.TEXT,
    "total_requests": MetricFormat.NUMBER,
    "total_spend_usd": MetricFormat.NUMBER,
    "users": MetricFormat.LIST,
    "spend_by_user": MetricFormat.MAP,
    "requests_by_user": MetricFormat.MAP,
    "spend_by_model": MetricFormat.MAP,
    "spend_by_month": MetricFormat.MAP,
    "daily_spend_top20": MetricFormat.MAP,
    "total_tokens": MetricFormat.NUMBER,
    "cache_read_tokens": MetricFormat.NUMBER,
    "cache_savings_usd": MetricFormat.NUMBER,
    "cache_pct_by_user": MetricFormat.MAP,
    "avg_latency_s": MetricFormat.NUMBER,
    "failure_rate_pct": MetricFormat.NUMBER,
    "requests_by_dow": MetricFormat.MAP,
    "requests_by_hour": MetricFormat.MAP,
    "sessions": MetricFormat.NUMBER,
    "reasoning_tokens": MetricFormat.NUMBER,
}
TOP_DAYS = 20
# The only metrics whose size grows with the data.
PER_USER_METRICS = ("users", "spend_by_user", "requests_by_user", "cache_pct_by_user")


def usage_summary(requests: DataFrame) -> DataFrame:
    """Return the summary as (`metric`, `item`, `value`) rows.

    Numeric scalars have an empty `item`; text and list metrics have a null `value`.
    `requests` is scanned three times (users, sessions and all other metrics), so pass a materialized table.
    """
    hourly_df = materialize(
        requests.groupBy("date", "hour", "model").agg(
            count("*").alias("requests"),
            count_if(is_failure()).alias("failures"),
            count("latency").alias("timed"),
            *totals(
                "spend",
                "total_tokens",
                "cache_read",
                "cache_savings",
                "reasoning_tokens",
                "latency",
            ),
        )
    )
    spend_usd = round_half_even(total("spend"), 6)
    request_count = total("requests")
    metric_dfs = [
        _aggregate_metrics(
            hourly_df,
            total_requests=request_count,
            total_spend_usd=spend_usd,
            total_tokens=total("total_tokens"),
            cache_read_tokens=total("cache_read"),
            cache_savings_usd=round_half_even(total("cache_savings"), 6),
            reasoning_tokens=total("reasoning_tokens"),
            avg_latency_s=round_half_even(
                try_divide(total("latency"), total("timed")), 2
            ),
            failure_rate_pct=round_half_even(
                percent(total("failures"), request_count), 2
            ),
        ),
        _aggregate_metrics(requests, sessions=countDistinct("session_id")),
        _aggregate_metrics(
            requests,
            col("user_alias"),
            users=lit(None),
            spend_by_user=spend_usd,
            requests_by_user=count("*"),
            cache_pct_by_user=round_half_even(
                percent(total("cache_read"), total("prompt_tokens")), 1
            ),
        ),
        _aggregate_metrics(
            top_spend_days(hourly_df, TOP_DAYS),
            col("date"),
            daily_spend_top20=spend_usd,
        ),
        _aggregate_breakdowns(
            hourly_df,
            spend_usd,
            spend_by_model=col("model"),
            spend_by_month=month_name(col("date")),
        ),
        _aggregate_breakdowns(
            hourly_df,
            request_count,
            requests_by_dow=day_name(weekday("date")),
            requests_by_hour=col("hour"),
        ),
    ]
    period = concat(
        F.min("date").cast("string"), lit(" to "), F.max("date").cast("string")
    )
    summary_df = hourly_df.agg(
        lit("period").alias("metric"), period.alias("item")
    ).dropna()
    for metric_df in metric_dfs:
        summary_df = summary_df.unionByName(metric_df, allowMissingColumns=True)
    return summary_df


def _aggregate_metrics(
    df: DataFrame, group_col: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Return one row per aggregate and group, or exactly one row per aggregate if `group_col` is omitted."""
    agg_exprs = [
        aggregate.cast("double").alias(name) for name, aggregate in aggregates.items()
    ]
    if group_col is None:
        wide_df = df.agg(lit("").alias("item"), *agg_exprs)
    else:
        wide_df = df.groupBy(group_col.cast("string").alias("item")).agg(*agg_exprs)
    return wide_df.unpivot("item", list(aggregates), "metric", "value")


def _aggregate_breakdowns(
    df: DataFrame, aggregate: Column, **dimensions: Column
) -> DataFrame:
    """Compute `aggregate` grouped by each dimension separately, producing one metric per dimension."""
    map_args = [
        expr
        for name, dimension in dimensions.items()
        for expr in (lit(name), dimension.cast("string"))
    ]
    exploded_df = df.select("*", explode(create_map(*map_args)).alias("metric", "item"))
    return exploded_df.groupBy("metric", "item").agg(
        aggregate.cast("double").alias("value")
    )
