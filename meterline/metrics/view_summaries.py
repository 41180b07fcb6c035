"""Usage summaries computed for many views at once, such as one per user and one per model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    countDistinct,
    count_if,
    create_map,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    weekday,
    when,
)

from meterline.functions.arithmetic import percent, round_half_even, totals
from meterline.functions.labels import is_failure
from meterline.functions.times import day_name, month_name
from meterline.metrics.summary import SUMMARY_SHAPES, TOP_DAYS

# Maps each view scope to the request table column that identifies its subjects.
SCOPES = {"user": "user_alias", "model": "model"}

_VIEW_KEY = ["scope", "subject"]
_SUM_COLUMNS = (
    "spend",
    "total_tokens",
    "prompt_tokens",
    "cache_read",
    "cache_savings",
    "reasoning_tokens",
    "latency",
)
_COUNT_COLUMNS = ("requests", "failures", "timed")


def view_summaries(
    requests: DataFrame, scopes: Mapping[str, str] = SCOPES
) -> DataFrame:
    """Return `requests`, `spend` and `summary` (the `usage_summary` as JSON) for each `scope` and `subject`.

    `requests` is scanned twice regardless of the number of views, so pass a materialized table. Requests are
    aggregated map-side, and only the summary items are collected into a single row per view.
    """
    view_keys = explode(
        _to_string_map(**{scope: col(name) for scope, name in scopes.items()})
    ).alias(*_VIEW_KEY)
    date = col("date")
    breakdowns = {
        "whole": lit(""),
        "users": col("user_alias"),
        "models": col("model"),
        "months": month_name(date),
        "dates": date,
        "weekdays": day_name(weekday(date)),
        "hours": col("hour"),
    }
    item_struct = struct("item", *_SUM_COLUMNS, *_COUNT_COLUMNS)
    breakdowns_df = (
        requests.groupBy(
            *dict.fromkeys([*scopes.values(), "user_alias", "model", "date", "hour"])
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_failure()).alias("failures"),
            count("latency").alias("timed"),
            *totals(*_SUM_COLUMNS),
        )
        .select("*", view_keys)
        .select("*", explode(_to_string_map(**breakdowns)).alias("breakdown", "item"))
        .groupBy(*_VIEW_KEY, "breakdown", "item")
        .agg(*totals(*_SUM_COLUMNS, *_COUNT_COLUMNS))
        .groupBy(*_VIEW_KEY)
        .agg(
            *[
                sort_array(
                    collect_list(when(col("breakdown") == name, item_struct))
                ).alias(name)
                for name in breakdowns
            ]
        )
    )
    session_counts_df = (
        requests.select("session_id", view_keys)
        .groupBy(*_VIEW_KEY)
        .agg(countDistinct("session_id").alias("sessions"))
    )
    metrics = _metric_columns()
    view_totals = col("whole")[0]
    summary_struct = struct(*[metrics[name].alias(name) for name in SUMMARY_SHAPES])
    return breakdowns_df.join(session_counts_df, _VIEW_KEY).select(
        *_VIEW_KEY,
        view_totals["requests"].alias("requests"),
        view_totals["spend"].alias("spend"),
        to_json(summary_struct, {"ignoreNullFields": "false"}).alias("summary"),
    )


def _metric_columns() -> dict[str, Column]:
    def get_spend_usd(item: Column) -> Column:
        return round_half_even(item["spend"], 6)

    def get_request_count(item: Column) -> Column:
        return item["requests"]

    def get_cache_pct(item: Column) -> Column:
        return round_half_even(percent(item["cache_read"], item["prompt_tokens"]), 1)

    def with_spend_sort_key(day: Column) -> Column:
        return struct(
            (-day["spend"]).alias("rank"),
            day["item"].alias("item"),
            day["spend"].alias("spend"),
        )

    view_totals = col("whole")[0]
    dates = col("dates.item")
    map_metrics = {
        "spend_by_user": ("users", get_spend_usd),
        "requests_by_user": ("users", get_request_count),
        "cache_pct_by_user": ("users", get_cache_pct),
        "spend_by_model": ("models", get_spend_usd),
        "spend_by_month": ("months", get_spend_usd),
        "daily_spend_top20": (
            F.slice(sort_array(transform("dates", with_spend_sort_key)), 1, TOP_DAYS),
            get_spend_usd,
        ),
        "requests_by_dow": ("weekdays", get_request_count),
        "requests_by_hour": ("hours", get_request_count),
    }
    return {
        "period": concat(array_min(dates), lit(" to "), array_max(dates)),
        "total_requests": get_request_count(view_totals),
        "total_spend_usd": get_spend_usd(view_totals),
        "users": col("users.item"),
        "total_tokens": view_totals["total_tokens"],
        "cache_read_tokens": view_totals["cache_read"],
        "cache_savings_usd": round_half_even(view_totals["cache_savings"], 6),
        "avg_latency_s": round_half_even(
            try_divide(view_totals["latency"], view_totals["timed"]), 2
        ),
        "failure_rate_pct": round_half_even(
            percent(view_totals["failures"], get_request_count(view_totals)), 2
        ),
        "sessions": col("sessions"),
        "reasoning_tokens": view_totals["reasoning_tokens"],
        **{
            name: map_from_arrays(
                transform(items, lambda item: item["item"]), transform(items, value_fn)
            )
            for name, (items, value_fn) in map_metrics.items()
        },
    }


def _to_string_map(**columns: Column) -> Column:
    return create_map(
        *[
            expr
            for name, column in columns.items()
            for expr in (lit(name), column.cast("string"))
        ]
    )
