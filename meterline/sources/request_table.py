"""The request table: one row per LLM call, with the same schema for every log format.

Source columns: `request_id`, `session_id` (empty if missing), `user_alias`, `team`, `model_raw`, `status`,
`spend`, `start_time`, `end_time` and the `TOKEN_COLUMNS`. `with_derived_columns` adds the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, weekday

from meterline.functions.arithmetic import clip
from meterline.functions.labels import model_label
from meterline.functions.pricing import LIST_PRICES, PriceList
from meterline.functions.reuse import memoize_columns
from meterline.functions.times import (
    day_name,
    month_name,
    seconds_between,
    utc_date,
    utc_hour,
)

MAX_LATENCY_SECONDS = 300.0

TOKEN_COLUMNS = (
    "total_tokens",
    "prompt_tokens",
    "completion_tokens",
    "cache_read",
    "cache_create",
    "reasoning_tokens",
)

# All columns except the three identifiers, which are either raw or replaced by labels.
_MEASURES = """
    team string, model_raw string, model string, status string, spend double, start_time timestamp,
    end_time timestamp, date date, hour int, dow string, month string, latency double, total_tokens bigint,
    prompt_tokens bigint, completion_tokens bigint, cache_read bigint, cache_create bigint,
    reasoning_tokens bigint, cache_savings double, spend_haiku double"""
REQUEST_SCHEMA = f"request_id string, session_id string, user_alias string, {_MEASURES}"
LABELLED_REQUEST_SCHEMA = (
    f"request_label string, session_label string, user_label string, {_MEASURES}"
)


def with_derived_columns(
    requests_df: DataFrame, prices: PriceList = LIST_PRICES
) -> DataFrame:
    """Add UTC date parts of `start_time`, clipped latency, the model label, cache savings and Haiku-priced spend."""
    return requests_df.withColumns(_derived_columns(prices))


def drop_derived_columns(requests_df: DataFrame) -> DataFrame:
    """Drop the derived columns to reduce shuffle and storage costs."""
    return requests_df.drop(*_derived_columns(LIST_PRICES))


@memoize_columns
def _derived_columns(prices: PriceList) -> dict[str, Column]:
    start_time = col("start_time")
    date = utc_date(start_time)
    model = model_label(col("model_raw"))
    return {
        "date": date,
        "hour": utc_hour(start_time),
        "dow": day_name(weekday(date)),
        "month": month_name(date),
        "latency": clip(
            seconds_between(start_time, col("end_time")), 0.0, MAX_LATENCY_SECONDS
        ),
        "model": model,
        "cache_savings": prices.cache_savings(model, col("cache_read")),
        "spend_haiku": prices.haiku_spend(
            col("prompt_tokens"), col("completion_tokens")
        ),
    }
