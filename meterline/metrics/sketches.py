"""Approximate metrics from mergeable sketches, computed in a single pass with minimal shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    unix_date,
)

from meterline.metrics.cost import QUARTILES
from meterline.metrics.latency import PERCENTILES, filter_timed_requests

# The rank error of a quantile estimate is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2_000
# HyperLogLog with 2^15 registers has a standard error of about 0.6%.
HLL_LOG_REGISTERS = 15


def approx_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate latency percentiles per date and model, plus an `(all)` rollup across models for each date."""
    return (
        filter_timed_requests(requests)
        .groupingSets([("date", "model"), ("date",)], "date", "model")
        .agg(
            count("*").alias("requests"),
            *_approx_quantile_columns("latency", PERCENTILES),
        )
        .fillna({"model": "(all)"})
    )


def approx_spend_quartiles(requests: DataFrame) -> DataFrame:
    """Estimate cost quartiles of paid requests per model, along with the exact minimum and maximum."""
    return (
        requests.filter(col("spend") > 0)
        .groupBy("model")
        .agg(
            count("*").alias("requests"),
            F.min("spend").alias("min_spend"),
            *_approx_quantile_columns("spend", QUARTILES),
            F.max("spend").alias("max_spend"),
        )
    )


def approx_active_counts(requests: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per date and over a trailing window of seven calendar days."""
    id_cols = {"users": col("user_alias"), "sessions": nullif("session_id", lit(""))}
    window_7d = Window.orderBy(unix_date("date")).rangeBetween(-6, Window.currentRow)
    daily_sketches = requests.groupBy("date").agg(
        count("*").alias("requests"),
        *[
            hll_sketch_agg(id_col, HLL_LOG_REGISTERS).alias(f"{name}_seen")
            for name, id_col in id_cols.items()
        ],
    )
    return daily_sketches.select(
        "date",
        "requests",
        *[hll_sketch_estimate(f"{name}_seen").alias(name) for name in id_cols],
        *[
            hll_sketch_estimate(hll_union_agg(f"{name}_seen").over(window_7d)).alias(
                f"{name}_7d"
            )
            for name in id_cols
        ],
    )


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
