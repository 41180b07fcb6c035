"""Exact quantiles that, unlike the built-in `percentile`, avoid buffering a large group in a single task.

A histogram identifies the few buckets containing the target ranks, and only the values in those are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log2,
    percentile,
    sign,
    when,
    zeroifnull,
)

from meterline.operators.numbering import running_total
from meterline.operators.skew import rows_per_task
from meterline.scratch import materialize

# Each bucket has a relative width of 0.7%. The range of a double bounds the bucket count; about 1,000 is typical.
BUCKETS_PER_DOUBLING = 100
_BELOW_SMALLEST_EXPONENT = -1_075


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null `count` and one quantile column per named probability for each `by` group.

    The quantile for probability p is linearly interpolated at position p * (count - 1) of the sorted values.
    Values must be finite and the `by` columns non-null. Intended for a few large groups. `df` is scanned
    several times, so pass a stored or materialized table.
    """
    values = df.select(*by, col(value_col).alias("value")).filter(
        col("value").isNotNull()
    )
    if df.count() <= rows_per_task(df.sparkSession):
        percentiles = percentile("value", list(probabilities.values()))
        quantiles = [
            percentiles[index].alias(name) for index, name in enumerate(probabilities)
        ]
        return values.groupBy(*by).agg(count("*").alias("count"), *quantiles)

    bucketed = values.withColumn("bucket", _bucket(col("value")))
    bucket_keys = [*by, "bucket"]
    candidates = bucketed.join(
        _find_quantile_buckets(bucketed, probabilities, by), bucket_keys
    )
    value_counts = candidates.groupBy(*bucket_keys, "count", "before", "value").agg(
        count("*").alias("copies")
    )
    ranked = running_total(value_counts, ["value"], within=bucket_keys, weight="copies")
    quantiles = [
        _interpolate(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*by).agg(
        zeroifnull(F.max("count")).alias("count"), *quantiles
    )


def _bucket(value: Column) -> Column:
    """Map a value to an order-preserving bucket index on a signed logarithmic scale."""
    log_magnitude = log2(F.abs(value)) - _BELOW_SMALLEST_EXPONENT
    return zeroifnull(floor(sign(value) * log_magnitude * BUCKETS_PER_DOUBLING))


def _find_quantile_buckets(
    bucketed: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return the buckets bracketing each quantile position, with their rank offset (`before`) and group `count`."""
    group_window = Window.partitionBy(*by)
    size, offset = col("size"), col("before")
    positions = array(*map(_position, probabilities.values()))
    return materialize(
        bucketed.groupBy(*by, "bucket")
        .agg(count("*").alias("size"))
        .withColumn("before", F.sum(size).over(group_window.orderBy("bucket")) - size)
        .withColumn("count", F.sum(size).over(group_window))
        .filter(
            exists(
                positions,
                lambda position: (position > offset - 1) & (position < offset + size),
            )
        )
    )


def _position(probability: float) -> Column:
    return (col("count") - 1) * probability


def _interpolate(probability: float) -> Column:
    position = _position(probability)
    cumulative_count = col("before") + col("running_total")
    lower = F.min(when(cumulative_count > floor(position), col("value")))
    upper = F.min(when(cumulative_count > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
