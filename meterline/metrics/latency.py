"""Latency distribution metrics. Requests without a positive latency were not timed and are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from meterline.functions.arithmetic import totals
from meterline.operators.quantiles import exact_quantiles
from meterline.scratch import materialize

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def filter_timed_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("latency") > 0)


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Return one row with the exact p50, p95 and p99 latency."""
    latencies = materialize(filter_timed_requests(requests).select("latency"))
    return exact_quantiles(latencies, "latency", PERCENTILES).withColumnRenamed(
        "count", "requests"
    )


def latency_histogram(requests: DataFrame, bins: int = 50) -> DataFrame:
    """Count requests per model in at most `bins` shared latency bins, with whole-second, right-inclusive edges."""
    # Latency is clipped, so pre-aggregating by second limits the unpartitioned window to a few hundred rows per model.
    bin_width = ceil(F.max("second").over(Window.partitionBy()) / bins).cast("int")
    zero_based_second = col("second") - 1
    return (
        filter_timed_requests(requests)
        .groupBy("model", ceil("latency").cast("int").alias("second"))
        .agg(count("*").alias("requests"))
        .withColumn("bin_width", bin_width)
        .groupBy(
            "model",
            (zero_based_second - zero_based_second % col("bin_width")).alias(
                "bin_start"
            ),
            "bin_width",
        )
        .agg(*totals("requests"))
    )
