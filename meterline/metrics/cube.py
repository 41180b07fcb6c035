"""Pre-aggregate the request table into a cube of additive measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from meterline.functions.arithmetic import total, totals
from meterline.sources.request_table import TOKEN_COLUMNS

DIMENSIONS = ("date", "hour", "user_alias", "model", "status")


def usage_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests by `DIMENSIONS`, which include every column that a `View` filters on.

    Measures keep their column names, so a metric that only sums spend or tokens can run on the cube instead.
    """
    return requests.groupBy(*DIMENSIONS).agg(
        count("*").alias("requests"),
        *totals("spend", *TOKEN_COLUMNS, "cache_savings", "spend_haiku"),
        total("latency").alias("latency_sum"),
        count("latency").alias("latency_count"),
    )
