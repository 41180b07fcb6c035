"""User segmentation by usage pattern, such as office hours, other time zones, weekends or automation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, var_pop, weekday, zeroifnull

from meterline.functions.labels import UNKNOWN
from meterline.functions.times import SATURDAY
from meterline.operators.kmeans import refine_clusters
from meterline.operators.numbering import number_rows
from meterline.scratch import materialize


def user_segments(
    requests: DataFrame,
    num_segments: int = 4,
    min_requests: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign users a `segment` based on their shares of weekend, early (0-7 UTC) and midday (8-15 UTC) requests.

    Users with fewer than `min_requests` requests are excluded. k-means is initialized with equal-sized buckets along
    the highest-variance feature, and stops when no user is closer to another centroid by more than `tolerance`.
    """
    hour = col("hour")
    feature_conditions = {
        "weekend_share": weekday("date") >= SATURDAY,
        "early_share": hour < 8,
        "midday_share": hour.between(8, 15),
    }
    row_count = count("*")
    users_df = materialize(
        requests.filter(col("user_alias") != UNKNOWN)
        .groupBy("user_alias")
        .agg(
            row_count.alias("requests"),
            *[
                (count_if(condition) / row_count).alias(name)
                for name, condition in feature_conditions.items()
            ]
        )
        .filter(col("requests") >= min_requests)
    )
    stats = users_df.agg(
        row_count.alias("users"),
        *[zeroifnull(var_pop(name)).alias(name) for name in feature_conditions]
    ).first()
    max_variance_feature = max(feature_conditions, key=lambda name: stats[name])
    ranked_df = number_rows(
        users_df, "place", [max_variance_feature, "user_alias"], first=0
    )
    bucket_size, remainder = divmod(stats["users"], num_segments)
    bucket_starts = [
        index * bucket_size + min(index, remainder) for index in range(num_segments)
    ]
    initial_segment = sum(
        (col("place") >= start).cast("int") for start in bucket_starts
    )
    return users_df.withColumn(
        "segment",
        refine_clusters(
            ranked_df,
            list(feature_conditions),
            initial_segment,
            num_segments,
            tolerance,
        ),
    )
