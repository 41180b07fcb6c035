"""Repartitioning for inputs that are small on disk but expensive to parse."""

from pyspark.sql import DataFrame

# Spark's minimum split size for a scan task. Less input than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from input file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_for_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by the unique key `key_cols` if the scan would leave most cores idle.

    Logs compress by 10x or more, so Spark packs a day of logs into very few tasks. Large inputs already have
    enough splits and are returned unchanged, which avoids shuffling raw text at scale.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Check the size estimate first, because getting the partition count executes any shuffle in the plan.
    if (
        estimated_bytes(df) >= num_cores * MIN_SPLIT_BYTES
        or df.rdd.getNumPartitions() * 2 >= num_cores
    ):
        return df
    return df.repartition(num_cores, *key_cols)
