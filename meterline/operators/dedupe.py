"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row per key according to `order_by`.

    Spark plans a filter on `row_number() = 1` as a window group limit that also runs before the shuffle, so each
    task emits one row per key however many duplicates it reads, and column pruning still applies. Sorting by a
    hash of the key first keeps the sort's 8-byte prefix comparison effective when IDs share a common prefix.
    """
    window = Window.partitionBy("_key_hash", *key_cols).orderBy(*order_by)
    return (
        df.withColumn("_key_hash", xxhash64(*key_cols))
        .withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_key_hash", "_rank")
    )
