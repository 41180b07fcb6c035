"""Data skew detection and salted joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from meterline.operators.literals import literal_rows
from meterline.operators.spread import estimated_bytes
from meterline.session import SHUFFLE_PARTITIONS_KEY

ROWS_PER_TASK = "spark.meterline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Maximum number of skewed groups to split, which bounds the metadata collected and broadcast. Any remaining
# group holds less than 1 / MAX_SPLIT_GROUPS of all rows and is processed without splitting.
MAX_SPLIT_GROUPS = 5_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def find_skewed_groups(df: DataFrame, key_cols: Sequence[str]) -> dict[int, int]:
    """Return the row counts of groups larger than `rows_per_task`, keyed by the `xxhash64` of `key_cols`.

    Hash collisions are harmless: a small group that collides with a skewed one is just split too.
    """
    counts = (
        df.groupBy(xxhash64(*key_cols))
        .count()
        .filter(col("count") > rows_per_task(df.sparkSession))
    )
    return dict(counts.orderBy(desc("count")).take(MAX_SPLIT_GROUPS))


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join `df` to `lookup`, which has one row per key, spreading hot keys across tasks.

    Rows with a hot key are salted, and the matching lookup row is replicated once per salt. Adaptive query
    execution is not enough: it does not split a skewed join whose other side was just aggregated by the join key.
    Detecting hot keys costs an extra scan of `df`, or of `keys_from`, an optional cheaper source of the same keys.
    Detection is skipped if the lookup table's files are small enough for Spark to broadcast it.
    """
    counts = (
        {}
        if _will_be_broadcast(lookup)
        else find_skewed_groups(df if keys_from is None else keys_from, join_keys)
    )
    if not counts:
        return df.join(lookup, list(join_keys), how)

    spark = df.sparkSession
    task_rows = rows_per_task(spark)
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    salt_counts = [
        (group, min(math.ceil(count / task_rows), 4 * num_partitions))
        for group, count in counts.items()
    ]
    hot_keys = broadcast(literal_rows(spark, salt_counts, "_group bigint, _salts int"))

    def add_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_group", xxhash64(*join_keys))
            .join(hot_keys, "_group", "left")
            .fillna({"_salts": 1})
        )

    # Unlike a random salt, this is stable across task retries. The partition ID spreads out duplicate rows.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), col("_salts")).alias("_salt")
    salted = add_salt_count(df).select(*df.columns, salt)
    salts = explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    return salted.join(
        add_salt_count(lookup).select(*lookup.columns, salts),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
