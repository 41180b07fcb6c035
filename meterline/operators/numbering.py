"""Row numbers and running totals that avoid sorting a large group in a single task.

A window function processes each group in one task, or the whole table if the window is unpartitioned. These
operators check group sizes first. Groups that fit in a task use a regular window. Larger groups are
range-partitioned, summed within each partition, and offset using a table with about one row per partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from meterline.operators.skew import find_skewed_groups, rows_per_task
from meterline.scratch import materialize

# Together with the number of skewed groups, this bounds the size of the broadcast offsets table.
MAX_RANGES = 50_000


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    first: int = 1,
    is_stored: bool = False,
) -> DataFrame:
    """Add a BIGINT column `output_col` with consecutive row numbers for each `within` group.

    `order_by` must be unique within a group. `df` is materialized eagerly unless `is_stored` is set.
    """
    numbered = running_total(df, order_by, within, is_stored=is_stored)
    return numbered.select(
        *df.columns, (col("running_total") + (first - 1)).alias(output_col)
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` (1 per row by default) within each group."""
    df = df if is_stored else materialize(df)
    row_count = df.count()
    if row_count <= rows_per_task(df.sparkSession):
        return _running_total_by_window(df, order_by, within, weight)
    if not within:
        return _running_total_by_ranges(df, order_by, within, weight, row_count)

    skewed_counts = find_skewed_groups(df, within)
    if not skewed_counts:
        return _running_total_by_window(df, order_by, within, weight)
    is_skewed = xxhash64(*within).isin(*skewed_counts)
    return _running_total_by_window(
        df.filter(~is_skewed), order_by, within, weight
    ).unionByName(
        _running_total_by_ranges(
            df.filter(is_skewed), order_by, within, weight, sum(skewed_counts.values())
        )
    )


def _running_total_by_window(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    weight: str | None,
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    total_expr = F.sum(weight) if weight else row_number()
    return df.withColumn("running_total", total_expr.over(window).cast("bigint"))


def _running_total_by_ranges(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    weight: str | None,
    row_count: int,
) -> DataFrame:
    spark = df.sparkSession
    n_ranges = min(
        MAX_RANGES,
        max(
            math.ceil(row_count / rows_per_task(spark)),
            spark.sparkContext.defaultParallelism,
        ),
    )
    # Range boundaries are non-deterministic, so materialize the partitioned data before reading it twice.
    partitioned = materialize(
        df.repartitionByRange(n_ranges, *within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_piece", struct(spark_partition_id().alias("_range"), *within))
        .withColumn("_place", monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*[col("_piece")[name] for name in within])
    offsets = materialize(
        partitioned.groupBy("_piece")
        .agg(
            F.sum(weight or lit(1)).alias("_amount"),
            F.min("_place").alias("_first_place"),
        )
        .withColumn(
            "_before",
            F.sum("_amount").over(group_window.orderBy("_piece._range"))
            - col("_amount"),
        )
    )
    if weight:
        local_total = F.sum(weight).over(Window.partitionBy("_piece").orderBy("_place"))
    else:
        local_total = col("_place") - col("_first_place") + 1
    return partitioned.join(broadcast(offsets), "_piece", "left").select(
        *df.columns, (col("_before") + local_total).alias("running_total")
    )
