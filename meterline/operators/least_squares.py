"""Per-group ordinary least squares regression in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    lit,
    transform,
    when,
    zip_with,
)

# A feature is dropped if the preceding features leave at most this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[Column],
    target: Column,
    *aggregates: Column
) -> DataFrame:
    """Fit a linear regression per group, returning `observations`, `coefficients` and any extra `aggregates`.

    Only the sums of products for the normal equations are shuffled, so group sizes do not matter. Features that
    are all zero or collinear within a group get a coefficient of 0. Add a constant feature to fit an intercept.
    """
    columns = [column.cast("double") for column in (*features, target)]
    equations = array(
        *[
            array(*[F.sum(feature * column) for column in columns])
            for feature in columns[:-1]
        ]
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("observations"), equations.alias("equations"), *aggregates
        )
        .withColumn("coefficients", _solve(col("equations"), len(features)))
        .drop("equations")
    )


def predict(coefficients: Column, features: Sequence[Column]) -> Column:
    return sum(coefficients[index] * feature for index, feature in enumerate(features))


def _solve(equations: Column, num_unknowns: int) -> Column:
    """Solve by Gauss-Jordan elimination. The system is positive semi-definite, so no row swaps are needed."""

    def eliminate(matrix: Column, pivot_index: Column) -> Column:
        pivot = matrix[pivot_index][pivot_index]
        is_independent = (
            pivot > equations[pivot_index][pivot_index] * COLLINEARITY_TOLERANCE
        )
        pivot_row = transform(
            matrix[pivot_index],
            lambda value: when(is_independent, value / pivot).otherwise(0.0),
        )
        return transform(
            matrix,
            lambda row, index: when(index == pivot_index, pivot_row).otherwise(
                zip_with(
                    row,
                    pivot_row,
                    lambda value, pivot_row_value: value
                    - row[pivot_index] * pivot_row_value,
                )
            ),
        )

    reduced = aggregate(
        lit(list(range(num_unknowns))),
        equations.cast("array<array<double>>"),
        eliminate,
    )
    return transform(reduced, lambda row: row[num_unknowns])
