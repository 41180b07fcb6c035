"""Latency prediction per routed model: a fixed startup delay plus a time per completion token."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from meterline.functions.arithmetic import clip
from meterline.operators.least_squares import fit_least_squares, predict
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.request_table import MAX_LATENCY_SECONDS

# A two-coefficient fit explains twice the noise variance by chance. A route's correction is weighted by the
# fraction of its explained sum of squares that exceeds this multiple of the noise variance.
NOISE_GAIN_THRESHOLD = 6
# Prior weight, in requests, given to the model label's variance when estimating a route's noise variance.
LABEL_VARIANCE_REQUESTS = 10
# Latency variance is assumed to be proportional to the completion token count plus this offset.
VARIANCE_FLOOR_TOKENS = 100


def predict_latency(requests: DataFrame, cutoff: date) -> DataFrame:
    """Train on requests before `cutoff` and compute `predicted_latency` for those on or after it.

    Only successful requests with unclipped latency are included. A model label can span providers with very
    different speeds, so each route adds a correction to its label's regression. The correction shrinks towards zero
    for routes with few requests or little deviation from the label. Labels without a fit use the global mean.
    """
    latency = col("latency")
    tokens = col("completion_tokens")
    valid_df = requests.filter(
        (col("status") == "success") & (latency > 0) & (latency < MAX_LATENCY_SECONDS)
    )
    samples_df = materialize(
        valid_df.select("request_id", "date", "model", "model_raw", tokens, latency)
    )
    train_df = samples_df.filter(col("date") < cutoff)
    # Small enough to broadcast: one row per model label.
    label_fits_df = broadcast(materialize(_fit_label_regressions(train_df)))
    route_corrections_df = _fit_route_corrections(train_df.join(label_fits_df, "model"))
    correction = zeroifnull(col("trust") * _linear_prediction("correction"))
    prediction = coalesce(
        _linear_prediction("label_line") + correction,
        train_df.agg(avg(latency)).scalar(),
        lit(0.0),
    )
    return (
        salted_lookup_join(
            samples_df.filter(col("date") >= cutoff),
            materialize(route_corrections_df),
            ["model_raw"],
        )
        .join(label_fits_df, "model", "left")
        .select(
            "request_id",
            "model",
            latency,
            clip(prediction, 0.0, MAX_LATENCY_SECONDS).alias("predicted_latency"),
        )
    )


def _linear_prediction(coefficients_col: str) -> Column:
    return predict(col(coefficients_col), [lit(1), col("completion_tokens")])


def _fit_label_regressions(train_df: DataFrame) -> DataFrame:
    """Estimate intercept, slope and residual variance per label. Labels need varying token counts to be identifiable."""
    fits_df = _fit_weighted_regression(train_df, ["model"], col("latency")).filter(
        col("lengths_vary")
    )
    variance = col("unexplained") / greatest(col("observations") - 2, lit(1))
    return fits_df.select(
        "model",
        col("coefficients").alias("label_line"),
        variance.alias("label_variance"),
    )


def _fit_route_corrections(train_df: DataFrame) -> DataFrame:
    """Fit a regression to each route's residuals, with a positive-part shrinkage factor (`trust`) from 0 to 1."""
    fits_df = _fit_weighted_regression(
        train_df,
        ["model_raw", "label_variance"],
        col("latency") - _linear_prediction("label_line"),
    )
    pooled_sum_squares = (
        col("unexplained") + col("label_variance") * LABEL_VARIANCE_REQUESTS
    )
    variance = pooled_sum_squares / (
        greatest(col("observations") - 2, lit(0)) + LABEL_VARIANCE_REQUESTS
    )
    shrinkage_factor = when(
        col("explained") > variance * NOISE_GAIN_THRESHOLD,
        1 - variance * NOISE_GAIN_THRESHOLD / col("explained"),
    )
    return fits_df.select(
        "model_raw",
        col("coefficients").alias("correction"),
        zeroifnull(shrinkage_factor).alias("trust"),
    )


def _fit_weighted_regression(
    train_df: DataFrame, group_cols: list[str], target_seconds: Column
) -> DataFrame:
    """Fit weighted least squares per group and add the explained and residual sums of squares.

    Longer completions have higher variance, so they get less weight.
    """
    tokens = col("completion_tokens")
    sqrt_weight = 1 / sqrt(greatest(tokens, lit(0)) + VARIANCE_FLOOR_TOKENS)
    features = [sqrt_weight, tokens * sqrt_weight]
    target = target_seconds * sqrt_weight
    agg_exprs = [
        array(*[F.sum(feature * target) for feature in features]).alias("products"),
        F.sum(target * target).alias("squares"),
        (F.min(tokens) < F.max(tokens)).alias("lengths_vary"),
    ]
    explained_sum_squares = predict(
        col("coefficients"), [col("products")[0], col("products")[1]]
    )
    return fit_least_squares(
        train_df, group_cols, features, target, *agg_exprs
    ).withColumns(
        {
            "explained": explained_sum_squares,
            "unexplained": greatest(col("squares") - explained_sum_squares, lit(0.0)),
        }
    )
