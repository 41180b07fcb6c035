"""Token prices estimated from billed spend, for validating list prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, sqrt

from meterline.functions.pricing import TOKENS_PER_PRICE_UNIT
from meterline.operators.least_squares import fit_least_squares, predict
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize


def fit_token_prices(requests: DataFrame, min_requests: int = 30) -> DataFrame:
    """Estimate each routed model's four prices per million tokens by least squares over its paid requests.

    Token types that a model never uses get a price of 0. `rmse` is computed in a second pass because, for a nearly
    exact fit, deriving it from the aggregated sums would leave only floating-point error.
    """
    token_counts = {
        "input": col("prompt_tokens") - col("cache_read") - col("cache_create"),
        "output": col("completion_tokens"),
        "cache_read": col("cache_read"),
        "cache_create": col("cache_create"),
    }
    paid_df = requests.filter(col("spend") > 0)
    train_df = materialize(
        paid_df.select(
            "model_raw",
            "spend",
            *[count.alias(token_type) for token_type, count in token_counts.items()],
        )
    )
    features = [col(token_type) / TOKENS_PER_PRICE_UNIT for token_type in token_counts]
    fits_df = fit_least_squares(train_df, ["model_raw"], features, col("spend"))
    prices = col("coefficients")
    error = predict(prices, features) - col("spend")
    return (
        salted_lookup_join(
            train_df,
            fits_df.filter(col("observations") >= min_requests),
            ["model_raw"],
            "inner",
        )
        .groupBy(
            "model_raw",
            col("observations").alias("requests"),
            *[
                prices[index].alias(f"{token_type}_price")
                for index, token_type in enumerate(token_counts)
            ],
        )
        .agg(sqrt(avg(error * error)).alias("rmse"))
    )
