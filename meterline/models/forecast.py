"""Daily spend forecasting with a linear trend and day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from meterline.metrics.overview import spend_by


def spend_forecast(
    requests: DataFrame, train_from: date, train_to: date, days_ahead: int = 14
) -> DataFrame:
    """Return forecast spend (floored at 0) and actual spend for each model and day after `train_to`.

    Fits daily spend over the training period by least squares, with one intercept per weekday and a shared slope.
    This is equivalent to fitting a single slope after demeaning by weekday. Days with no requests count as 0.
    """
    if (train_to - train_from).days < 7:
        raise ValueError(
            "Training needs at least eight days: every weekday, and one of them twice."
        )
    last_day = train_to + timedelta(days=days_ahead)
    # Build a dense time series with one row per model label and calendar day.
    daily_spend_df = (
        spend_by(
            requests.filter(col("date").between(train_from, last_day)), "model", "date"
        )
        .groupBy("model")
        .agg(map_from_entries(collect_list(struct("date", "spend"))).alias("spend_on"))
        .filter(array_min(map_keys("spend_on")) <= train_to)
        .withColumn("date", explode(sequence(lit(train_from), lit(last_day))))
        .select(
            "model",
            "date",
            zeroifnull(try_element_at("spend_on", "date")).alias("actual_spend"),
        )
    )
    is_training = col("date") <= train_to
    epoch_day = unix_date("date")
    spend = col("actual_spend")
    day_offset = col("offset")
    weekday_mean = col("level")
    weekday_window = Window.partitionBy("model", weekday("date"))
    model_window = Window.partitionBy("model")
    centred_df = daily_spend_df.withColumns(
        {
            "offset": epoch_day
            - avg(when(is_training, epoch_day)).over(weekday_window),
            "level": avg(when(is_training, spend)).over(weekday_window),
        }
    )
    slope = regr_slope(when(is_training, spend - weekday_mean), day_offset).over(
        model_window
    )
    return centred_df.select(
        "model",
        "date",
        greatest(weekday_mean + slope * day_offset, lit(0.0)).alias("forecast_spend"),
        spend,
    ).filter(~is_training)
