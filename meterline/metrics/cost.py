"""Spend by user, team, model and month, and estimated savings from switching to a cheaper model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    inline,
    lit,
    make_date,
    row_number,
    struct,
    when,
)

from meterline.functions.arithmetic import (
    sum_money,
    percent,
    percent_or_zero,
    round_float_noise,
    total,
    totals,
)
from meterline.functions.labels import HAIKU, is_failure
from meterline.functions.times import month_name
from meterline.metrics.overview import spend_by
from meterline.operators.quantiles import exact_quantiles
from meterline.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Box plot whiskers extend up to this many interquartile ranges beyond Q1 and Q3.
WHISKER_IQR_MULTIPLIER = 1.5
# Lower bound on spend, to avoid division by zero in per-dollar ratios.
MIN_SPEND = 1e-9


def per_dollar(amount: Column, spend: Column) -> Column:
    return amount / greatest(spend, lit(MIN_SPEND))


def top_model() -> Column:
    """Return an aggregate expression for the `model` with the highest `spend`, breaking ties by name."""
    return F.min(struct(-round_float_noise(col("spend")), "model"))["model"].alias(
        "top_model"
    )


def cost_treemap(requests: DataFrame) -> DataFrame:
    """Return positive spend per user and model, plus a subtotal row per user.

    `colour_value` is the spend-weighted mean of a node's leaves, so a user's colour reflects their largest tiles.
    """
    spend = col("spend")
    return (
        spend_by(requests, "user_alias", "model")
        .filter(spend > 0)
        .groupingSets([("user_alias", "model"), ("user_alias",)], "user_alias", "model")
        .agg(
            when(grouping("model") == 1, "user").otherwise("model").alias("level"),
            *totals("spend"),
            (F.sum(spend * spend) / F.sum(spend)).alias("colour_value"),
        )
        .fillna({"model": "(all)"})
    )


def spend_box_by_model(requests: DataFrame) -> DataFrame:
    """Compute exact box plot statistics for the cost of paid requests, per model."""
    spend, is_inlier = col("spend"), col("inside")
    return (
        _with_box_plot_stats(requests.select("model", "spend"))
        .groupBy("model", col("count").alias("requests"), *QUARTILES)
        .agg(
            F.min(when(is_inlier, spend)).alias("lower_fence"),
            F.max(when(is_inlier, spend)).alias("upper_fence"),
            count_if(~is_inlier).alias("outliers"),
            F.max(spend).alias("max_spend"),
        )
    )


def spend_outliers(requests: DataFrame) -> DataFrame:
    """Return paid requests whose spend is outside their model's whisker limits, along with those limits."""
    columns = ("request_id", "date", "user_alias", "model", "spend")
    return (
        _with_box_plot_stats(requests.select(*columns))
        .filter(~col("inside"))
        .select(*columns, "lower_limit", "upper_limit")
    )


def _with_box_plot_stats(requests: DataFrame) -> DataFrame:
    """Return paid requests with their model's quartiles and whisker limits, and an `inside` flag for non-outliers."""
    paid_requests = materialize(requests.filter(col("spend") > 0))
    whisker_length = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    limits = {
        "lower_limit": col("q1") - whisker_length,
        "upper_limit": col("q3") + whisker_length,
    }
    # Safe to broadcast: there is only one row per model label.
    quartiles = broadcast(
        exact_quantiles(paid_requests, "spend", QUARTILES, by=["model"])
    )
    return paid_requests.join(quartiles, "model").withColumns(
        {**limits, "inside": col("spend").between(*limits.values())}
    )


def monthly_burn(requests: DataFrame, months: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Sum spend for each calendar month in `months` across all years. Use `spend_by_period` to separate years."""
    monthly_totals = [
        struct(
            lit(month).alias("month_no"),
            sum_money(when(F.month("date") == month, col("spend"))).alias("spend"),
        )
        for month in months
    ]
    label = month_name(make_date(lit(2000), "month_no", lit(1))).alias("month")
    return (
        requests.agg(array(*monthly_totals).alias("bars"))
        .select(inline("bars"))
        .select(label, "month_no", "spend")
    )


def what_if_cheapest(requests: DataFrame) -> DataFrame:
    """Return one row comparing actual spend on non-Haiku requests with their cost on Haiku, including the savings."""
    actual_spend = total("spend")
    haiku_spend = total("spend_haiku")
    savings = actual_spend - haiku_spend
    return requests.filter(col("model") != HAIKU).agg(
        actual_spend.alias("actual_spend"),
        haiku_spend.alias("haiku_spend"),
        savings.alias("savings"),
        percent_or_zero(savings, actual_spend).alias("savings_pct"),
        (savings / 2).alias("half_migration_savings"),
    )


def model_value(requests: DataFrame) -> DataFrame:
    """Rank models by output tokens per dollar, and report their cost, latency and failure rate."""
    request_count = count("*")
    spend = total("spend")
    model_stats = requests.groupBy("model").agg(
        request_count.alias("requests"),
        spend.alias("spend"),
        (spend / request_count).alias("cost_per_req"),
        per_dollar(F.sum("completion_tokens"), spend).alias("output_per_dollar"),
        avg("latency").alias("avg_latency"),
        percent(count_if(is_failure()), request_count).alias("failure_rate"),
    )
    # The unpartitioned window is safe: there is only one row per model label.
    rank = row_number().over(Window.orderBy(desc("output_per_dollar"), "model"))
    return model_stats.select("model", rank.alias("rank"), *model_stats.columns[1:])


def team_spend(requests: DataFrame) -> DataFrame:
    """Return spend per team. Requests are attributed to their logged team, so a user may count in several teams."""
    # Aggregate by (team, model) and (team, user) in one pass. The per-user rows have a null model.
    subtotals = materialize(
        requests.groupingSets(
            [("team", "model"), ("team", "user_alias")], "team", "model", "user_alias"
        ).agg(*totals("spend", "total_tokens"), count("*").alias("requests"))
    )
    model_totals = subtotals.filter(col("model").isNotNull())
    user_counts = subtotals.groupBy("team").agg(count("user_alias").alias("users"))
    share = percent(col("spend"), model_totals.agg(F.sum("spend")).scalar())
    return (
        model_totals.groupBy("team")
        .agg(*totals("spend", "requests", "total_tokens"), top_model())
        .join(user_counts, "team")
        .select(
            "team",
            "spend",
            "requests",
            "users",
            "total_tokens",
            share.alias("share_pct"),
            "top_model",
        )
    )
