"""Summary facts that answer common questions about a set of requests."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, weekday

from meterline.functions.times import day_name
from meterline.metrics.cache import cache_daily
from meterline.metrics.cost import model_value
from meterline.metrics.users import spend_spikes, user_leaderboard


def example_facts(requests: DataFrame) -> DataFrame:
    """Return rows of `question`, `subject`, `day` and `value`, omitting questions with no matching data.

    There is one row each for the top spender, the model with the most output per dollar, the weekday with the most
    requests and the most efficient user. Spending spikes and the cache hit rate are reported per day.
    `requests` is scanned several times, so pass a materialized table.
    """
    leaderboard = user_leaderboard(requests)
    most_efficient = (
        leaderboard.dropna(subset="efficiency")
        .orderBy(desc("efficiency"), "rank")
        .limit(1)
    )
    busiest_day = (
        requests.groupBy(weekday("date").alias("weekday"))
        .count()
        .orderBy(desc("count"), "weekday")
        .limit(1)
    )
    user = col("user_alias")
    is_top_ranked = col("rank") == 1
    facts = [
        _to_fact_rows("top_spender", leaderboard.filter(is_top_ranked), user, "spend"),
        _to_fact_rows(
            "best_value_model",
            model_value(requests).filter(is_top_ranked),
            col("model"),
            "output_per_dollar",
        ),
        _to_fact_rows("spending_spikes", spend_spikes(requests), user, "ratio"),
        _to_fact_rows("cache_trend", cache_daily(requests), lit(""), "cache_pct"),
        _to_fact_rows("busiest_day", busiest_day, day_name(col("weekday")), "count"),
        _to_fact_rows("most_efficient", most_efficient, user, "efficiency"),
    ]
    return reduce(DataFrame.union, facts)


def _to_fact_rows(
    question: str, df: DataFrame, subject: Column, value_col: str
) -> DataFrame:
    day = col("date").cast("string") if "date" in df.columns else lit("")
    columns = [lit(question), subject, day, col(value_col).cast("double")]
    return df.select(*columns).toDF("question", "subject", "day", "value")
