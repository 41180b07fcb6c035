"""Spend patterns over time. Times are UTC, and window functions run only on small, calendar-level aggregates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    extract,
    format_string,
    inline,
    lag,
    lead,
    lit,
    make_interval,
    sequence,
    struct,
    trunc,
    weekofyear,
    when,
    zeroifnull,
)

from meterline.functions.arithmetic import sum_money, percent, round_float_noise, totals
from meterline.functions.times import SATURDAY, day_name
from meterline.metrics.overview import spend_by
from meterline.scratch import materialize

# A weekend share of spend above this percentage suggests scheduled jobs rather than interactive use.
AUTOMATED_WEEKEND_PCT = 20


def spend_calendar(requests: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Pivot daily spend into a heat map with one row per weekday (Monday = 0) and one `wNN` column per ISO week.

    Days with no requests, and out-of-range days in the first and last week, are filled with 0.
    """
    first_monday = first_day - timedelta(days=first_day.weekday())
    week_starts = [
        first_monday + timedelta(days=offset)
        for offset in range(0, (last_day - first_monday).days + 1, 7)
    ]
    week_labels = [
        f"w{week_start.isocalendar().week:02d}" for week_start in week_starts
    ]
    if not week_labels or len(set(week_labels)) < len(week_labels):
        raise ValueError(
            f"{first_day} to {last_day} is empty or holds an ISO week number twice."
        )
    weekdays_df = requests.sparkSession.range(7, numPartitions=1).select(
        col("id").cast("int").alias("weekday")
    )
    daily_spend_df = spend_by(
        requests.filter(col("date").between(first_day, last_day)), "date"
    ).select(
        F.weekday("date").alias("weekday"),
        format_string("w%02d", weekofyear("date")).alias("week"),
        "spend",
    )
    return (
        daily_spend_df.unionByName(weekdays_df, allowMissingColumns=True)
        .groupBy("weekday")
        .pivot("week", week_labels)
        .sum("spend")
        .fillna(0.0)
    )


def calendar_days(
    requests: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return the heat map in long format: ISO year, week, weekday and spend for each date.

    The date range can be any length and defaults to that of `requests`. Days with no requests have 0 spend.
    """
    start_date = coalesce(lit(first_day), F.min("date"))
    end_date = coalesce(lit(last_day), F.max("date"))
    daily_spend_df = materialize(spend_by(requests, "date"))
    date_range_df = daily_spend_df.agg(
        when(start_date <= end_date, sequence(start_date, end_date)).alias("days")
    )
    return (
        date_range_df.select(explode("days").alias("date"))
        .join(daily_spend_df, "date", "left")
        .select(
            "date",
            extract(lit("yearofweek"), "date").alias("iso_year"),
            weekofyear("date").alias("week"),
            F.weekday("date").alias("weekday"),
            zeroifnull("spend").alias("spend"),
        )
    )


def hourly_by_model(requests: DataFrame) -> DataFrame:
    """Aggregate spend by hour of day and model."""
    return spend_by(requests, "hour", "model")


def peak_hour(requests: DataFrame) -> DataFrame:
    """Return one row with the highest-spend hour of day, breaking ties by earliest hour."""
    peak = F.min(struct(-round_float_noise(col("spend")), "hour", "spend"))
    return spend_by(requests, "hour").agg(
        peak["hour"].alias("hour"), peak["spend"].alias("spend")
    )


def dow_pattern(requests: DataFrame) -> DataFrame:
    """Aggregate spend by day of week; `weekday` is 0 for Monday."""
    weekday = F.weekday("date")
    return requests.groupBy(
        weekday.alias("weekday"), day_name(weekday).alias("dow")
    ).agg(*totals("spend"))


def weekend_share(requests: DataFrame) -> DataFrame:
    """Return one row with the highest-spend day of week, the weekend share of spend and the usage class."""
    spend = col("spend")
    weekend_pct = percent(
        sum_money(when(col("weekday") >= SATURDAY, spend)), sum_money(spend)
    )
    return dow_pattern(requests).agg(
        F.min(struct(-round_float_noise(spend), "weekday", "dow"))["dow"].alias(
            "busiest_day"
        ),
        weekend_pct.alias("weekend_pct"),
        when(round_float_noise(weekend_pct) > AUTOMATED_WEEKEND_PCT, "automated")
        .otherwise("business-hours")
        .alias("usage_class"),
    )


def weekly_spend_volume(requests: DataFrame) -> DataFrame:
    """Aggregate spend and request count by ISO week number, across all years."""
    return requests.groupBy(weekofyear("date").alias("week_num")).agg(
        *totals("spend"), count("*").alias("requests")
    )


def spend_by_period(requests: DataFrame) -> DataFrame:
    """Return monthly and weekly spend with period-over-period change, filling gaps with 0."""
    period_starts = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("active"))
        for grain in ("month", "week")
    ]
    active_start = col("active")
    next_active_start = lead(active_start).over(
        Window.partitionBy("grain").orderBy(active_start)
    )
    interval = when(col("grain") == "month", make_interval(months=lit(1))).otherwise(
        make_interval(weeks=lit(1))
    )
    is_active = col("period_start") == active_start
    previous_spend = lag("spend").over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    return (
        requests.select(inline(array(*period_starts)), "spend")
        .groupBy("grain", "active")
        .agg(*totals("spend"), count("*").alias("requests"))
        # Fill gaps by generating the empty periods between each active period and the next.
        .withColumn("until", coalesce(date_sub(next_active_start, 1), active_start))
        .withColumn("period_start", explode(sequence(active_start, "until", interval)))
        .select(
            "grain",
            "period_start",
            *[
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in ("spend", "requests")
            ],
        )
        .withColumn(
            "change_pct", percent(col("spend") - previous_spend, previous_spend)
        )
    )
