"""Datasets for every tab of the usage dashboard, computed for one filtered view."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterline.concurrency import run_concurrently
from meterline.metrics import (
    cache,
    cost,
    latency,
    overview,
    sessions,
    time_patterns,
    users,
)
from meterline.metrics.cube import usage_cube
from meterline.metrics.filters import View, filter_domains, view_info
from meterline.privacy.pseudonyms import REQUEST, SESSION, USER, labels_as_identifiers
from meterline.scratch import materialize, scratch_scope
from meterline.sinks.reports import new_report_path, write_tables

# Panels that consist of a single row of numeric metrics.
HEADLINE_PANELS = (
    "overview_kpis",
    "what_if_cheapest",
    "session_kpis",
    "latency_percentiles",
    "cache_banner",
)


@dataclass(frozen=True)
class Report:
    """A published report's output folder and headline metrics, as rows of `panel`, `metric` and `value`."""

    folder: str
    headlines: DataFrame


@scratch_scope()
def publish_dashboard(
    labelled_requests: DataFrame, reports_dir: str, view: View = View()
) -> Report:
    """Write each panel for `view` of a pseudonymised request table to `<tab>/<panel>` in a new folder.

    The `headlines` table is written last and marks the report as complete. User filters in `view` must be labels.
    """
    spark = labelled_requests.sparkSession
    folder = new_report_path(reports_dir)
    builders = _panel_builders(labels_as_identifiers(labelled_requests), view)
    tables = write_tables(
        spark,
        folder,
        {name: partial(_with_label_columns, fn) for name, fn in builders.items()},
    )
    tables_by_panel = {name.split("/")[1]: table for name, table in tables.items()}
    headlines = reduce(
        DataFrame.union,
        [_unpivot_headlines(name, tables_by_panel[name]) for name in HEADLINE_PANELS],
    )
    return Report(
        folder,
        write_tables(spark, folder, {"headlines": lambda: headlines})["headlines"],
    )


def _panel_builders(
    all_requests: DataFrame, view: View
) -> dict[str, Callable[[], DataFrame]]:
    requests = view.of(all_requests)
    cube, session_stats = run_concurrently(
        all_requests.sparkSession,
        lambda: materialize(usage_cube(requests)),
        lambda: materialize(sessions.session_stats(requests)),
    )
    # Panels that only sum spend or tokens read the pre-aggregated cube instead of individual requests.
    return {
        "filters/filter_domains": partial(filter_domains, all_requests),
        "filters/view_info": partial(view_info, all_requests, {"selected": view}),
        "sessions/session_kpis": partial(sessions.session_kpis, session_stats),
        "sessions/session_turns_histogram": partial(
            sessions.session_turns_histogram, session_stats
        ),
        "sessions/session_cost_length": partial(
            sessions.session_cost_length, session_stats
        ),
        "sessions/latency_percentiles": partial(latency.latency_percentiles, requests),
        "sessions/latency_histogram": partial(latency.latency_histogram, requests),
        "users/user_leaderboard": partial(users.user_leaderboard, requests),
        "users/user_insight": partial(users.user_insight, requests),
        "users/user_daily_spend": partial(users.user_daily_spend, cube),
        "users/user_model_mix": partial(users.user_model_mix, cube),
        "users/user_token_mix": partial(users.user_token_mix, cube),
        "cost/spend_box_by_model": partial(cost.spend_box_by_model, requests),
        "cost/spend_outliers": partial(cost.spend_outliers, requests),
        "cost/cost_treemap": partial(cost.cost_treemap, cube),
        "cost/monthly_burn": partial(cost.monthly_burn, cube),
        "cost/what_if_cheapest": partial(cost.what_if_cheapest, cube),
        "overview/overview_kpis": partial(overview.overview_kpis, requests),
        "overview/spend_by_user": partial(overview.spend_by_user, cube),
        "overview/daily_spend_trend": partial(overview.daily_spend_trend, cube),
        "overview/daily_spend_peak": partial(overview.daily_spend_peak, cube),
        "overview/spend_by_model": partial(overview.spend_by_model, cube),
        "overview/daily_requests_by_status": partial(
            overview.daily_requests_by_status, requests
        ),
        "cache/cache_by_user": partial(cache.cache_by_user, cube),
        "cache/cache_banner": partial(cache.cache_banner, cube),
        "cache/cache_daily": partial(cache.cache_daily, cube),
        "cache/cache_best_worst": partial(cache.cache_best_worst, cube),
        "cache/reasoning_daily": partial(cache.reasoning_daily, requests),
        "time/spend_calendar": partial(
            time_patterns.calendar_days, cube, *view.date_range()
        ),
        "time/hourly_by_model": partial(time_patterns.hourly_by_model, cube),
        "time/peak_hour": partial(time_patterns.peak_hour, cube),
        "time/dow_pattern": partial(time_patterns.dow_pattern, cube),
        "time/weekend_share": partial(time_patterns.weekend_share, cube),
        "time/weekly_spend_volume": partial(
            time_patterns.weekly_spend_volume, requests
        ),
    }


def _with_label_columns(panel: Callable[[], DataFrame]) -> DataFrame:
    return panel().withColumnsRenamed(
        {id_type.raw: id_type.label for id_type in (USER, SESSION, REQUEST)}
    )


def _unpivot_headlines(name: str, panel: DataFrame) -> DataFrame:
    metrics = panel.select(
        lit(name).alias("panel"),
        *[col(metric).cast("double") for metric in panel.columns]
    )
    return metrics.unpivot("panel", panel.columns, "metric", "value")
