"""Check that every query with an equivalent SQL statement returns the same rows as DuckDB."""

import pytest

from meterline.queries.catalogue import QUERIES, equivalent_sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if equivalent_sql(name)])
def test_query_matches_equivalent_sql(result, any_data_dir, name):
    assert_same_rows(result, run_sql(equivalent_sql(name), any_data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "anonymize_spend_logs",
        "filter_domains",
        "latency_percentiles",
        "session_kpis",
        "spend_box_by_model",
        "user_leaderboard",
    ],
)
def test_result_is_unchanged_when_groups_span_partitions(
    spark, small_data_dir, tiny_tasks, name
):
    assert_same_rows(
        QUERIES[name](spark, small_data_dir),
        run_sql(equivalent_sql(name), small_data_dir),
    )
