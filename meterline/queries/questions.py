"""Usage summary and question answering over the spend logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.metrics.examples import example_facts
from meterline.metrics.filters import View
from meterline.models.language import LanguageModel
from meterline.plans import questions
from meterline.privacy.pseudonyms import open_user_map
from meterline.queries.inputs import LABELLED_REQUESTS_CTE, read_requests
from meterline.queries.time_patterns import QUARTER
from meterline.scratch import new_scratch_path
from meterline.sources.tables import read_table

FIRST_QUARTER = View(*QUARTER)


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 19 pseudonymised metrics, write them as one JSON document, and return them as rows."""
    summary = questions.summarise(_load_labelled_view(spark, data_dir, View()))
    questions.write_summary(summary, new_scratch_path(spark, "summary"))
    return summary


def _round_half_even_sql(expression: str, decimals: int) -> str:
    return f"round_even(round(({expression}) * 1e{decimals}, 6), 0) / 1e{decimals}"


_DOLLARS = _round_half_even_sql("coalesce(sum(spend), 0)", 6)
USAGE_SUMMARY_SQL = f"""{LABELLED_REQUESTS_CTE}
SELECT 'total_requests' AS metric, '' AS item, count(*)::DOUBLE AS value FROM requests
UNION ALL SELECT 'total_spend_usd', '', {_DOLLARS} FROM requests
UNION ALL SELECT 'total_tokens', '', coalesce(sum(total_tokens), 0) FROM requests
UNION ALL SELECT 'cache_read_tokens', '', coalesce(sum(cache_read), 0) FROM requests
UNION ALL SELECT 'cache_savings_usd', '', {_round_half_even_sql("coalesce(sum(cache_savings), 0)", 6)} FROM requests
UNION ALL SELECT 'reasoning_tokens', '', coalesce(sum(reasoning_tokens), 0) FROM requests
UNION ALL SELECT 'avg_latency_s', '', {_round_half_even_sql("avg(latency)", 2)} FROM requests
UNION ALL SELECT 'failure_rate_pct', '', {_round_half_even_sql("100 * avg((status = 'failure')::INT)", 2)} FROM requests
UNION ALL SELECT 'sessions', '', count(DISTINCT session_id) FROM requests
UNION ALL SELECT 'period', min(date) || ' to ' || max(date), NULL FROM requests HAVING count(*) > 0
UNION ALL SELECT 'users', user_label, NULL FROM labelled GROUP BY 2
UNION ALL SELECT 'spend_by_user', user_label, {_DOLLARS} FROM labelled GROUP BY 2
UNION ALL SELECT 'requests_by_user', user_label, count(*) FROM labelled GROUP BY 2
UNION ALL SELECT 'cache_pct_by_user', user_label,
    {_round_half_even_sql("100 * sum(cache_read) / nullif(sum(prompt_tokens), 0)", 1)} FROM labelled GROUP BY 2
UNION ALL SELECT 'spend_by_model', model, {_DOLLARS} FROM requests GROUP BY 2
UNION ALL SELECT 'spend_by_month', monthname(date), {_DOLLARS} FROM requests GROUP BY 2
UNION ALL SELECT 'requests_by_dow', dayname(date), count(*) FROM requests GROUP BY 2
UNION ALL SELECT 'requests_by_hour', hour(start_time)::VARCHAR, count(*) FROM requests GROUP BY 2
UNION ALL (
    SELECT 'daily_spend_top20', date::VARCHAR, {_DOLLARS} FROM requests
    GROUP BY date ORDER BY sum(spend) DESC, date LIMIT 20)"""


def ask_the_data(
    spark: SparkSession,
    data_dir: str,
    asked: Sequence[str] = tuple(questions.ANSWER_TEMPLATES),
    view: View = FIRST_QUARTER,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer questions about a view, defaulting to the predefined questions and Q1 2026."""
    return questions.answer_questions(
        _load_labelled_view(spark, data_dir, view), asked, model
    )


def answer_example_questions(
    spark: SparkSession, data_dir: str, view: View = FIRST_QUARTER
) -> DataFrame:
    """Return pseudonymised answers to the example questions.

    Covers the top spender, best-value model, spikes, cache trend, busiest weekday and most efficient user.
    """
    return example_facts(_load_labelled_view(spark, data_dir, view))


def _load_labelled_view(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    user_map = open_user_map(
        spark, new_scratch_path(spark, "users"), read_table(spark, data_dir, "user_map")
    )
    return questions.labelled_view(read_requests(spark, data_dir), user_map, view)
