"""Build the pseudonymised usage summary and answer natural-language questions from it.

The language model sees only pseudonymised statistics, never a request or a real identity.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    explode,
    lit,
    printf,
    regr_slope,
    sort_array,
    struct,
    trim,
    unix_date,
    when,
)

from meterline.concurrency import run_concurrently
from meterline.metrics.examples import example_facts
from meterline.metrics.filters import View
from meterline.metrics.summary import (
    PER_USER_METRICS,
    SUMMARY_COLUMNS,
    SUMMARY_SHAPES,
    usage_summary,
)
from meterline.models.language import LanguageModel, RetryPolicy
from meterline.operators.literals import literal_rows
from meterline.plans.paged_answers import answer_from_pages
from meterline.privacy.pseudonyms import USER, UserMap, with_labels
from meterline.scratch import materialize
from meterline.sinks.json_document import write_json_document

SUMMARY_FILE = "usage_summary.json"
NO_REQUESTS_MESSAGE = "The view holds no requests."

# Metrics with one row per user or per day, which may not fit in a single prompt.
_DETAIL_METRICS = (*PER_USER_METRICS, "spending_spikes", "cache_trend")


class AnswerTemplate(NamedTuple):
    """A template describing the highest-valued row of a `metric`, or the lowest if `sign` is -1.

    `sentence` is a printf format taking that row's item, day and value, then the metric's row count and daily slope.
    """

    metric: str
    sentence: str
    sign: int = 1
    without_rows: str = "The statistics do not tell."


# Common questions that can be answered from the statistics without a language model.
ANSWER_TEMPLATES = {
    "Which user has the highest spend?": AnswerTemplate(
        "top_spender", "%1$s spent $%3$,.2f."
    ),
    "Which model gives the most for its price?": AnswerTemplate(
        "best_value_model", "%1$s: %3$,.0f tokens per dollar."
    ),
    "Did anyone's spend jump?": AnswerTemplate(
        "spending_spikes",
        "Yes, %4$,d times; most that of %1$s on %2$s, to %3$,.1f times the usual.",
        1,
        "No.",
    ),
    "How is the cache rate developing?": AnswerTemplate(
        "cache_trend",
        "By %5$+.2f points a day over %4$,d days; it peaked at %3$.1f%% on %2$s.",
    ),
    "Which weekday has the most requests?": AnswerTemplate(
        "busiest_day", "%1$s, with %3$,.0f requests."
    ),
    "Who works most efficiently?": AnswerTemplate(
        "most_efficient", "%1$s, with a score of %3$.1f out of 100."
    ),
    "Who has the worst cache rate?": AnswerTemplate(
        "cache_pct_by_user", "%1$s, with %3$.1f%%.", -1
    ),
    "Which model costs us most?": AnswerTemplate("spend_by_model", "%1$s: $%3$,.2f."),
    "On which date did spend peak?": AnswerTemplate(
        "daily_spend_top20", "On %1$s, at $%3$,.2f."
    ),
    "How often do requests fail?": AnswerTemplate(
        "failure_rate_pct", "%3$.2f%% of the requests failed."
    ),
    "What does the prompt cache save?": AnswerTemplate(
        "cache_savings_usd", "It saved $%3$,.2f."
    ),
}


def labelled_view(
    requests: DataFrame, users: UserMap, view: View = View()
) -> DataFrame:
    """Materialize the requests matching `view`. Both the view and the result identify users by their labels."""
    requests = materialize(
        requests.select("start_time", "completion_tokens", *SUMMARY_COLUMNS)
    )
    labelled = with_labels(requests, {USER: users.extend(requests)}).withColumn(
        USER.raw, col(USER.label)
    )
    return materialize(view.of(labelled).drop(USER.label))


def summarise(requests: DataFrame) -> DataFrame:
    """Return the materialized `usage_summary` of a `labelled_view`."""
    return materialize(usage_summary(requests))


def write_summary(summary: DataFrame, output_dir: str) -> None:
    """Write the summary rows as one JSON document to a new `SUMMARY_FILE` in `output_dir`."""
    write_json_document(summary, SUMMARY_SHAPES, f"{output_dir}/{SUMMARY_FILE}")


def answer_questions(
    requests: DataFrame,
    questions: Sequence[str],
    model: LanguageModel | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Answer questions about a `labelled_view`, returning each `question` with its `position`, `answer` and source.

    If a model is given, it sees the full summary and all `example_facts` page by page, and `answered_by` is `model`.
    Otherwise only questions in `ANSWER_TEMPLATES` are answered, and their `answered_by` is `summary`. A question for
    which the model fails after retries has an `error` instead.
    """
    spark = requests.sparkSession
    summary, facts = run_concurrently(
        spark, lambda: summarise(requests), lambda: materialize(example_facts(requests))
    )
    statistics = facts.toDF("metric", "item", "day", "value").unionByName(
        summary.withColumn("day", lit(""))
    )
    questions_df = literal_rows(
        spark, list(enumerate(questions, 1)), "position int, question string"
    )
    if model:
        is_detail = col("metric").isin(*_DETAIL_METRICS)
        overview, details = (
            _format_metric_lines(statistics.filter(condition))
            for condition in (~is_detail, is_detail)
        )
        answers = answer_from_pages(questions_df, overview, details, model, retries)
    else:
        answers = _render_template_answers(statistics).withColumn(
            "error", lit(None).cast("string")
        )
    attributed_answers = answers.withColumn(
        "answered_by", when(col("error").isNull(), "model" if model else "summary")
    )
    return questions_df.join(attributed_answers, "question", "left").select(
        "position", "question", "answer", "answered_by", "error"
    )


def _format_metric_lines(statistics: DataFrame) -> DataFrame:
    """Format all metrics for each item and day as a single `line`."""
    metrics_text = array_join(
        sort_array(collect_list(concat_ws("=", "metric", "value"))), ", "
    )
    return statistics.groupBy("item", "day").agg(
        trim(concat_ws(" ", "item", "day", metrics_text)).alias("line")
    )


def _render_template_answers(statistics: DataFrame) -> DataFrame:
    value = col("value")
    is_empty = F.max(when(col("metric") == "total_requests", value)) == 0

    def render_answer(template: AnswerTemplate) -> Column:
        has_metric_value = (col("metric") == template.metric) & value.isNotNull()
        top_row = F.min(
            when(
                has_metric_value,
                struct((value * -template.sign).alias("order"), "item", "day", "value"),
            )
        )
        trend = regr_slope(
            when(has_metric_value, value), unix_date(col("day").try_cast("date"))
        )
        format_args = [
            top_row["item"],
            top_row["day"],
            top_row["value"],
            count_if(has_metric_value),
            coalesce(trend, lit(0.0)),
        ]
        sentence = printf(lit(template.sentence), *format_args)
        return (
            when(is_empty, NO_REQUESTS_MESSAGE)
            .when(top_row.isNull(), template.without_rows)
            .otherwise(sentence)
        )

    map_args = [
        expr
        for question, template in ANSWER_TEMPLATES.items()
        for expr in (lit(question), render_answer(template))
    ]
    return statistics.agg(create_map(*map_args).alias("all")).select(
        explode("all").alias("question", "answer")
    )
