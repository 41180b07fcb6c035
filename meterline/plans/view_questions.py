"""Ask a language model the same question about each user and each model, using their usage summaries as context."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, printf, replace, when

from meterline.filesystem import StoragePath
from meterline.metrics.view_summaries import SCOPES, view_summaries
from meterline.models.language import LanguageModel, RetryPolicy, with_replies
from meterline.scratch import scratch_scope

DEFAULT_QUESTION = "What is unusual about this {scope}?"

INSTRUCTIONS = (
    "You review how a team uses language models, one slice of its usage at a time. Work only from the summary that "
    "you are given. Write prose of under 180 words, and cite the summary's numbers for each point that you make."
)


@scratch_scope()
def ask_about_each_view(
    requests: DataFrame,
    model: LanguageModel,
    output_dir: str,
    question: str = DEFAULT_QUESTION,
    scopes: Mapping[str, str] = SCOPES,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Write the `view_summaries` of a `labelled_view`, with the model's replies, to a new directory and return them.

    `{scope}` in the question is replaced with the view type. `status` is `answered`, with the `answer`, or `failed`,
    with the last `error` once retries are exhausted. The model receives labels and statistics, never raw ids.
    """
    spark = requests.sparkSession
    if not StoragePath(spark, output_dir).is_empty():
        raise FileExistsError(output_dir)
    rendered_question = replace(lit(question), lit("{scope}"), col("scope"))
    prompt = printf(
        lit("Usage summary of the %s %s:\n%s\n\n%s"),
        "scope",
        "subject",
        "summary",
        rendered_question,
    )
    summaries = view_summaries(requests, scopes)
    status = when(col("error").isNull(), "answered").otherwise("failed").alias("status")
    replies = with_replies(summaries, INSTRUCTIONS, prompt, model, retries)
    answers = replies.select(*summaries.columns, status, "answer", "error")
    answers.write.mode("append").parquet(output_dir)
    return spark.read.schema(answers.schema).parquet(output_dir)
