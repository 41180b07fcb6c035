"""Map-reduce question answering over statistics too large for a single language model prompt.

Lines are split into pages and the model summarises each page as notes. The notes are paginated and summarised again
until one page remains, from which it answers. The model sees every line, and calls run in parallel on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    lit,
    sort_array,
)

from meterline.models.language import LanguageModel, RetryPolicy, with_replies
from meterline.operators.literals import literal_rows
from meterline.operators.numbering import number_rows
from meterline.scratch import materialize

LINES_PER_PAGE = 200
NOTES_PER_PAGE = 20

_ROLE = "You help a team understand its use of language models. Rely only on the statistics you are given. "
TO_ANSWER = _ROLE + (
    "Quote the figures behind each claim, and say so if they cannot settle the question. Reply in one short paragraph."
)
TO_TAKE_NOTES = _ROLE + (
    "The details are one page of many. Note in one short paragraph the names and figures on it that bear on the "
    "question, so that your notes can be combined with those on the other pages."
)


def answer_from_pages(
    questions: DataFrame,
    overview: DataFrame,
    details: DataFrame,
    model: LanguageModel,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Return an `answer` or `error` per distinct `question`, using the `line` column of `overview` and `details`.

    Each prompt contains all of `overview`, which must be short, and one page of `details`, which can be any size. If a
    page fails permanently, its question gets an error rather than a partial answer. Other questions are unaffected.
    """
    overview_text = materialize(
        overview.agg(array_join(sort_array(collect_list("line")), "\n").alias("text"))
    )
    prompt = concat_ws(
        "\n",
        lit("Overview:"),
        overview_text.scalar(),
        lit("\nDetails:"),
        "text",
        lit("\nQuestion:"),
        "question",
    )
    all_questions = questions.agg(collect_set("question")).scalar()
    padded_details = details.select("line").union(overview_text.select(lit("")))
    pages = _paginate(padded_details, [], LINES_PER_PAGE).withColumn(
        "question", explode(all_questions)
    )
    results = literal_rows(
        questions.sparkSession, [], "question string, answer string, error string"
    )
    while True:
        pages = materialize(pages)
        is_final_pass = pages.filter(col("page") > 0).isEmpty()
        replies = with_replies(
            pages, TO_ANSWER if is_final_pass else TO_TAKE_NOTES, prompt, model, retries
        )
        if is_final_pass:
            return results.union(replies.select(*results.columns))
        failed_questions = (
            replies.dropna(subset="error")
            .groupBy("question")
            .agg(F.min("error").alias("error"))
        )
        results = results.unionByName(failed_questions, allowMissingColumns=True)
        notes = replies.join(failed_questions, "question", "anti").select(
            "question", col("answer").alias("line")
        )
        pages = _paginate(notes, ["question"], NOTES_PER_PAGE)


def _paginate(lines: DataFrame, within: list[str], page_size: int) -> DataFrame:
    numbered = number_rows(lines, "number", ["line"], within, first=0)
    return numbered.groupBy(
        *within, floor(col("number") / page_size).alias("page")
    ).agg(array_join(sort_array(collect_list("line")), "\n").alias("text"))
