"""Format conversations as training text, with turn delimiters, reversible escaping and a loss mask.

Each turn is rendered as `<s>role[INST]text[/INST]</s>`. Within a role or text, backslashes are doubled and a backslash
is inserted after the first character of each control string, so a message cannot end its turn or start another.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    encode,
    lead,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from meterline.llm.frames import let, text_or_empty
from meterline.llm.reply_trees import (
    select_best_paths,
    turns_to_reply_trees,
    split_messages,
    with_contents,
)
from meterline.operators.numbering import row_index_in_partition

CONTROL_STRINGS = TURN_START, TEXT_START, TEXT_END, TURN_END = (
    "<s>",
    "[INST]",
    "[/INST]",
    "</s>",
)
TRAINED_ROLE = "assistant"

_PATH_COLUMNS = ["conv_id", "branch", "path_score"]
# Arrow accepts a null struct only if its fields are nullable.
_SPAN_TYPE = "struct<start: bigint, length: bigint>"
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        ),
    ]
)
_TURN_PATTERN = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TEXT_START)}(.*?){re.escape(TEXT_END + TURN_END)}"


def escape(text: Column | str) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_reply_trees(
    messages: DataFrame, per_conversation: int | None = 1
) -> DataFrame:
    """Return `conv_id`, `branch`, `path_score`, `formatted` and `loss_spans` for each path from `select_best_paths`.

    Spans give the zero-based `start` and the `length`, in UTF-8 bytes, of each assistant text in `formatted`. Null
    roles and texts are treated as empty. Messages are aggregated only per path, into that path's output string; use
    `write_conversations` to avoid this aggregation. Other columns are ignored.
    """
    return _join_turns(format_turns(*split_messages(messages), per_conversation))


def format_turn_logs(turns: DataFrame) -> DataFrame:
    """Like `format_reply_trees`, but for linear logs, treated as single-branch trees; see `turns_to_reply_trees`."""
    return _join_turns(format_turns(*turns_to_reply_trees(turns)))


def format_turns(
    links: DataFrame, contents: DataFrame, per_conversation: int | None = 1
) -> DataFrame:
    """Return `conv_id`, `branch`, `path_score`, `position`, `formatted` and `loss_span` for each selected turn.

    A path's rows are emitted in order by a single task and concatenate to its full text. Turns are not aggregated,
    so this also supports conversations too long for a single string.
    """
    prefix = concat(lit(TURN_START), escape(text_or_empty("role")), lit(TEXT_START))
    suffix = TEXT_END + TURN_END
    path_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("escaped").cast("bigint")
    span = struct(
        (col("end") - length - len(suffix)).alias("start"), length.alias("length")
    )
    return (
        with_contents(select_best_paths(links, per_conversation), contents)
        .withColumns({"opening": prefix, "escaped": escape(text_or_empty())})
        .withColumn(
            "end",
            F.sum(octet_length("opening") + length + len(suffix)).over(path_window),
        )
        .select(
            *_PATH_COLUMNS,
            "position",
            concat("opening", "escaped", lit(suffix)).alias("formatted"),
            when(col("role") == TRAINED_ROLE, span).cast(_SPAN_TYPE).alias("loss_span"),
        )
    )


def sort_by_path(turns: DataFrame) -> DataFrame:
    """Sort turns by path and position, spilling to disk if needed. Adds no cost directly after `format_turns`."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "branch", "position"
    )


def write_conversations(turns: DataFrame, output_dir: str) -> None:
    """Write `format_turns` output to a new directory as JSONL, with one line per path regardless of length.

    Each line has `conv_id`, `branch`, `path_score` if present, and the ordered `turns`, each with its `formatted`
    text and optional `loss_span`. Turns are streamed to the output, so a full line is never held in memory.
    """
    is_first = col("position") == 0
    is_last = (
        lead("position")
        .over(Window.partitionBy("conv_id", "branch").orderBy("position"))
        .isNull()
    )
    json_prefix = regexp_replace(to_json(struct(*_PATH_COLUMNS)), r"\}\z", ',"turns":[')
    fragment = concat_ws(
        "",
        when(is_first & (row_index_in_partition() > 0), "\n"),
        when(is_first, json_prefix).otherwise(","),
        to_json(struct("formatted", "loss_span")),
        when(col("is_last"), "]}"),
    )
    fragments = sort_by_path(turns).withColumn("is_last", is_last).select(fragment)
    fragments.write.option("maxRecordsPerFile", 0).text(output_dir, lineSep=" ")


def _join_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("position", "formatted")))
    return turns.groupBy(*_PATH_COLUMNS).agg(
        array_join(sorted_turns["formatted"], "").alias("formatted"),
        sort_array(collect_list("loss_span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse formatted text back into an array of structs with each turn's `role` and `text`."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(
    formatted: Column | str = "formatted", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Return the concatenated, unescaped text of all loss spans."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return unescape(array_join(let(encode(formatted, "UTF-8"), extract_spans), ""))
