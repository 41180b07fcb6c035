"""Export full, pseudonymised conversations in the chat format used for fine-tuning.

IDs are pseudonymised, but message content is exported verbatim and may still contain PII.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from meterline.concurrency import run_concurrently
from meterline.conversations.messages import (
    content_text,
    get_first_occurrences,
    assign_turn_indexes,
)
from meterline.conversations.sessions import build_sessions_table
from meterline.functions.labels import UNKNOWN
from meterline.operators.dedupe import keep_first
from meterline.operators.numbering import row_index_in_partition
from meterline.operators.skew import salted_lookup_join
from meterline.privacy.pseudonyms import (
    SESSION,
    USER,
    UserMap,
    build_label_map,
    with_labels,
)
from meterline.scratch import materialize
from meterline.sources.call_lines import CALL_ORDER, SESSION_KEY, parse_calls

_CONVERSATION_KEY = (SESSION.label, "date")


def export_conversations(
    lines: DataFrame, export_dir: str, users: UserMap, run_time: datetime
) -> DataFrame:
    """Write each session that has an ID and messages as JSONL to a new directory; return one row per exported turn.

    The reply to a session's last call appears in no message history, so it is appended as the final turn. Unlabelled
    users are added to `users`, which must be stored separately from the export.
    """
    spark = lines.sparkSession
    has_session_id = col("session_id") != UNKNOWN
    calls, turns = run_concurrently(
        spark,
        lambda: materialize(
            parse_calls(lines, run_time, ["reply"])
            .filter(has_session_id)
            .drop("identities")
        ),
        lambda: assign_turn_indexes(
            get_first_occurrences(
                parse_calls(lines, run_time, ["messages"]).filter(has_session_id)
            )
        ),
    )
    sessions = materialize(
        build_sessions_table(calls, turns)
        .filter(col("total_messages") > 0)
        .withColumnRenamed("user_id", USER.raw)
    )
    user_labels, session_labels = run_concurrently(
        spark,
        lambda: users.extend(sessions),
        lambda: build_label_map(sessions, SESSION),
    )
    labelled_sessions = with_labels(
        sessions, {USER: user_labels, SESSION: session_labels}
    )
    history = turns.select(*SESSION_KEY, "turn_index", "role", "content")
    all_turns = history.unionByName(_final_replies(calls), allowMissingColumns=True)
    exported_turns = materialize(
        salted_lookup_join(all_turns, labelled_sessions, SESSION_KEY, "inner")
        .withColumn(
            "turn_index", coalesce("turn_index", col("total_messages").cast("int"))
        )
        .select(
            SESSION.label, "date", "turn_index", USER.label, "model", "role", "content"
        )
    )
    write_chat_lines(exported_turns, export_dir)
    return exported_turns


def write_chat_lines(turns: DataFrame, export_dir: str) -> None:
    """Write one JSON line per conversation, of any length, with its `messages` in order.

    To avoid holding a full line in memory, each turn is serialised as a JSON fragment. The fragments are ordered by a
    sort that can spill to disk, then written with a space instead of a newline as the record separator.
    """
    turn_index = col("turn_index")
    empty_messages = array().cast("array<string>").alias("messages")
    json_prefix = regexp_replace(
        to_json(struct(*_CONVERSATION_KEY, USER.label, "model", empty_messages)),
        r"\]\}\z",
        "",
    )
    fragment = concat(
        when(turn_index == 0, json_prefix).otherwise(","),
        to_json(struct("role", "content")),
    )
    message_fragments = turns.select(
        *_CONVERSATION_KEY, turn_index, fragment.alias("fragment")
    )
    closing_fragments = turns.filter(turn_index == 0).select(
        *_CONVERSATION_KEY, lit(None), lit("]}")
    )
    line_break = when(
        (row_index_in_partition() > 0) & (turn_index == 0), "\n"
    ).otherwise("")
    (
        message_fragments.union(closing_fragments)
        .repartition(*_CONVERSATION_KEY)
        .sortWithinPartitions(*_CONVERSATION_KEY, turn_index.asc_nulls_last())
        .select(concat(line_break, "fragment"))
        .write.option("maxRecordsPerFile", 0)
        .text(export_dir, lineSep=" ")
    )


def _final_replies(calls: DataFrame) -> DataFrame:
    last_calls = keep_first(calls, SESSION_KEY, [desc(name) for name in CALL_ORDER])
    return last_calls.filter(col("reply").isNotNull()).select(
        *SESSION_KEY,
        lit("assistant").alias("role"),
        content_text(col("reply.content")).alias("content")
    )
