"""Deduplicate each session's messages and index them in conversation order.

Every call resends the full history, so a session of n calls logs about n^2/2 messages. They are reduced
to first occurrences inside each scan task, before any shuffle. The reduction is associative and idempotent,
so results from separate batches of lines can be merged to get the result for the full input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    substring,
    when,
)

from meterline.functions.json_text import STRING_MARK, is_empty, member_text, unmark
from meterline.functions.labels import UNKNOWN
from meterline.functions.reuse import memoize_columns
from meterline.operators.dedupe import keep_first
from meterline.operators.numbering import number_rows
from meterline.sources.call_lines import CALL_ORDER, SESSION_KEY

# Content prefix lengths, in code points, used for storage, the deduplication key and the message id.
# These limits are part of the table definitions.
MAX_STORED_CHARS = 10_000
DEDUP_PREFIX_CHARS = 512
ID_CHARS = 256
CHARS_PER_TOKEN = 4

MESSAGE_ORDER = (*CALL_ORDER, "position")


def content_text(content: Column, max_chars: int = MAX_STORED_CHARS) -> Column:
    """Return up to `max_chars` of `content` as text. Content blocks become compact JSON; empty content becomes `''`."""
    return when(is_empty(content), "").otherwise(
        substring(member_text(content), 1, max_chars)
    )


def estimate_tokens(text: Column) -> Column:
    return greatest((length(text) / CHARS_PER_TOKEN).cast("int"), lit(1))


def message_key(message: Column) -> Column:
    """Hash the role, text prefix, tool call id and tool calls into a deduplication key.

    Without the tool fields, all assistant turns that only call tools would be treated as duplicates.
    """
    parts = [
        _role(message),
        _text_or_empty(message["tool_call_id"]),
        _text_or_empty(message["tool_calls"]),
    ]
    lengths = [octet_length(part) for part in parts]
    return sha2(
        concat_ws(
            ":", *lengths, *parts, content_text(message["content"], DEDUP_PREFIX_CHARS)
        ),
        256,
    )


def fingerprint(message: Column) -> Column:
    """Return a short hash of only the role and text prefix, comparable across sessions and with other tools."""
    role = coalesce(unmark(message["role"]), lit(""))
    return _short_hash(16, role, content_text(message["content"], DEDUP_PREFIX_CHARS))


def truncate_message(message: Column) -> Column:
    """Truncate long message content to the storage limit, without affecting the derived keys or text."""
    content = message["content"]
    truncated = concat(lit(STRING_MARK), content_text(content))
    return when(
        octet_length(content) > MAX_STORED_CHARS,
        message.withField("content", truncated),
    ).otherwise(message)


def explode_messages(calls: DataFrame, whole: bool = False) -> DataFrame:
    """Explode calls into one row per `message` with its history `position`. Truncate content unless `whole` is set."""
    messages = calls.select(
        *SESSION_KEY,
        *CALL_ORDER,
        "request_id",
        posexplode_outer("messages").alias("position", "message"),
    ).filter(col("message").isNotNull())
    return messages if whole else messages.withColumn("message", _truncated_message())


def get_first_occurrences(calls: DataFrame) -> DataFrame:
    """Return each distinct message per session, with the call and position at which it was first sent."""
    # Drop exact duplicates first, so that text is extracted and hashed only once per distinct message.
    message_variants = keep_first(
        explode_messages(calls), [*SESSION_KEY, "message"], MESSAGE_ORDER
    )
    return merge_occurrences(
        message_variants.select(
            *SESSION_KEY, *MESSAGE_ORDER, "request_id", *_message_columns()
        )
    )


def merge_occurrences(occurrences: DataFrame) -> DataFrame:
    """Deduplicate `get_first_occurrences` rows across batches, keeping the earliest occurrence of each message."""
    return keep_first(occurrences, [*SESSION_KEY, "message_key"], MESSAGE_ORDER)


def assign_turn_indexes(
    occurrences: DataFrame, is_stored: bool = False, first: Column | int = 0
) -> DataFrame:
    """Add a per-session `turn_index`, starting at `first`, and a `message_id` to `get_first_occurrences` rows."""
    turn_index = (col("turn_index") + first).cast("int")
    id_parts = (
        col("session_id"),
        turn_index,
        col("role"),
        substring("content", 1, ID_CHARS),
    )
    return number_rows(
        occurrences,
        "turn_index",
        MESSAGE_ORDER,
        SESSION_KEY,
        first=0,
        is_stored=is_stored,
    ).withColumns({"turn_index": turn_index, "message_id": _short_hash(32, *id_parts)})


def build_messages_table(turns: DataFrame) -> DataFrame:
    """Return one row per turn, with the request id and timestamp of its first occurrence."""
    return turns.select(
        "message_id",
        "session_id",
        "request_id",
        "turn_index",
        "role",
        "content",
        estimate_tokens(col("content")).alias("token_count"),
        col("start_time").alias("timestamp"),
        "date",
    )


@memoize_columns
def _truncated_message() -> Column:
    return truncate_message(col("message"))


@memoize_columns
def _message_columns() -> list[Column]:
    message = col("message")
    return [
        message_key(message).alias("message_key"),
        _role(message).alias("role"),
        content_text(message["content"]).alias("content"),
        _text_or_empty(message["tool_call_id"]).alias("tool_call_id"),
        message["tool_calls"].alias("tool_calls"),
    ]


def _role(message: Column) -> Column:
    return coalesce(unmark(message["role"]), lit(UNKNOWN))


def _text_or_empty(field: Column) -> Column:
    return when(is_empty(field), "").otherwise(unmark(field))


def _short_hash(hex_digits: int, *parts: Column) -> Column:
    return substring(sha2(concat_ws(":", *parts), 256), 1, hex_digits)
