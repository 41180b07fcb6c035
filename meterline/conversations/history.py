"""Measure how much conversation history clients resend. Inputs are calls with a `messages` column."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.conversations.messages import (
    MESSAGE_ORDER,
    content_text,
    estimate_tokens,
    fingerprint,
    message_key,
    explode_messages,
    truncate_message,
)
from meterline.functions.arithmetic import percent_or_zero, total, totals
from meterline.operators.numbering import number_rows
from meterline.sources.call_lines import SESSION_KEY

# A frequent-items sketch of this size has a count error below 0.03% of the total message count.
TRACKED_MESSAGES = 12_000
# Per-task sketches are first merged in this many groups, so that a single task does not merge them all.
MERGE_GROUPS = 256


def message_fingerprints(calls: DataFrame) -> DataFrame:
    """Deduplicate each session's messages by role and text only, and count how often each was sent."""
    deduplicated = (
        _group_identical_messages(explode_messages(calls))
        .groupBy(fingerprint(col("message")).alias("fingerprint"), *SESSION_KEY)
        .agg(F.min("first").alias("first"), F.sum("copies").alias("times_sent"))
    )
    return number_rows(
        deduplicated, "turn_index", ["first"], within=SESSION_KEY, first=0
    ).select(
        *SESSION_KEY,
        "fingerprint",
        col("turn_index").cast("int"),
        "first.request_id",
        "times_sent",
    )


def history_redundancy(calls: DataFrame) -> DataFrame:
    """Compare total and deduplicated token counts per session, alongside prompt cache reads."""
    # Count call-level metrics only on each call's first row, to aggregate calls and messages in a single pass.
    is_first_row = zeroifnull("position") == 0
    sent = calls.select("*", posexplode_outer("messages").alias("position", "message"))
    message_variants = _group_identical_messages(
        sent.withColumn("message", truncate_message(col("message"))),
        count_if(is_first_row).alias("requests"),
        F.sum(when(is_first_row, col("cache_read_tokens"))).alias("cache_read_tokens"),
    )
    message = col("message")
    copies = col("copies")
    has_message = message.isNotNull()
    message_stats = (
        message_variants.withColumn(
            "tokens",
            when(has_message, estimate_tokens(content_text(message["content"]))),
        )
        .groupBy(
            when(has_message, message_key(message)).alias("message_key"), *SESSION_KEY
        )
        .agg(
            *totals("requests", "cache_read_tokens"),
            F.sum(when(has_message, copies)).alias("messages_sent"),
            F.sum(col("tokens") * copies).alias("tokens_sent"),
            min_by("tokens", "first").alias("tokens_kept"),
        )
    )
    sent = total("tokens_sent")
    deduplicated_tokens = total("tokens_kept")
    return message_stats.groupBy(*SESSION_KEY).agg(
        *totals("requests", "messages_sent", "tokens_sent"),
        count("message_key").alias("messages_kept"),
        deduplicated_tokens.alias("tokens_kept"),
        percent_or_zero(sent - deduplicated_tokens, sent).alias("resent_pct"),
        *totals("cache_read_tokens"),
    )


def most_resent_messages(calls: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find the best caching candidates: messages that make up roughly `min_share` or more of all messages sent."""
    top_k = math.ceil(2 / min_share)
    return (
        explode_messages(calls)
        .select(
            fingerprint(col("message")).alias("fingerprint"),
            spark_partition_id().alias("task"),
        )
        .groupBy(col("task") % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(fingerprint, {TRACKED_MESSAGES})").alias(
                "sketch"
            ),
            count("*").alias("total_sent"),
        )
        # Group by a constant key because `approx_top_k_combine` fails on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_MESSAGES})").alias("sketch"),
            *totals("total_sent"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_sent")
        .toDF("fingerprint", "times_sent", "total_sent")
        .filter(col("times_sent") >= col("total_sent") * min_share)
    )


def _group_identical_messages(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Group exact duplicate messages per session, so that text is extracted and hashed once per distinct message."""
    first_occurrence = F.min(struct(*MESSAGE_ORDER, "request_id")).alias("first")
    # The hash is the first grouping key because this is a sort-based aggregation and numeric keys sort fastest.
    return messages.groupBy(
        xxhash64(*SESSION_KEY, "message"), *SESSION_KEY, "message"
    ).agg(first_occurrence, count("*").alias("copies"), *aggregates)
