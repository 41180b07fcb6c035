"""Find the highest-scoring root-to-leaf paths in reply trees using iterative self-joins (pointer jumping).

A message has a `conv_id`, a `message_id`, the `parent_id` it replies to, a `role`, a `text` and a `score`. Each
self-join doubles the distance covered towards the root, so a thread of depth `d` takes about `log2(d)` joins. The
joins shuffle only a few numeric columns per message and no text. The pointers from each pass are then reused to list
the ancestors of the selected leaves, so the remaining paths are scored but never expanded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    first,
    inline,
    length,
    lit,
    nanvl,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from meterline.llm.frames import filter_by_ids, hash_join_key, text_or_empty
from meterline.operators.numbering import number_rows
from meterline.operators.skew import find_skewed_groups
from meterline.scratch import materialize

_MESSAGE_KEY_COLUMNS = ["conv_id", "message_id"]
_CONTENT_KEY_COLUMNS = ["conv_id", "content_key"]


def turns_to_reply_trees(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert linear logs of `conv_id`, `turn`, `role` and `text` to trees where each row replies to the previous one.

    Returns links and contents; see `split_messages`. Every row with a `conv_id` becomes a message, including
    duplicates. Null turns sort last, and ties are broken by role and then text.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Include text in the sort only for conversations that have tied turns.
    tied_conv_ids = materialize(
        turns.groupBy("conv_id", "turn")
        .count()
        .filter(col("count") > 1)
        .select("conv_id")
    )
    keyed_turns = turns.withColumn("content_key", _content_key())
    without_ties = filter_by_ids(
        keyed_turns.withColumn("text", lit("")), tied_conv_ids, "anti"
    )
    sort_input = without_ties.union(filter_by_ids(keyed_turns, tied_conv_ids, "semi"))
    numbered = number_rows(
        sort_input,
        "message_id",
        [asc_nulls_last("turn"), "role", "text"],
        within=["conv_id"],
    )
    parent_id = (col("message_id") - 1).alias("parent_id")
    null_score = lit(None).cast("double").alias("score")
    return numbered.select(
        *_MESSAGE_KEY_COLUMNS, parent_id, null_score, "content_key"
    ), _select_contents(turns)


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into parent links with a `content_key`, and a lookup table from that key to `role` and `text`."""
    return messages.select(
        *_MESSAGE_KEY_COLUMNS, "parent_id", "score", _content_key()
    ), _select_contents(messages)


def select_best_paths(
    links: DataFrame, paths_per_conversation: int | None = 1
) -> DataFrame:
    """Select the messages on each conversation's top-ranked paths, or on all paths if `paths_per_conversation` is None.

    Returns `conv_id`, `branch` (1 is the best), `path_score`, `position` (zero-based), `message_id` and `content_key`.
    A path's score is the mean over its scored messages. Unscored paths rank last, and ties favour the longer path,
    then the smaller leaf id. A message with a missing parent is treated as a root. Messages with a null in either id,
    and those in or descended from a cycle, are excluded. Rows with the same ids are deduplicated by highest score.
    """
    row = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        "parent_id",
        "content_key",
    )
    by_message = links.dropna(subset=_MESSAGE_KEY_COLUMNS).groupBy(
        *_MESSAGE_KEY_COLUMNS
    )
    links = materialize(
        by_message.agg(F.max(row).alias("row")).select(*_MESSAGE_KEY_COLUMNS, "row.*")
    )

    path_totals, pointers = _accumulate_to_root(links)
    leaves = _rank_leaves(links, path_totals)
    if paths_per_conversation is not None:
        leaves = leaves.filter(col("branch") <= paths_per_conversation)
    return (
        _list_ancestors(leaves, pointers)
        .join(links, _MESSAGE_KEY_COLUMNS)
        .select(
            "conv_id", "branch", "path_score", "position", "message_id", "content_key"
        )
    )


def with_contents(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Add `role` and `text` to the output of `select_best_paths`. The result is partitioned by conversation.

    Texts are matched to paths in a sort that can spill to disk, so ordering them needs no second shuffle. Trees too
    large for one task are first filtered to the messages on their selected paths, by a semi join spread across tasks.
    """
    if skewed_hashes := find_skewed_groups(contents, ["conv_id"]):
        paths = materialize(paths)
        is_skewed = xxhash64("conv_id").isin(*skewed_hashes)
        selected = (
            contents.filter(is_skewed)
            .dropDuplicates(_CONTENT_KEY_COLUMNS)
            .join(paths, _CONTENT_KEY_COLUMNS, "semi")
        )
        contents = contents.filter(~is_skewed).unionByName(selected)
    content_window = (
        Window.partitionBy(*_CONTENT_KEY_COLUMNS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        paths.unionByName(contents, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumns(
            {name: first(name).over(content_window) for name in ("role", "text")}
        )
        .filter(col("position").isNotNull())
    )


def _content_key() -> Column:
    role = text_or_empty("role")
    return hash_join_key(concat_ws(":", length(role), role, text_or_empty())).alias(
        "content_key"
    )


def _select_contents(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", _content_key(), "role", "text")


def _accumulate_to_root(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path totals up to its root and, for each pass `k`, pointers to ancestors `2 ** k` levels up."""
    parents = links.select(
        "conv_id",
        col("message_id").alias("parent_id"),
        col("message_id").alias("above"),
    )
    segments = links.join(parents, ["conv_id", "parent_id"], "left").select(
        *_MESSAGE_KEY_COLUMNS,
        "above",
        lit(1).cast("bigint").alias("length"),
        col("score").isNotNull().cast("bigint").alias("scored"),
        coalesce("score", lit(0.0)).alias("total"),
    )
    completed, pointers = segments.limit(0), []
    while True:
        segments = materialize(segments)
        pending = segments.filter(col("above").isNotNull())
        completed = completed.unionByName(segments.filter(col("above").isNull()))
        # If no message reaches a root in a pass, all remaining messages are in or below a cycle.
        pending_count, segment_count = segments.agg(count("above"), count("*")).first()
        if pending_count in (0, segment_count):
            return completed, pointers
        pointers.append(pending.select(*_MESSAGE_KEY_COLUMNS, "above"))
        ancestor_segments = completed.unionByName(pending).select(
            "conv_id",
            col("message_id").alias("above"),
            struct("above", "length", "scored", "total").alias("upper"),
        )
        sums = [
            (col(name) + col("upper")[name]).alias(name)
            for name in ("length", "scored", "total")
        ]
        segments = pending.join(ancestor_segments, ["conv_id", "above"]).select(
            *_MESSAGE_KEY_COLUMNS, "upper.above", *sums
        )


def _rank_leaves(links: DataFrame, path_totals: DataFrame) -> DataFrame:
    parent_ids = links.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc_nulls_last("path_score"), desc("length"), "message_id"
    )
    return (
        path_totals.join(parent_ids, _MESSAGE_KEY_COLUMNS, "anti")
        .withColumn("path_score", try_divide("total", "scored"))
        .withColumn("branch", row_number().over(rank_window))
    )


def _list_ancestors(leaves: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Expand leaves into paths by binary lifting. Each distance has a unique binary form, so no ancestor repeats."""
    path_columns = ["conv_id", "branch", "path_score"]
    paths = leaves.select(
        *path_columns, "message_id", (col("length") - 1).alias("position")
    )
    for level, pointer in reversed(list(enumerate(pointers))):
        ancestor = struct(
            col("above").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        nodes = array(struct("message_id", "position"), ancestor)
        paths = (
            paths.join(pointer, _MESSAGE_KEY_COLUMNS, "left")
            .select(*path_columns, inline(nodes))
            .dropna(subset="message_id")
        )
    return paths
