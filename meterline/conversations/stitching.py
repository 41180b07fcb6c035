"""Reconstruct conversations from calls without a session id by matching message history prefixes.

A call's parent is the call by the same user whose history is the longest proper prefix of its own. Its ancestors
are therefore exactly the logged histories that are prefixes of its own. The root is the shortest ancestor and
the depth is the ancestor count, so a single join on prefix hashes finds both at any depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from meterline.conversations.messages import message_key
from meterline.functions.json_text import with_pushdown_barrier
from meterline.functions.labels import UNKNOWN
from meterline.operators.dedupe import keep_first
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize
from meterline.sources.call_lines import CALL_ORDER

_CALL_KEY = ["blob_path", "line_no"]
_ROOT_KEY = ["root_blob_path", "root_line_no"]


def stitch_conversations(calls: DataFrame) -> DataFrame:
    """Return the root call, depth and conversation size for each call without a session.

    When several calls have the same history, only the earliest can be an ancestor.
    """
    keys = transform(array_compact("messages"), message_key)
    histories = materialize(
        calls.filter(col("session_id") == UNKNOWN)
        .select(
            *CALL_ORDER,
            "user_id",
            with_pushdown_barrier(coalesce(keys, array())).alias("keys"),
        )
        .select(
            *CALL_ORDER,
            with_pushdown_barrier(
                arrays_zip(_prefix_hashes(0), _prefix_hashes(1))
            ).alias("prefixes"),
        )
        .withColumns(
            {
                "history": try_element_at("prefixes", lit(-1)),
                "history_length": size("prefixes"),
            }
        )
    )
    ancestors = materialize(
        keep_first(
            histories.filter(col("history_length") > 0), ["history"], CALL_ORDER
        ).select(
            col("history").alias("prefix"),
            struct("history_length", *_CALL_KEY).alias("ancestor"),
        )
    )
    proper_prefixes = F.slice(
        "prefixes", 1, greatest(col("history_length") - 1, lit(0))
    )
    root = F.min("ancestor")
    prefixes = histories.select(
        *_CALL_KEY, "history_length", explode_outer(proper_prefixes).alias("prefix")
    )
    call_roots = materialize(
        salted_lookup_join(prefixes, ancestors, ["prefix"])
        .groupBy(*_CALL_KEY, "history_length")
        .agg(
            *[
                coalesce(root[name], col(name)).alias(root_name)
                for name, root_name in zip(_CALL_KEY, _ROOT_KEY)
            ],
            count("ancestor").cast("int").alias("depth"),
        )
    )
    sizes = call_roots.groupBy(*_ROOT_KEY).agg(count("*").alias("conversation_size"))
    return salted_lookup_join(call_roots, sizes, _ROOT_KEY).select(
        *call_roots.columns, "conversation_size"
    )


def _prefix_hashes(seed: int) -> Column:
    """Return a 64-bit hash of the user and the history prefix ending at each of a call's message `keys`.

    This is a prefix XOR scan over one hash per message and position. Each pass over the array doubles the stride.
    """

    def apply_scan_step(hashes: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            hashes, lambda x, i: x.bitwiseXOR(coalesce(get(hashes, i - stride), lit(0)))
        )

    message_hashes = transform(
        "keys", lambda key, position: xxhash64(lit(seed), "user_id", position, key)
    )
    return aggregate(
        sequence(lit(0), log2(size("keys") + 1).cast("int")),
        message_hashes,
        apply_scan_step,
    )
