"""Exact de-duplication in two passes over a Bloom filter, with built-in functions only.

The first pass counts the SHA-256 of every text into a blocked counting Bloom filter and keeps the counters that
were hit twice. The second tests each row against those. A row that misses one of its counters is certainly
unique and passes straight through; only the others are shuffled and grouped by their digest.

The filter is folded to at most `filter_words` 64-bit words, which bounds what is broadcast. The default keeps
false positives near 1% up to 20 million repeated texts. Beyond that more unique rows take the shuffle, and the
result is the same.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    max_by,
    pmod,
    sha2,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from meterline.llm.frames import text_or_empty
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize

FILTER_WORDS = 1 << 22

# A block is one BIGINT with a lane of 4-bit counters for each hash function, so `sum` adds blocks up.
LANES = 3
COUNTERS_PER_LANE = 5
COUNTER_BITS = 4
BLOCKS_PER_ROW = 4

_LANE_BITS = COUNTERS_PER_LANE * COUNTER_BITS
_LOWEST_BITS = sum(1 << bit for bit in range(0, LANES * _LANE_BITS, COUNTER_BITS))


def mark_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """For every row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared as they are, with null equal to empty. Of equal texts the largest `doc_id` stays, and a null
    id only if there is no other. A repeated row counts in `group_size` and is reported each time. Other columns
    are ignored. The texts are read once and never shuffled.
    """
    hashed = materialize(docs.select("doc_id", _digest()))
    unique, suspects = split_by_bloom_filter(hashed, filter_words)
    groups = suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    return alone.unionByName(
        salted_lookup_join(suspects, materialize(groups), ["text_sha256"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """One whole row per distinct text: the one that `mark_exact_copies` keeps, or any one of those that tie."""
    unique, suspects = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), _digest()), filter_words
    )
    survivors = suspects.groupBy("text_sha256").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique.unionByName(survivors).select("row.*")


def split_by_bloom_filter(
    hashed: DataFrame, filter_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose `text_sha256` is certainly unique, and those where it may repeat. Neither is shuffled."""
    block = pmod(xxhash64("text_sha256"), lit(BLOCKS_PER_ROW * max(1, hashed.count())))
    counted = hashed.groupBy(block.alias("block")).agg(
        try_sum(_counter_increments()).alias("counters"), count("*").alias("rows")
    )

    # A flag needs one of its counter's bits, so a word of the filter holds the flags of several blocks.
    def word(number: Column) -> Column:
        return (floor(number / COUNTER_BITS) % filter_words).alias("word")

    def in_word(flags: Column, number: Column) -> Column:
        return _shift_left(flags, number % COUNTER_BITS)

    repeated = materialize(
        counted.select("block", _duplicate_flags().alias("flags"))
        .filter(_all_lanes_set(col("flags")))
        .groupBy(word(col("block")))
        .agg(bit_or(in_word(col("flags"), col("block"))).alias("flags"))
    )
    probed = hashed.select("*", word(block)).join(broadcast(repeated), "word", "left")
    own_flags = in_word(_counter_increments(), block)
    may_repeat = col("flags").bitwiseAND(own_flags).eqNullSafe(own_flags)
    return probed.filter(~may_repeat).select(*hashed.columns), probed.filter(
        may_repeat
    ).select(*hashed.columns)


def _digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), bits.cast("int"))


def _counter_increments() -> Column:
    """A block with 1 in the counter that the digest picks in each lane."""
    picks = [
        pmod(xxhash64("text_sha256", lit(lane)), lit(COUNTERS_PER_LANE))
        for lane in range(LANES)
    ]
    ones = [
        _shift_left(lit(1), pick * COUNTER_BITS + lane * _LANE_BITS)
        for lane, pick in enumerate(picks)
    ]
    return reduce(add, ones)


def _duplicate_flags() -> Column:
    """1 in each counter that has reached 2, and in all counters of a block where one may have overflowed."""
    upper_bits = [shiftright("counters", bit) for bit in range(1, COUNTER_BITS)]
    above_one = reduce(
        lambda left, right: left.bitwiseOR(right), upper_bits
    ).bitwiseAND(_LOWEST_BITS)
    return when(col("rows") < 1 << COUNTER_BITS, above_one).otherwise(_LOWEST_BITS)


def _all_lanes_set(flags: Column) -> Column:
    lanes = [((1 << _LANE_BITS) - 1) << (lane * _LANE_BITS) for lane in range(LANES)]
    return reduce(and_, [flags.bitwiseAND(lane) != 0 for lane in lanes])
