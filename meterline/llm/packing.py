"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Based on Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (Algorithmica, 2001).
Pieces are hash-partitioned into shards, and each shard is streamed through its own packer. Placement is
deterministic regardless of input partitioning or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from meterline.llm.tokenization import BYTES_PER_ID, token_ids

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096

# Each shard leaves about one partially filled sequence; at this shard size the waste is negligible.
DOCUMENTS_PER_SHARD = 16_384

# Number of low bits of a sequence id that hold the bin id. The high bits hold the shard id.
BIN_BITS = 36


class BestFitPacker:
    """Best-fit bin packer that closes the fullest bin when opening another would exceed the open bin limit.

    Bit `n` of `_free_sizes` is set if an open bin has exactly `n` free slots, so both the best fit and the
    fullest bin can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._max_open_bins = max_open_bins
        self._free_sizes = 0
        self._bins_by_free_size: dict[int, list[int]] = defaultdict(list)
        self.open_bins = 0
        self.used_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the zero-based bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        if fit_mask := self._free_sizes >> length:
            free_size = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_size)
        else:
            free_size, bin_id = self._capacity, self.used_bins
            self.used_bins += 1
        if free_size > length:
            if self.open_bins == self._max_open_bins:
                self._take(_lowest_bit(self._free_sizes))
            self._keep_open(bin_id, free_size - length)
        return bin_id, self._capacity - free_size

    def _keep_open(self, bin_id: int, free_size: int) -> None:
        self._bins_by_free_size[free_size].append(bin_id)
        self._free_sizes |= 1 << free_size
        self.open_bins += 1

    def _take(self, free_size: int) -> int:
        bins = self._bins_by_free_size[free_size]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_size
        self.open_bins -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize, split and pack documents, returning the `split_into_pieces` columns plus `sequence_id` and `offset`."""
    return assign_to_sequences(
        split_into_pieces(docs, tokenizer_file, capacity, eos_id),
        docs.count(),
        capacity,
        open_bins,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Return `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids` for each piece of each document.

    A document is split only if it exceeds `capacity` tokens, including `eos_id`, and only its last piece can be
    shorter than `capacity`. Null or empty text yields just `eos_id`. No rows are dropped: duplicate rows produce
    duplicate pieces, and a null `doc_id` stays null. Other columns are ignored.
    """
    ids = token_ids(docs.sparkSession, col("text"), tokenizer_file, eos_id)
    piece_bytes = capacity * BYTES_PER_ID
    start_positions = sequence(lit(1), F.length("ids"), lit(piece_bytes))
    pieces = transform(
        start_positions, lambda start: substring("ids", start, piece_bytes)
    )
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", posexplode(pieces).alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            (F.length("token_ids") / BYTES_PER_ID).cast("bigint").alias("length"),
            "token_ids",
        )
    )


def assign_to_sequences(
    pieces: DataFrame,
    num_documents: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within it. `num_documents` may be an estimate.

    Requires one shuffle, which includes any columns of `pieces` beyond `doc_id`, `piece` and `length`.
    Each shard is processed in groups (`wave`) of about `open_bins` documents, sorted by descending length, so short
    pieces arrive while the bins holding long ones are still open. Ties are broken by `doc_id` and `piece`.
    """
    num_shards = max(1, math.ceil(num_documents / documents_per_shard))
    groups_per_shard = max(1, math.ceil(num_documents / num_shards / open_bins))
    group_id = pmod(
        xxhash64("doc_id", "piece", "length"), lit(num_shards * groups_per_shard)
    )
    pieces = pieces.drop("sequence_id", "offset")
    sorted_pieces = (
        pieces.select(
            struct("*").alias("row"),
            (group_id % num_shards).cast("int").alias("shard"),
            group_id.alias("wave"),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("wave", desc("row.length"), "row.doc_id", "row.piece")
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            placements = [packer.place(length) for length in rows["length"].to_pylist()]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = (
                batch["shard"].to_numpy().astype(np.int64) << BIN_BITS
            ) | bin_ids
            yield rows.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sorted_pieces.mapInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus the `doc_ids` and `offsets` for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
