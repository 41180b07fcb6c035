"""Build a trie of conversations to find shared prefixes and measure the storage and compute that reuse would save.

Construction uses van Emde Boas recursion. All sequences are split at half the height, and each prefix ending at a
split point is hashed. The turns below a split are keyed by that hash, so the upper trie and all lower tries are
independent and can be built together in one recursive call. The totals of the lower tries are then propagated to
their ancestors above the split. The longest conversation therefore needs only a logarithmic number of passes,
shorter ones skip the extra passes, and no conversation is ever collected into a single row.

A prefix is identified by a 128-bit hash: the XOR of the hashes of its turns, each hashed together with its depth.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    octet_length,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.llm.frames import hash_join_key, text_or_empty
from meterline.operators.dedupe import keep_first
from meterline.operators.numbering import number_rows
from meterline.operators.skew import salted_lookup_join, rows_per_task
from meterline.scratch import materialize

NODE_KEY = ["conv_id", "depth"]

# The ids of conversations ending at a node are hashed in runs that differ only in this many low bits.
RUN_BITS = 12
DIGESTS_PER_BATCH = 10_000

_PREFIX_HASH_COLUMNS = ["name_high", "name_low"]
_PIECE_KEY = ["conv_id", "piece"]
_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """A prefix trie of conversations. A node's members are the conversations that start with its prefix.

    `nodes` has one row per distinct prefix, keyed by `depth` and `conv_id` (the minimum member id). The other columns
    are `parent_conv_id` (null at the root), `n_convs`, `n_children`, the `symbol` of the last turn, and two subtree
    totals that include the node itself: `n_leaves` and `saved_tokens` (each last turn's tokens times `n_convs - 1`).

    `ends` has one row per conversation, with its id as `member` and the key of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


class _Forest(NamedTuple):
    """Intermediate tries. `paths` maps each conversation and depth to the node's `owner` (minimum member id).
    A node's rows in `totals` sum to its subtree totals, limited to the tree that contains the node.
    """

    nodes: DataFrame
    paths: DataFrame
    totals: DataFrame


def ordered_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return materialized turns with `conv_id`, one-based `depth`, `symbol` (16-byte role and text hash) and `tokens`.

    `tokens` defaults to the text's UTF-8 byte length. Rows are ordered by `turn`, nulls first, with ties broken by
    role and text; text is shuffled only for tied rows. A null role or text is treated as empty, and duplicate rows
    count as separate turns. Rows with a null `conv_id` are dropped. Other columns are ignored.
    """
    token_count = (
        octet_length(text_or_empty()) if tokens is None else zeroifnull(tokens)
    )
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        struct("conv_id", "turn").alias("place"),
        *_content_columns(),
        token_count.cast("bigint").alias("tokens"),
    )
    duplicate_keys = materialize(
        turns.groupBy("place").count().filter(col("count") > 1)
    )
    tie_break = when(col("count") > 1, struct("role", "text")).alias("tie_break")
    sort_input = turns.join(duplicate_keys, "place", "left").select(
        "place.*", tie_break, "symbol", "tokens"
    )
    numbered = number_rows(
        sort_input, "depth", ["turn", "tie_break"], within=["conv_id"]
    )
    return materialize(numbered.select(*NODE_KEY, "symbol", "tokens"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a `Trie` from the materialized output of `ordered_turns`. Empty input yields no nodes, not even a root.

    A `conv_id` that appears only in `conversations` is treated as an empty conversation and ends at the root.
    Raises `ValueError` if a conversation's depths have gaps, for example after filtering.
    """
    depths = turns.select(*NODE_KEY)
    if conversations is not None:
        depths = depths.union(conversations.select("conv_id", lit(0)).dropna())
    lengths = materialize(depths.groupBy("conv_id").agg(F.max("depth").alias("length")))
    max_length, total_length = lengths.agg(
        zeroifnull(F.max("length")), zeroifnull(F.sum("length"))
    ).first()
    if total_length != turns.count():
        raise ValueError(
            "The depths of each conversation must count from 1 without gaps."
        )
    roots = lengths.withColumns({"depth": lit(0), "symbol": lit(b""), "tokens": lit(0)})
    steps = materialize(
        salted_lookup_join(
            turns.select(*NODE_KEY, "symbol", "tokens"), lengths, ["conv_id"]
        ).unionByName(roots)
    )

    height = 1 << max_length.bit_length()
    unsplit_steps = steps.withColumns(
        dict.fromkeys(_PREFIX_HASH_COLUMNS, lit(0).cast("bigint"))
    )
    forest = _build_forest(unsplit_steps.limit(0), unsplit_steps, height)
    ends = forest.paths.filter(col("depth") == col("length")).select(
        "conv_id", "owner", "depth"
    )
    return Trie(_linked_nodes(forest), ends.toDF("member", *NODE_KEY))


def with_texts(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null at the root), giving prefix-deduplicated conversations."""
    contents = keep_first(
        conversations.select(*_content_columns()), ["symbol"], ["role"]
    )
    return salted_lookup_join(nodes, contents, ["symbol"]).select(
        *nodes.columns, "role", "text"
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the sorted, comma-separated conversation ids ending at each.

    SHA-256 is sequential, so each node's runs are streamed into a single hasher from a sort that can spill to disk.
    """
    ids = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).cast("binary")
    runs = trie.ends.groupBy(
        *NODE_KEY, shiftright("member", RUN_BITS).alias("run")
    ).agg(ids.alias("ids"))
    sorted_runs = (
        runs.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "run").drop("run")
    )
    digests = sorted_runs.mapInArrow(
        _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _content_columns() -> list[Column]:
    role = text_or_empty("role")
    text = text_or_empty()
    symbol = hash_join_key(concat_ws(":", octet_length(role), role, text))
    return [symbol.alias("symbol"), role.alias("role"), text.alias("text")]


def _build_forest(pieces: DataFrame, unsplit_steps: DataFrame, height: int) -> _Forest:
    """Build a forest from pieces of `height` steps, where each step holds the hash of the prefix before its piece.

    Conversations in `unsplit_steps` are added at the first recursion level where they extend into the lower half.
    """
    pieces = pieces.unionByName(
        unsplit_steps.filter(col("length").between(height // 2, height - 1))
    )
    if height == 1:
        return _build_base_forest(pieces)
    forest = _build_forest(_split_pieces(pieces, height), unsplit_steps, height // 2)
    return forest._replace(
        totals=forest.totals.unionByName(_propagate_subtree_totals(forest, height))
    )


def _split_pieces(pieces: DataFrame, height: int) -> DataFrame:
    """Split each piece in two, keying the lower half by the hash of the prefix that ends with the upper half."""
    steps = pieces.withColumn("piece", _piece_index(height))
    is_upper = col("depth") % height < height // 2
    upper_hashes = {
        f"upper_{name}": bit_xor(when(is_upper, _step_hash(name)))
        for name in _PREFIX_HASH_COLUMNS
    }
    if height <= rows_per_task(pieces.sparkSession):
        steps = steps.withColumns(
            {
                name: xor.over(Window.partitionBy(*_PIECE_KEY))
                for name, xor in upper_hashes.items()
            }
        )
    else:
        steps = materialize(steps)
        piece_hashes = steps.groupBy(*_PIECE_KEY).agg(
            *[xor.alias(name) for name, xor in upper_hashes.items()]
        )
        steps = salted_lookup_join(steps, piece_hashes, _PIECE_KEY)
    hashes = {
        name: col(name).bitwiseXOR(when(is_upper, 0).otherwise(col(f"upper_{name}")))
        for name in _PREFIX_HASH_COLUMNS
    }
    return steps.withColumns(hashes).select(*pieces.columns)


def _build_base_forest(pieces: DataFrame) -> _Forest:
    """Handle the base case: merge identical steps with the same parent prefix into a single-node tree."""
    steps = materialize(
        pieces.withColumns(
            {
                name: col(name).bitwiseXOR(_step_hash(name))
                for name in _PREFIX_HASH_COLUMNS
            }
        )
    )
    nodes = materialize(
        steps.groupBy(*_PREFIX_HASH_COLUMNS, "depth", "symbol").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            (F.max("length") == col("depth")).cast("bigint").alias("n_leaves"),
            ((count("*") - 1) * F.max("tokens")).alias("saved_tokens"),
        )
    )
    shared_nodes = nodes.filter(col("n_convs") > 1).select(
        *_PREFIX_HASH_COLUMNS, col("conv_id").alias("owner")
    )
    joined = salted_lookup_join(
        steps.select(*NODE_KEY, "length", *_PREFIX_HASH_COLUMNS),
        shared_nodes,
        _PREFIX_HASH_COLUMNS,
    )
    paths = joined.select(
        *NODE_KEY, "length", coalesce("owner", "conv_id").alias("owner")
    )
    return _Forest(
        nodes.select(*NODE_KEY, "n_convs", "symbol"),
        materialize(paths),
        nodes.select(*NODE_KEY, *_TOTAL_COLUMNS),
    )


def _propagate_subtree_totals(forest: _Forest, height: int) -> DataFrame:
    """Return increments for upper-tree nodes by propagating each lower tree's totals up its minimum member's path."""
    midpoint = height // 2
    offset = col("depth") % height
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    lower_totals = (
        forest.totals.filter(offset == midpoint)
        .groupBy("conv_id", _piece_index(height).alias("piece"))
        .agg(*sums)
    )
    reaches_split = col("length") >= col("depth") - offset + midpoint
    upper_paths = forest.paths.filter((offset < midpoint) & reaches_split).withColumn(
        "piece", _piece_index(height)
    )
    if midpoint <= rows_per_task(upper_paths.sparkSession):
        increments = upper_paths.join(lower_totals, _PIECE_KEY)
    else:
        increments = salted_lookup_join(upper_paths, lower_totals, _PIECE_KEY, "inner")
    return materialize(
        increments.groupBy(col("owner").alias("conv_id"), "depth").agg(*sums)
    )


def _linked_nodes(forest: _Forest) -> DataFrame:
    parents = forest.paths.select("conv_id", col("depth") + 1, "owner").toDF(
        *NODE_KEY, "parent_conv_id"
    )
    edges = materialize(forest.nodes.select(*NODE_KEY).join(parents, NODE_KEY))
    children = edges.select("parent_conv_id", col("depth") - 1, lit(1)).toDF(
        *NODE_KEY, "n_children"
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in ("n_children", *_TOTAL_COLUMNS)
    ]
    totals = (
        forest.totals.unionByName(children, allowMissingColumns=True)
        .groupBy(*NODE_KEY)
        .agg(*sums)
    )
    joined = forest.nodes.join(edges, NODE_KEY, "left").join(totals, NODE_KEY)
    return joined.select(
        *NODE_KEY, "parent_conv_id", "n_convs", "n_children", *_TOTAL_COLUMNS, "symbol"
    )


def _piece_index(height: int) -> Column:
    return shiftright("depth", height.bit_length() - 1)


def _step_hash(salt: str) -> Column:
    return xxhash64(lit(salt), "depth", "symbol")


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(runs)[-1])
        for *_, ids in runs:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node_key, compute_digest(runs))
        for node_key, runs in groupby(rows, lambda row: row[:-1])
    )
    while batch := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), [*NODE_KEY, "ends_sha256"])
