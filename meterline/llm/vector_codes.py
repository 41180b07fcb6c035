"""Compress embeddings to a few bytes each with product quantization.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its codebook. The codebooks are trained with k-means over all vectors. Training uses integer arithmetic, so the
result does not depend on how the input is partitioned.

Each task indexes its vectors into ball trees once, block by block, and the trees are materialized. Each k-means
iteration scans the trees once and shuffles only a count and a sum per task and centroid. Vectors are never shuffled,
and duplicate vectors collapse into a single tree node.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from meterline.llm.anchors import BallTree
from meterline.operators.skew import salted_lookup_join
from meterline.scratch import materialize

MAX_CODEBOOK_ENTRIES = 256

_ENTRY_SCHEMA = "part int, entry int, components array<bigint>, scale double"

# Keep row groups small: each block is stored as one large row, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 8}


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    Each code is `parts` bytes long. Each codebook has up to `entries` centroids, trained for `rounds` iterations.
    A component `x` is converted to the integer `floor(scale * x)`. A task holds about `block_components` components in
    memory at a time, in trees with up to `leaf_size` subvectors per leaf; these two settings never affect the result.
    """

    parts: int = 4
    entries: int = MAX_CODEBOOK_ENTRIES
    rounds: int = 4
    scale: float = 1024
    block_components: int = 1 << 19
    leaf_size: int = 96

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale, self.leaf_size) <= 0
            or self.entries > MAX_CODEBOOK_ENTRIES
        ):
            raise ValueError(
                f"Parts, scale and leaf size must be positive, and entries from 1 to {MAX_CODEBOOK_ENTRIES}."
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, with `entries` indexed by (part, centroid, component). Size does not grow with row count."""

    entries: np.ndarray
    scale: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        rows = sorted(spark.read.schema(_ENTRY_SCHEMA).parquet(path).collect())
        entries = [
            [row.components for row in part if row.components]
            for _, part in groupby(rows, itemgetter("part"))
        ]
        width = max(len(row.components) for row in rows) or 1
        return cls(
            np.array(entries, np.int64).reshape(len(entries), len(entries[0]), width),
            rows[0].scale,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per centroid. Stored codes cannot be decoded without it.

        An empty codebook is written as a single row with no components.
        """
        rows = [
            (part, index, components, float(self.scale))
            for part, codebook in enumerate(self.entries.tolist())
            for index, components in enumerate(codebook or [[]])
        ]
        spark.createDataFrame(rows, _ENTRY_SCHEMA).coalesce(1).write.parquet(path)

    def sha256(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, spark: SparkSession, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a code. A null code decodes to null."""
        centroids_bc = spark.sparkContext.broadcast(self.entries / self.scale)

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            parts = np.arange(len(centroids_bc.value))
            vectors = [
                code and centroids_bc.value[parts, list(code)].ravel()
                for code in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return decode_batch(code)


def compress_vectors(
    vectors: DataFrame,
    config: QuantizationConfig = QuantizationConfig(),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks and encode the vectors, returning the materialized codes and the codebooks.

    Each output row has `vec_id`, the passthrough columns in `carry`, the binary `code` and its squared `error`.

    Centroids are initialized from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates the centroid of each non-empty cluster to the cluster
    mean, rounded down.

    A row is dropped if its `embedding` is null or contains a null or non-finite component. Short and empty vectors are
    zero-padded to the maximum vector length, rounded up to a multiple of `parts`. Rows are not deduplicated. Null ids
    sort last, and equal ids sort by vector. Empty input produces no codes and empty codebooks. Other columns are
    ignored. Raises ValueError if a component is so large that the squared error could overflow a BIGINT.
    """
    valid_df = _filter_valid_vectors(vectors, carry)
    width = _subvector_width(valid_df, config)
    seeds = valid_df.orderBy(col("member.vec_id").asc_nulls_last(), "embedding").limit(
        config.entries
    )
    centroids = _to_integer_subvectors(
        seeds.select("embedding").toArrow()["embedding"], width, config
    ).astype(np.int64)

    trees_df = materialize(
        _build_ball_trees(valid_df, width, config), options=_SMALL_ROW_GROUP_OPTIONS
    )
    for _ in range(config.rounds):
        centroids = _update_centroids(trees_df, centroids)
    return materialize(_encode(trees_df, centroids)), Codebooks(centroids, config.scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ()
) -> DataFrame:
    """Encode vectors with pretrained codebooks, so that the new codes are compatible with existing ones.

    The output schema and edge-case handling match `compress_vectors`. Raises ValueError if a vector is longer than the
    codebooks support, or if the codebooks are empty and there are vectors to encode.
    """
    num_parts, num_centroids, width = codebooks.entries.shape
    valid_df = _filter_valid_vectors(vectors, carry)
    config = QuantizationConfig(num_parts, scale=codebooks.scale)
    if _subvector_width(valid_df, config, padded_to=num_parts * width) > width or not (
        num_centroids or valid_df.isEmpty()
    ):
        raise ValueError("The codebooks were not fitted to vectors of this length.")
    return materialize(
        _encode(_build_ball_trees(valid_df, width, config), codebooks.entries)
    )


def with_group_error(codes: DataFrame, group_col: str) -> DataFrame:
    """Add `<group_col>_error`, the total `error` per value of `group_col`. Null keys form a single group."""
    keyed_df = codes.withColumn("_group_key", struct(group_col))
    group_errors = materialize(
        keyed_df.groupBy("_group_key").agg(F.sum("error").alias(f"{group_col}_error"))
    )
    return salted_lookup_join(keyed_df, group_errors, ["_group_key"]).drop("_group_key")


def _filter_valid_vectors(vectors: DataFrame, carry: Sequence[str]) -> DataFrame:
    members = vectors.select(
        struct("vec_id", *carry).alias("member"), col("embedding").cast("array<double>")
    )
    return members.filter(_is_finite(col("embedding")))


def _is_finite(vector: Column) -> Column:
    """Check that every component is non-null and finite.

    Relies on `array_contains` returning null for an array with a null and no match, and on NaN sorting above any number.
    """
    in_range = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return ~array_contains(vector, math.inf) & ((size(vector) == 0) | in_range)


def _subvector_width(
    valid_df: DataFrame, config: QuantizationConfig, padded_to: int = 0
) -> int:
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_length, max_magnitude = valid_df.agg(
        F.max(size("embedding")), F.max(magnitude)
    ).first()
    if max_length and 2 * (max_magnitude * config.scale + 1) >= math.sqrt(
        2**63 / max(max_length, padded_to)
    ):
        raise ValueError(
            f"A component of {max_magnitude} is too large for a scale of {config.scale}."
        )
    return math.ceil((max_length or 1) / config.parts)


def _to_integer_subvectors(
    vectors: pa.ChunkedArray, width: int, config: QuantizationConfig
) -> np.ndarray:
    """Scale, zero-pad and split vectors into an integer array indexed by (part, vector, component).

    Uses the smallest signed dtype that fits both the components and their absolute values.
    """
    padded = np.zeros((len(vectors), config.parts * width))
    value_mask = (
        np.arange(padded.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    padded[value_mask] = np.floor(pc.list_flatten(vectors).to_numpy() * config.scale)
    min_dtype = np.min_scalar_type(-int(np.abs(padded).max(initial=0)) - 1)
    return (
        padded.astype(min_dtype)
        .reshape(len(vectors), config.parts, width)
        .swapaxes(0, 1)
    )


def _build_ball_trees(
    valid_df: DataFrame, width: int, config: QuantizationConfig
) -> DataFrame:
    """Return one row per block of vectors, with its `members` and its serialized `trees` (one per part)."""
    rows_per_block = max(1, config.block_components // (config.parts * width))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, rows_per_block):
            subvectors = _to_integer_subvectors(block["embedding"], width, config)
            trees = [
                BallTree.of(points, config.leaf_size).to_bytes()
                for points in subvectors
            ]
            members = pa.ListArray.from_arrays(
                [0, len(block)], block["member"].combine_chunks()
            )
            yield pa.record_batch({"members": members, "trees": [trees]})

    members_type = ArrayType(valid_df.schema["member"].dataType.toNullable())
    schema = (
        StructType().add("members", members_type).add("trees", ArrayType(BinaryType()))
    )
    return valid_df.mapInArrow(build_trees, schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        full_blocks_end = len(table) - len(table) % rows_per_block
        yield from (
            table.slice(start, rows_per_block)
            for start in range(0, full_blocks_end, rows_per_block)
        )
        buffer = (
            table.slice(full_blocks_end).to_batches()
            if full_blocks_end < len(table)
            else []
        )
    if buffer:
        yield pa.Table.from_batches(buffer)


def _deserialize_trees(block: pa.ListScalar) -> Iterator[BallTree]:
    return map(BallTree.from_bytes, block.as_py())


def _update_centroids(trees_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The driver collects only the final aggregates, one row per centroid component."""
    centroids_bc = trees_df.sparkSession.sparkContext.broadcast(centroids)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((2, *centroids_bc.value.shape), np.int64)
        for block in (block for batch in batches for block in batch["trees"]):
            for part, tree in enumerate(_deserialize_trees(block)):
                tree_counts, tree_sums = tree.totals(centroids_bc.value[part])
                counts[part] += tree_counts[:, None]
                sums[part] += tree_sums
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": nonzero_indices,
                "count": counts.flat[nonzero_indices],
                "sum": sums.flat[nonzero_indices],
            }
        )

    partial_totals = trees_df.select("trees").mapInArrow(
        aggregate_partition, "place bigint, count bigint, sum bigint"
    )
    totals = partial_totals.groupBy("place").sum("count", "sum").toArrow()
    centroids_bc.destroy()
    flat_indices, counts, sums = (column.to_numpy() for column in totals.columns)
    updated_centroids = centroids.copy()
    updated_centroids.flat[flat_indices] = sums // counts
    return updated_centroids


def _encode(trees_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = trees_df.sparkSession.sparkContext.broadcast(centroids)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, block in (
            row for batch in batches for row in zip(batch["members"], batch["trees"])
        ):
            indices, errors = zip(
                *map(BallTree.nearest, _deserialize_trees(block), centroids_bc.value)
            )
            codes = [row.tobytes() for row in np.column_stack(indices).astype(np.uint8)]
            yield pa.record_batch(
                {"member": members.values, "code": codes, "error": sum(errors)}
            )

    member_type = trees_df.schema["members"].dataType.elementType
    schema = (
        StructType()
        .add("member", member_type)
        .add("code", "binary")
        .add("error", "long")
    )
    return trees_df.mapInArrow(encode_partition, schema).select(
        "member.*", "code", "error"
    )
