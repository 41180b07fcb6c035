"""Shingle sets and one-permutation MinHash signatures with LSH banding.

Based on Li, Owen and Zhang, "One permutation hashing" (NIPS 2012), and Shrivastava, "Optimal densification for
fast and accurate minwise hashing" (ICML 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count

from meterline.llm.batches import map_texts
from meterline.llm.words import combine_hashes, split_words

# The size of a parity bitmap, in 64-bit words.
BITMAP_WORDS = 16


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and LSH buckets.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set holds a 64-bit hash of each distinct n-gram
    of `shingle_words` words; a shorter text yields one shingle, and a text without words yields none. Sets with Jaccard
    similarity `s` share no bucket with probability `(1 - s ** band_rows) ** bands`: by default 2 in 100,000 at 0.8,
    and less than 1 in 10 million at 0.85 or above.
    """

    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 6

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's `size`, its 128-bit `digest`, and its LSH `buckets`, one per band."""

        def sketch_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sets in map(self._sets, chunks):
                sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
                digests = pa.array(
                    [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                    pa.binary(),
                )
                buckets = _to_list_array(list(self._buckets(self.signatures(sets))))
                yield pa.StructArray.from_arrays(
                    [sizes, digests, buckets], ["size", "digest", "buckets"]
                )

        return map_texts(
            text,
            sketch_chunks,
            "struct<size: bigint, digest: binary, buckets: array<bigint>>",
        )

    def shingles(self, text: Column) -> Column:
        """Return the full shingle set as ARRAY<BIGINT>."""
        return map_texts(
            text,
            lambda chunks: (_to_list_array(self._sets(chunk)) for chunk in chunks),
            "array<bigint>",
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with the minimum hash in each bin, filling empty bins by densification."""
        num_bins = self.bands * self.band_rows
        hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        flat_indices = np.repeat(
            np.arange(len(sets)) * num_bins, [len(shingles) for shingles in sets]
        )
        flat_indices += (hashes % np.uint64(num_bins)).astype(np.int64)
        min_hashes = np.full(len(sets) * num_bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, flat_indices, hashes)
        filled = np.bincount(flat_indices, minlength=len(min_hashes)) > 0
        return _densify(min_hashes.reshape(-1, num_bins), filled.reshape(-1, num_bins))

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        ngrams = _ngram_hashes(hashes, self.shingle_words)

        def get_distinct_shingles(span: slice) -> np.ndarray:
            if (length := span.stop - span.start) < self.shingle_words:
                return _ngram_hashes(hashes[span], max(1, length))
            sorted_ngrams = np.sort(
                ngrams[span.start : span.stop - self.shingle_words + 1]
            )
            return sorted_ngrams[
                np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
            ]

        return [get_distinct_shingles(span) for span in words.spans()]

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        rows = signatures.reshape(-1, self.bands, self.band_rows).transpose(2, 0, 1)
        return reduce(combine_hashes, rows, np.arange(self.bands, dtype=np.uint64))


def parity_bitmap(shingles: Column | str) -> Column:
    """Build a fixed-size bitmap in which each shingle flips one bit; see `difference_lower_bound`."""

    @arrow_udf("array<bigint>")
    def bitmaps(sets: pa.Array) -> pa.Array:
        bits = sets.flatten().to_numpy() % (64 * BITMAP_WORDS)
        words = np.zeros((len(sets), BITMAP_WORDS), np.int64)
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        np.bitwise_xor.at(
            words.reshape(-1), rows * BITMAP_WORDS + bits // 64, 1 << bits % 64
        )
        return _to_list_array(list(words))

    return bitmaps(shingles)


def difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two shingle sets' symmetric difference, given their parity bitmaps.

    Shared shingles flip the same bits, so they cancel out under XOR.
    Based on Sandes, Teodoro and Melo, "Bitmap filter" (Information Systems, 2020).
    """
    return sum(
        bit_count(left[word].bitwiseXOR(right[word])) for word in range(BITMAP_WORDS)
    )


def _ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_ngrams = max(0, len(hashes) - width + 1)
    return reduce(
        combine_hashes,
        (hashes[offset : offset + num_ngrams] for offset in range(width)),
    )


def _densify(min_hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its hashed probe sequence, which all sets share."""
    bin_ids = np.arange(1, min_hashes.shape[1] + 1, dtype=np.uint64)
    probe_order = np.argsort(
        combine_hashes(combine_hashes(bin_ids, bin_ids)[:, None], bin_ids), axis=0
    )
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for source_bins in probe_order:
        found = filled[rows, source_bins[bins]]
        min_hashes[rows[found], bins[found]] = min_hashes[
            rows[found], source_bins[bins[found]]
        ]
        rows, bins = rows[~found], bins[~found]
    return min_hashes


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.astype(np.int64) for row in rows], pa.list_(pa.int64()))
