"""Tokenize Arrow batches of text into dictionary-encoded words, so a task can process each distinct word once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of the `vocabulary` entries `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word referenced by `ids`."""
        digests = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast("binary").to_numpy(zero_copy_only=False),
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.ids]

    def spans(self) -> Iterator[slice]:
        """Yield the slice of `ids` for each text."""
        return (slice(start, end) for start, end in pairwise(self.bounds.tolist()))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        word_offsets[token_lists.offsets.to_numpy()],
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each pair of uint64 values, using multipliers from SplitMix64."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive `offsets`. The last offset must be `len(values)`; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], axis=0
    )
    return sums
