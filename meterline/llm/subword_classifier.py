"""A fastText-style classifier using embeddings of hashed words, word bigrams and character n-grams.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (EACL 2017). Each
word contributes its own embedding, that of the bigram it ends, and the mean embedding of its character n-grams. A
text is represented by the average over its words, which a softmax layer maps to class probabilities.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number

from meterline.llm.batches import map_texts
from meterline.llm.frames import uniform_draw
from meterline.llm.words import Words, combine_hashes, segment_sums, split_words
from meterline.scratch import materialize, scratch_scope

CHARACTER_NGRAMS = (2, 3, 4)

# Smoothing term added to the word count when averaging, so one unusual word cannot dominate a very short text.
BLANK_WORDS = 4

# Two buckets are reserved. The first is for padding and stays zero. The second is shared by all bigrams that
# repeat a word, so repetition is detected even for unseen words.
_NOTHING, _DOUBLED_WORD, _RESERVED = 0, 1, 2

# Approximate number of n-grams (8 bytes each) held in memory at once during training, and the number of passes
# over a sample that spans multiple such blocks.
BLOCK_NGRAMS, BLOCK_PASSES = 4_000_000, 2

# A training example: (class index, distinct buckets, bucket weights).
_Example = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Training:
    """Model hyperparameters and training sample size.

    At most `max_examples` labelled documents are sampled by a hash of their ID. Both training and scoring
    use every n-gram of a text.
    """

    buckets: int = 1 << 18
    dimensions: int = 16
    max_examples: int = 10_000
    steps: int = 40_000
    vector_rate: float = 1.0
    output_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: sorted `classes`, one embedding per bucket in `vectors`, and the softmax layer."""

    classes: list
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self, spark: SparkSession) -> Callable[[Words], np.ndarray]:
        """Return an executor-side function that computes a row of probabilities per text, in `classes` order.

        The output projection is linear, so it is applied to the embeddings before averaging and the broadcast
        holds one value per bucket and class. A text without words is scored from the bias alone.
        """
        logits = spark.sparkContext.broadcast(self.vectors @ self.output)
        bias = self.bias
        return lambda words: _softmax(
            Ngrams.of(words, len(logits.value)).averages(logits.value) + bias
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the class `probabilities` from `scorer` and the word count in `words`."""
        score = self.scorer(spark)

        def classify(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in map(split_words, chunks):
                columns = [
                    pa.array(list(score(words)), pa.list_(pa.float64())),
                    pa.array(np.diff(words.bounds)),
                ]
                yield pa.StructArray.from_arrays(columns, ["probabilities", "words"])

        return map_texts(
            text, classify, "struct<probabilities: array<double>, words: bigint>"
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> SubwordClassifier:
    """Train a classifier to predict `label` from text alone, joining `docs` to `labels` on `doc_id`.

    Null labels, labels without a matching document and duplicate rows are dropped. With no training examples the
    model has no classes. The result does not depend on how the input is partitioned.
    """
    with scratch_scope():
        # Small row groups let each block be read without scanning the others.
        sample = materialize(
            _sample_examples(docs, labels, config),
            options={"parquet.block.size": 1 << 21},
        )
        metadata = sorted(sample.select("rank", "label", "ngrams").collect())
        classes = sorted({row.label for row in metadata})
        examples = (
            _iter_shuffled_examples(
                sample, [row.ngrams for row in metadata], classes, config
            )
            if classes[1:]
            else iter(())
        )
        return SubwordClassifier(classes, *_run_sgd(examples, len(classes), config))


def _sample_examples(docs: DataFrame, labels: DataFrame, config: Training) -> DataFrame:
    """Sample examples as rows of zero-based `rank`, `label`, `ngrams` count, and binary `buckets` and `weights`."""

    def serialize_bag(
        buckets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, bytes, bytes]:
        return (
            len(buckets),
            buckets.astype("<i4").tobytes(),
            weights.astype("<f4").tobytes(),
        )

    def featurize_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, chunks):
            ngrams = Ngrams.of(words, config.buckets)
            bags = [serialize_bag(*ngrams.bag(span)) for span in words.spans()]
            yield pa.array(
                bags,
                pa.struct(
                    {
                        "ngrams": pa.int64(),
                        "buckets": pa.binary(),
                        "weights": pa.binary(),
                    }
                ),
            )

    bag = map_texts(
        "text",
        featurize_chunks,
        "struct<ngrams: bigint, buckets: binary, weights: binary>",
    )
    sort_keys = [uniform_draw(config.seed, "doc_id"), "doc_id", "label"]
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(config.max_examples)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_keys)) - 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("rank", "label")
        .agg(F.max("text").alias("text"))
        .sortWithinPartitions("rank")
        .select("rank", "label", bag.alias("bag"))
        .select("rank", "label", "bag.*")
    )


def _iter_shuffled_examples(
    sample: DataFrame, sizes: list[int], classes: list, config: Training
) -> Iterator[_Example]:
    """Yield one example per SGD step, allocating steps proportionally across blocks and evenly within each."""
    rng = np.random.default_rng([config.seed, len(sizes)])
    blocks = np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_NGRAMS)) + 1,
    )
    num_passes = BLOCK_PASSES if blocks[1:] else 1

    def iter_block_examples(ranks: np.ndarray) -> Iterator[_Example]:
        block = sample.filter(
            col("rank").between(int(ranks[0]), int(ranks[-1]))
        ).toArrow()
        rows = zip(
            block["label"].to_pylist(), block["buckets"], block["weights"], strict=True
        )
        examples = [
            (
                classes.index(label),
                np.frombuffer(buckets.as_buffer(), "<i4"),
                np.frombuffer(weights.as_buffer(), "<f4"),
            )
            for label, buckets, weights in rows
        ]
        num_steps = math.ceil(config.steps * len(ranks) / len(sizes) / num_passes)
        rank_order = np.argsort(block["rank"].to_numpy())
        return (
            examples[index]
            for index in rank_order[rng.permutation(num_steps) % len(ranks)]
        )

    for ranks in num_passes * blocks:
        yield from iter_block_examples(ranks)


def _run_sgd(
    examples: Iterator[_Example], num_classes: int, config: Training
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one example per step and learning rates that decay linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_classes)
    ).astype(np.float32)
    bias = np.zeros(num_classes, np.float32)
    # NumPy writes scattered rows much faster when each row is viewed as a single value.
    row_view = vectors.view(f"V{vectors[0].nbytes}")
    for step, (label, buckets, weights) in zip(range(config.steps), examples):
        active_vectors = vectors.take(buckets, axis=0)
        average = weights @ active_vectors
        error = _softmax(average @ output + bias)
        error[label] -= 1
        error *= 1 - step / config.steps
        active_vectors -= np.dot(
            weights[:, None], config.vector_rate * (output @ error)[None]
        )
        row_view.put(buckets, active_vectors.view(row_view.dtype))
        output -= config.output_rate * np.outer(average, error)
        bias -= config.output_rate * error
    return vectors, output, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Ngrams(NamedTuple):
    """Hash buckets for the n-grams in a batch of texts.

    `singles` (unigrams) and `pairs` (bigrams) have one entry per word. `subwords` has one row per n-gram length and
    one column per vocabulary character. Vocabulary entry `i` spans columns `bounds[i]` to `bounds[i + 1]` and has
    `counts[i]` n-grams.
    """

    words: Words
    singles: np.ndarray
    pairs: np.ndarray
    subwords: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, buckets: int) -> "Ngrams":
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) * (buckets - _RESERVED) >> 32).astype(
                np.int32
            ) + _RESERVED

        hashes = words.hashes()
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.bounds[words.bounds < len(hashes)]] = 1
        bigrams = np.where(
            prev_hashes == hashes,
            _DOUBLED_WORD,
            to_buckets(combine_hashes(prev_hashes, hashes)),
        )

        # Pad each word with spaces to mark its boundaries.
        padded = "".join(
            [f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)]
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64) + 2
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        remaining_chars = np.repeat(bounds[1:], lengths) - np.arange(len(code_points))
        ngram_hashes, subwords = code_points, []
        for length in range(2, max(CHARACTER_NGRAMS) + 1):
            ngram_hashes = combine_hashes(
                ngram_hashes, np.roll(code_points, 1 - length)
            )
            if length in CHARACTER_NGRAMS:
                subwords.append(
                    np.where(
                        remaining_chars >= length, to_buckets(ngram_hashes), _NOTHING
                    )
                )
        counts = sum(np.maximum(lengths - length + 1, 0) for length in CHARACTER_NGRAMS)
        return cls(
            words, to_buckets(hashes), bigrams, np.array(subwords), bounds, counts
        )

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Look up each text's n-gram buckets in `table` and return the smoothed average of those rows."""
        by_character = sum(table.take(buckets, axis=0) for buckets in self.subwords)
        subword_means = (
            segment_sums(by_character, self.bounds) / self.counts[:, None]
        ).astype(table.dtype)
        by_word = subword_means.take(self.words.ids, axis=0) + table.take(
            self.singles, axis=0
        )
        by_word += table.take(self.pairs, axis=0)
        by_text = segment_sums(by_word.astype(np.float64), self.words.bounds)
        return by_text / (np.diff(self.words.bounds) + BLANK_WORDS)[:, None]

    def bag(self, span: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's bag of n-grams: its distinct buckets and their weights in the average."""
        word_ids, freqs = np.unique(self.words.ids[span], return_counts=True)
        lengths = self.bounds[word_ids + 1] - self.bounds[word_ids]
        char_indices = np.repeat(
            self.bounds[word_ids + 1] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        subword_weights = np.tile(
            np.repeat(freqs / self.counts[word_ids], lengths), len(self.subwords)
        )
        all_buckets = np.concatenate(
            [
                self.subwords[:, char_indices].ravel(),
                self.singles[span],
                self.pairs[span],
            ]
        )
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        weights = np.bincount(
            inverse, np.append(subword_weights, np.ones(2 * freqs.sum()))
        ) / (freqs.sum() + BLANK_WORDS)
        return buckets[buckets != _NOTHING], weights[buckets != _NOTHING]
