import random
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from meterline.llm import subword_classifier, words
from meterline.llm.batches import iter_chunks
from meterline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from meterline.llm.queries import quality_scores
from meterline.llm.subword_classifier import Ngrams, Training
from tests.llm.support import (
    assert_columns_preserved,
    make_df_with_extra_columns,
    prose,
)
from tests.support.tables import load_rows

TRAINING = Training(buckets=1 << 14, max_examples=150, steps=4_000)
LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(number: int) -> str:
    """Return clean prose if `number` is even, otherwise one of three kinds of low-quality text."""
    clean_words = prose(random.Random(number), 60).split()
    low_quality_variants = [
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word} |" for word in clean_words],
        sorted(clean_words[:5] * 12),
    ]
    return " ".join(low_quality_variants[number % 3] if number % 2 else clean_words)


@pytest.fixture(scope="module")
def docs(spark):
    return make_df_with_extra_columns(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_df_with_extra_columns(
        spark,
        [
            *[(n, 1 - n % 2) for n in range(200)],
            (0, 1),
            (300, None),
            (None, 0),
            (999, 0),
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, TRAINING)


def test_drops_only_low_quality_documents_including_unlabelled(docs, model):
    assert [
        doc_id
        for doc_id, _ in assert_columns_preserved(drop_low_quality(docs, model), docs)
    ] == list(range(0, 400, 2))


def test_model_is_independent_of_partitioning_and_duplicate_rows(docs, labels, model):
    retrained_model = fit_quality_model(
        docs.union(docs).repartition(5), labels.repartition(3), TRAINING
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_blockwise_training_updates_every_ngram_of_long_text(
    spark, docs, labels, monkeypatch
):
    monkeypatch.setattr(subword_classifier, "BLOCK_NGRAMS", 60_000)
    long_text = prose(random.Random(0), 5_000, "qrstuvwxyz")
    training_config = Training(steps=TRAINING.steps)
    training_dfs = docs.union(
        make_df_with_extra_columns(spark, [(-1, long_text)])
    ), labels.union(make_df_with_extra_columns(spark, [(-1, 1)], LABELS_SCHEMA))
    model = fit_quality_model(*training_dfs, training_config)
    buckets, _ = Ngrams.of(
        words.split_words(pa.array([long_text])), training_config.buckets
    ).bag(slice(None))
    assert len(buckets) > 10_000 and model.vectors[buckets].any(axis=1).all()
    assert [row.doc_id for row in drop_low_quality(docs, model).collect()] == list(
        range(0, 400, 2)
    )
    assert score_quality(make_df_with_extra_columns(spark, []), model).count() == 0


def test_scores_match_naive_ngram_reference(spark, model):
    def get_embedding(*hashes: int) -> np.ndarray:
        combined_hash = int(
            reduce(words.combine_hashes, np.array(hashes, np.uint64)[:, None])[0]
        )
        return model.vectors[2 + ((combined_hash >> 32) * (TRAINING.buckets - 2) >> 32)]

    def compute_expected_score(text: str) -> float:
        total, prev_hash = 0, 1
        for word in text.split():
            word_hash, padded = xxhash.xxh3_64_intdigest(word.encode()), f" {word} "
            char_ngrams = [
                padded[start : start + length]
                for length in (2, 3, 4)
                for start in range(len(padded) - length + 1)
            ]
            total += get_embedding(word_hash) + np.mean(
                [get_embedding(*map(ord, ngram)) for ngram in char_ngrams], axis=0
            )
            total = total + (
                model.vectors[1]
                if word_hash == prev_hash
                else get_embedding(prev_hash, word_hash)
            )
            prev_hash = word_hash
        exp_logits = np.exp(
            total / (len(text.split()) + subword_classifier.BLANK_WORDS) @ model.output
            + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [*map(generate_text, range(1_000, 1_006)), "é🚀 a a"]
    scores = [
        row.score
        for row in score_quality(
            make_df_with_extra_columns(spark, list(enumerate(texts))), model
        ).collect()
    ]
    assert scores == pytest.approx(list(map(compute_expected_score, texts)), rel=1e-3)


def test_scores_edge_case_texts_without_truncation(spark, model):
    text_with_low_quality_suffix = " ".join(
        [generate_text(0)] * 1_000 + [generate_text(3)] * 9_000
    )
    texts = [None, "", " \n", "🚀", "x" * 100_000, text_with_low_quality_suffix]
    scores = [
        row.score
        for row in score_quality(
            make_df_with_extra_columns(spark, [(None, text) for text in texts]), model
        ).collect()
    ]
    assert (
        scores[0] == scores[1] == scores[2]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.5
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, 0)], 0.0), ([(2, 1)], 1.0)]
)
def test_insufficient_labels_yield_constant_score(spark, docs, rows, score):
    constant_model = fit_quality_model(
        docs, make_df_with_extra_columns(spark, rows, LABELS_SCHEMA), TRAINING
    )
    assert score_quality(docs, constant_model).drop("doc_id").distinct().collect() == [
        (score, int(score >= 0.5))
    ]


def test_scoring_and_training_average_the_same_vectors():
    tokenized = words.split_words(pa.array(["a bb a a", "", "é🚀 longer words", ""]))
    ngrams = Ngrams.of(tokenized, 1_000)
    embeddings = np.random.default_rng(0).normal(size=(1_000, 3))
    embeddings[0] = 0
    bags = [ngrams.bag(span) for span in tokenized.spans()]
    assert ngrams.averages(embeddings) == pytest.approx(
        np.array([weights @ embeddings[buckets] for buckets, weights in bags])
    )


def test_texts_are_not_split_across_chunks():
    texts = ["a b c d e f", None, "\tlonger than any chunk ", "g", "h\r\ni"]
    tokenized_chunks = [
        words.split_words(chunk) for chunk in iter_chunks(pa.array(texts), 10)
    ]
    actual = [
        [chunk.vocabulary[word_id].as_py() for word_id in chunk.ids[span]]
        for chunk in tokenized_chunks
        for span in chunk.spans()
    ]
    assert len(tokenized_chunks) > 1 and actual == [
        (text or "").split() for text in texts
    ]


def test_predicts_held_out_labels_in_sample_data(spark, data_dir):
    rows_by_id = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in load_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.98
    )
