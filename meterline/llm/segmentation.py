"""Segment concatenated names into words using Viterbi decoding over a unigram model.

The model stays in a DataFrame and is joined to the substrings of each name, so the decoding task receives only
the few words that occur in that name. As a result, the vocabulary has no size limit.
"""

import json
import math
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
)

from meterline.llm.frames import hash_join_key
from meterline.scratch import materialize

LETTER_RUN_PATTERN = r"\p{L}+"

# Log-probability of an out-of-vocabulary word: a fixed penalty plus a per-letter penalty.
UNKNOWN_WORD_LOG_PROB = math.log(1e-5)
UNKNOWN_LETTER_LOG_PROB = math.log(1 / 26)

# Maximum DNS label length (RFC 1035). Longer names are still fully segmented, matching words up to this length.
MAX_WORD_LENGTH = 63


def load_ranked_words(tokenizer_file: str) -> list[str]:
    """Load alphabetic word-final tokens from a BPE vocabulary with an end-of-word suffix, most frequent first."""
    model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    vocab = model["vocab"]
    words = (
        token.removesuffix(suffix)
        for token in sorted(vocab, key=vocab.get)
        if token.endswith(suffix)
    )
    return [word for word in words if word.isalpha() and len(word) > 1]


def fit_unigrams(texts: DataFrame, known_words: Sequence[str] = ()) -> DataFrame:
    """Materialize the `log_probability` of each lowercased `word` in the `text` column, and of the `known_words`.

    `known_words` must be ordered most frequent first, because their probabilities are assigned by Zipf's law.
    """
    words = texts.select(
        explode(regexp_extract_all("text", lit(LETTER_RUN_PATTERN), 0)).alias("word")
    )
    counts = materialize(words.groupBy(lower("word").alias("word")).count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    ranked = posexplode(
        regexp_extract_all(lit(" ".join(known_words)), lit(r"\S+"), 0)
    ).alias("rank", "word")
    word_ranks = texts.sparkSession.range(1, numPartitions=1).select(ranked)
    harmonic_number = 1 + math.log(max(1, len(known_words)))
    return materialize(
        counts.select("word", log(col("count") / total).alias("log_probability")).union(
            word_ranks.select("word", -log((col("rank") + 1) * harmonic_number))
        )
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct non-empty `name` into its most probable `words`. Duplicate unigrams use their top score."""
    # Each name explodes into many substring rows, so carry only its hash and a short lookahead from each offset.
    names = (
        names.select("name")
        .filter(length("name") > 0)
        .distinct()
        .withColumn("key", hash_join_key("name"))
    )
    lookaheads = regexp_extract_all(
        "name", lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1
    )
    substrings = (
        names.select("key", posexplode(lookaheads).alias("start", "ahead"))
        .withColumn("letters", explode(sequence(lit(1), length("ahead"))))
        .withColumns(
            {"end": col("start") + col("letters"), "word": left("ahead", "letters")}
        )
    )
    lattices = (
        substrings.join(unigrams, "word")
        .groupBy("key")
        .agg(collect_list(struct("start", "end", "log_probability")).alias("edges"))
    )

    @arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
        paths = [
            viterbi(name, lattice or [])
            for name, lattice in zip(texts.to_pylist(), edges.to_pylist(), strict=True)
        ]
        return pa.array(paths, pa.list_(pa.string()))

    with_edges = names.join(lattices, "key", "left")
    return with_edges.select("name", segment_batch("name", "edges").alias("words"))


def viterbi(name: str, edges: list[dict]) -> list[str]:
    """Return the most probable segmentation of `name` into known words and out-of-vocabulary spans.

    Each edge is a known word's `start`, `end` and `log_probability`. Ties go to the path with the shorter last word.
    """
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for edge in edges:
        edges_by_end[edge["end"]].append(edge)
    best, unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(unknown, (best[end - 1][0] + UNKNOWN_WORD_LOG_PROB, end - 1))
        unknown = (score + UNKNOWN_LETTER_LOG_PROB, start)
        known = [
            (best[edge["start"]][0] + edge["log_probability"], edge["start"])
            for edge in edges_by_end[end]
        ]
        best.append(max([unknown, *known]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
