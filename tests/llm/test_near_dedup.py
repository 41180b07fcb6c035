import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterline.llm import near_dedup
from meterline.llm.clusters import smallest_reachable
from meterline.llm.minhash import MinHash
from meterline.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from meterline.llm.queries import near_duplicates
from meterline.operators.skew import ROWS_PER_TASK
from tests.llm.support import (
    assert_columns_preserved,
    make_df_with_extra_columns,
    prose,
)
from tests.support.tables import load_rows


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 5 * overlap >= 4 * (len(left) + len(right) - overlap)
            and left_id not in clusters[right_id]
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    )


def generate_near_duplicates(
    rng: random.Random, n_texts: int, n_words: int
) -> list[str]:
    """Generate texts by editing earlier ones, so many pairs are near the threshold and far from any cluster centre."""
    texts = [prose(rng, n_words).split()]
    while len(texts) < n_texts:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(1, 5)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randint(0, 2)] = prose(rng, rng.randint(0, 2)).split()
        texts.append(text)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("minhash", "stars_miss_links"),
    [(MinHash(2), False), (MinHash(2, 10, band_rows=1), True)],
)
def test_clusters_match_brute_force(spark, monkeypatch, minhash, stars_miss_links):
    def spy_smallest_reachable(edges_df):
        edge_counts.append(edges_df.count())
        return smallest_reachable(edges_df)

    rng, edge_counts = random.Random(0), []
    monkeypatch.setattr(near_dedup, "smallest_reachable", spy_smallest_reachable)
    shared_prefix = prose(rng, 80)
    long_text = prose(rng, 60_000)
    texts = [
        *[None, "", " \t\n", "one", "ONE\v", "É", "é", "a\u00a0b", "a b"],
        # Pairs with Jaccard similarities of exactly 0.8 and 0.75.
        *["q r s t u", "q r s t u v", "k l m n", "k l m n o"],
        *[long_text, f"{long_text} more", long_text[: len(long_text) // 2]],
        *[f"{shared_prefix} {prose(rng, n_words)}" for n_words in range(5, 45)],
        *[
            text
            for n_words in (30, 50, 70)
            for text in generate_near_duplicates(rng, 120, n_words)
        ],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[-3:]
    assert sorted(
        mark_near_duplicates(make_df_with_extra_columns(spark, rows), minhash).collect()
    ) == brute_force_clusters(rows, 2)
    assert len(edge_counts) == 1 + stars_miss_links


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_compare(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    rng = random.Random(0)
    original_compare = near_dedup._compare
    pair_counts = []
    monkeypatch.setattr(near_dedup, "_compare", spy_compare)
    pages = [
        " ".join(f"w{n}-{rng.randrange(4) * (n % 8 == 1)}" for n in range(300))
        for _ in range(800)
    ]
    docs_df = make_df_with_extra_columns(spark, list(enumerate(pages)))
    expected = brute_force_clusters(list(enumerate(pages)), 2)
    assert sorted(mark_near_duplicates(docs_df, MinHash(2)).collect()) == expected
    n_star_pairs, n_screened_pairs = pair_counts
    assert n_star_pairs <= MinHash().bands * len(pages) and n_screened_pairs < len(
        pages
    )

    star_duplicates = (
        mark_near_duplicates(docs_df, MinHash(2), stars_only=True)
        .filter("NOT kept")
        .collect()
    )
    assert len(pair_counts) == 3 and all(
        expected[row.doc_id][2] == expected[row.component_id][2]
        for row in star_duplicates
    )


def test_empty_input_returns_no_clusters(spark):
    assert mark_near_duplicates(make_df_with_extra_columns(spark, [])).count() == 0


def test_sample_data_clusters_match_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_rows(data_dir, "documents")]
    assert sorted(near_duplicates(spark, data_dir).collect()) == brute_force_clusters(
        rows, 2
    )


def test_keeps_one_full_row_per_cluster_using_five_word_shingles(spark):
    rows = list(
        enumerate([None, "", *generate_near_duplicates(random.Random(1), 12, 120)])
    )
    docs_df = make_df_with_extra_columns(spark, [*rows, rows[2], (None, rows[2][1])])
    expected = [
        rows[doc_id]
        for doc_id, *_, is_representative in brute_force_clusters(rows, 5)
        if is_representative
    ]
    assert Counter(
        assert_columns_preserved(drop_near_duplicates(docs_df), docs_df)
    ) == Counter([*expected, (None, rows[2][1])])
    assert 3 < len(expected) < len(rows)


@pytest.mark.parametrize("size", [10, 100, 2_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, (300, size), np.uint64)
    left, right = (
        MinHash().signatures(list(subset))
        for subset in (hashes[:, size // 10 :], hashes[:, : -size // 10])
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)
    assert (
        (left == right).reshape(300, MinHash().bands, -1).all(axis=2).any(axis=1).all()
    )


@pytest.mark.parametrize("task_rows", [20, 1_000])
def test_path_graph_forms_one_component_regardless_of_task_size(
    spark, setting, task_rows
):
    setting(ROWS_PER_TASK, task_rows)
    ids = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (101, 100)], "doc_id bigint, other_id bigint"
    )
    assert dict(smallest_reachable(edges_df).collect()) == dict.fromkeys(ids, 0) | {
        100: 100,
        101: 100,
    }
