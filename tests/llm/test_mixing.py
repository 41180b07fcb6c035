import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import recipe
from meterline.llm.mixing import Mixture, mix, mixture_report, plan_mixture
from meterline.llm.queries import language_mixture
from meterline.llm.subword_classifier import Training, fit_classifier
from tests.llm.support import (
    assert_columns_preserved,
    make_df_with_extra_columns,
    prose,
)
from tests.support.tables import load_rows

LETTERS = {"code": "abcde", "news": "fghij", "web": "klmno"}
WEIGHTS = {"code": 2, "news": 1, "web": 1, "absent": 5}


@pytest.fixture(scope="module")
def domains(spark):
    rng = random.Random(0)
    domain_names = list(LETTERS) * 20
    examples = [
        (doc_id, prose(rng, 30, LETTERS[domain]), domain)
        for doc_id, domain in enumerate(domain_names)
    ]
    labelled_df = spark.createDataFrame(
        examples, "doc_id bigint, text string, label string"
    )
    return fit_classifier(
        labelled_df, labelled_df, Training(buckets=1 << 12, steps=2_000)
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed towards web text, where each document has two parts, often from different domains."""
    rng = random.Random(1)
    alphabet_pairs = [
        rng.choices(list(LETTERS.values()), [1, 2, 7], k=2) for _ in range(1_500)
    ]
    texts = [
        " ".join(prose(rng, rng.randint(5, 40), alphabet) for alphabet in pair)
        for pair in alphabet_pairs
    ]
    return make_df_with_extra_columns(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, texts[1]),
            (-1, None),
            (-2, "web " * 2_000),
        ],
    )


def test_expected_tokens_match_targets_and_sampling_follows_rates(docs, domains):
    mixture = Mixture(WEIGHTS, size=2)
    plan_df = plan_mixture(docs, domains, mixture)
    rows = plan_df.collect()
    report = mixture_report(plan_df).orderBy("domain").collect()
    targets = np.array([0.5, 0.25, 0.25]) * 2 * sum(row.n_tokens for row in rows)
    assert [row.expected_tokens for row in report] == pytest.approx(targets, rel=2e-3)
    assert [row.drawn_tokens for row in report] == pytest.approx(targets, rel=0.05)
    assert rows[0].converged and rows[0].residual < 1e-3
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(0.2 < row.memberships[0].posterior < 0.8 for row in rows) > 30

    sampled_counts = Counter(
        doc_id
        for doc_id, _ in assert_columns_preserved(mix(docs, domains, mixture), docs)
    )
    assert sampled_counts == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )


def test_infeasible_targets_yield_bounded_least_squares_solution(docs, domains):
    rows = plan_mixture(
        docs, domains, Mixture({"code": 3, "web": 1}, size=0.6, max_rate=1)
    ).collect()
    tokens = np.array(
        [
            [row.n_tokens * membership.posterior for membership in row.memberships]
            for row in rows
        ]
    )
    rates = np.array([row.rate for row in rows])
    targets = np.array([0.45, 0, 0.15]) * tokens.sum()
    residuals = (rates @ tokens - targets) / tokens.sum(axis=0)
    gradient = tokens @ residuals
    loss = residuals**2 @ tokens.sum(axis=0) / 2
    # The loss is convex, so the largest feasible decrease in its linear approximation bounds the optimality gap.
    assert gradient @ (rates - (gradient < 0)) < 0.01 * loss
    assert (rates.min(), rates.max()) == (0, 1)


def test_unset_size_downsamples_only_as_much_as_weights_require(spark, domains):
    rng = random.Random(2)
    domain_names = 30 * ["code", "news", "news", "web"]
    texts = [
        "",
        prose(rng, 100_000, LETTERS["web"]),
        *[prose(rng, 500, LETTERS[domain]) for domain in domain_names],
    ]
    docs_df = make_df_with_extra_columns(spark, list(enumerate(texts)))
    plan_df = plan_mixture(docs_df, domains, Mixture(WEIGHTS, size=None, max_rate=1))
    report = mixture_report(plan_df).orderBy("domain").collect()
    assert [row.expected_tokens for row in report] == pytest.approx(
        [15_000, 7_500, 7_500], rel=0.03
    )

    identity_mixture = Mixture(
        {row.domain: row.available_tokens for row in report}, size=None, max_rate=1
    )
    assert mix(docs_df, domains, identity_mixture).count() == docs_df.count()


def test_weights_apply_to_packed_token_counts_when_tokenizer_is_set(docs, domains):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_file())
    rows = docs.select("doc_id", "text").collect()
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text in rows
    ]
    plan_df = plan_mixture(
        docs, domains, Mixture(WEIGHTS, tokenizer_file=recipe.tokenizer_file())
    )
    assert Counter(
        map(tuple, plan_df.select("doc_id", "n_tokens").collect())
    ) == Counter(token_counts)
    expected_tokens = [
        row.expected_tokens
        for row in mixture_report(plan_df).orderBy("domain").collect()
    ]
    assert expected_tokens == pytest.approx(
        np.array([0.5, 0.25, 0.25]) * sum(count for _, count in token_counts), rel=2e-3
    )


def test_sample_data_rates_reproduce_language_weights(spark, data_dir):
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in load_rows(data_dir, "documents")
    }
    rows = language_mixture(spark, data_dir).collect()
    totals = Counter()
    assert {row.doc_id: row.n_tokens for row in rows} == word_counts
    for row in rows:
        totals.update(
            {
                domain: row.rate * word_counts[row.doc_id] * posterior
                for domain, posterior in row.memberships
            }
        )
    shares = {
        language: totals[language] / sum(word_counts.values())
        for language in recipe.LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(recipe.LANGUAGE_WEIGHTS, abs=2e-3)


def test_warns_when_solver_does_not_converge(docs, domains):
    with pytest.warns(UserWarning, match="still changing"):
        row = plan_mixture(docs, domains, Mixture(WEIGHTS, max_steps=1)).first()
    assert not row.converged and row.residual > 0.01


def test_handles_unknown_domains_and_empty_input_and_rejects_negative_weights(
    spark, docs, domains
):
    assert plan_mixture(docs, domains, Mixture({"absent": 1})).select(
        "rate", "copies"
    ).distinct().collect() == [(1, 1)]
    assert (
        plan_mixture(
            make_df_with_extra_columns(spark, []), domains, Mixture(WEIGHTS)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})
