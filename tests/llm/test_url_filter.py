"""Tests for URL rules, host segmentation and naive Bayes classification. All URLs are synthetic."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm.recipe import URL_RULES, host_unigrams
from meterline.llm.segmentation import (
    UNKNOWN_LETTER_LOG_PROB,
    UNKNOWN_WORD_LOG_PROB,
    fit_unigrams,
    viterbi,
)
from meterline.llm.url_filter import Rule, fit_naive_bayes, classify_urls
from tests.llm.support import make_df_with_extra_columns

PAGES = "page_id bigint, url string"
LABELS = "url string, blocked boolean"
TOPICS = (
    "garden kitchen river history music travel science school weather chess".split()
)
PARSED = {
    "https://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "x://example.com/de/a://b": (
        "example.com",
        "/de/a://b",
        "example.com/de/",
        "block",
    ),
    "http://garden.org/fr/\n": ("garden.org", "/fr/\n", "org/fr/", "allow"),
    "http://garden.net?x=/": ("garden.net", "", None, "allow"),
    "http://garden.net:80/": ("garden.net:80", "/", None, "allow"),
    "://É.garden#/": ("É.garden", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def unigrams(spark):
    docs_df = make_df_with_extra_columns(
        spark, [(1, " ".join(TOPICS * 3).title()), (2, None), (3, "a sin in no")]
    )
    return fit_unigrams(
        docs_df, "best example roads net lucky bonus ads casino poker".split()
    )


@pytest.fixture(scope="module")
def verdicts(spark, unigrams) -> dict:
    allowed_urls = [
        f"http://{first}{second}.example/articles"
        for first, second in combinations(TOPICS, 2)
    ]
    blocked_prefixes = ["luckycasino", "luckypoker", "bestcasino", "bestpoker"]
    blocked_urls = [
        f"http://{prefix}bonus.example/payout" for prefix in blocked_prefixes
    ]
    unlabelled_urls = [
        "http://luckybonus.example/payout",
        "http://riverroads.example/",
        f"http://{'garden' * 500}.example/",
    ]
    urls = [*PARSED, *allowed_urls, *blocked_urls, *unlabelled_urls]
    labelled_df = make_df_with_extra_columns(
        spark,
        [(url, url in blocked_urls) for url in allowed_urls + blocked_urls],
        LABELS,
    )
    rows = classify_urls(
        make_df_with_extra_columns(spark, [*enumerate(urls), (0, urls[0])], PAGES),
        labelled_df,
        unigrams,
        URL_RULES,
    ).collect()
    assert len(rows) == len(urls) + 1
    return {urls[row.page_id]: row for row in rows}


@pytest.mark.parametrize("url", PARSED)
def test_longest_matching_rule_takes_precedence(verdicts, url):
    assert verdicts[url][1:5] == PARSED[url]


@pytest.mark.parametrize(
    ("url", "words", "verdict"),
    [
        ("http://bestcasinobonus.example/payout", ["best", "casino", "bonus"], "block"),
        ("http://luckybonus.example/payout", ["lucky", "bonus"], "block"),
        ("http://riverroads.example/", ["river", "roads"], "allow"),
        ("http://gardenchess.example/articles", ["garden", "chess"], "allow"),
        pytest.param(
            f"http://{'garden' * 500}.example/", ["garden"] * 500, "allow", id="long"
        ),
    ],
)
def test_hosts_without_matching_rule_are_classified_by_tokens(
    verdicts, url, words, verdict
):
    assert (verdicts[url].host_words, verdicts[url].verdict) == (
        [*words, "example"],
        verdict,
    )


def test_classifier_generalizes_to_held_out_hosts(spark, unigrams):
    hosts = [
        ("".join(pair), parity == 0)
        for parity in (0, 1)
        for pair in combinations(TOPICS[parity::2], 2)
    ]
    urls = [
        (f"http://{host}.example/{'casino' * i}", blocked)
        for i, (host, blocked) in enumerate(hosts)
    ]
    held_out = urls[::3]
    edge_case_rows = [
        (None, False),
        (held_out[0][0], None),
        urls[1],
        (urls[2][0], not urls[2][1]),
    ]
    labelled_df = make_df_with_extra_columns(
        spark, [row for row in urls if row not in held_out] + edge_case_rows, LABELS
    )
    pages_df = make_df_with_extra_columns(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)], PAGES
    )
    predictions = sorted(classify_urls(pages_df, labelled_df, unigrams).collect())
    assert [row.verdict == "block" for row in predictions] == [
        blocked for _, blocked in held_out
    ]


def test_probabilities_match_reference_and_blocked_words_do_not_match_substrings(spark):
    def compute_block_probability(words: list[str]) -> float:
        smoothing = 1 / (len(blocked_words) + len(allowed_words) + 1)
        odds = (2 + 1) / (3 + 1)
        for word in words:
            odds *= (blocked_words.count(word) / len(blocked_words) + smoothing) / (
                allowed_words.count(word) / len(allowed_words) + smoothing
            )
        return odds / (1 + odds)

    host_labels = {
        "cheap ads": True,
        "cheap casino ads": True,
        "garden": False,
        "cheap garden": False,
        "river": False,
    }
    blocked_words, allowed_words = (
        " ".join(host for host in host_labels if host_labels[host] == blocked).split()
        for blocked in (True, False)
    )
    test_hosts = [
        "nomads",
        "salads",
        "specialist",
        "socialism",
        "river casino ads",
        "cheap cheap garden",
    ]
    urls = [
        f"http://{host.replace(' ', '')}/{'1/' * 50_000}" for host in test_hosts
    ] + ["http://a.b/cd"]
    pages_df = make_df_with_extra_columns(spark, list(enumerate(urls)), PAGES)
    labelled_df = make_df_with_extra_columns(
        spark,
        [
            (f"http://{host.replace(' ', '')}", host_labels[host])
            for host in host_labels
        ],
        LABELS,
    )
    equal_length_rules = [Rule("block", "b", "/cd"), Rule("allow", "a.b")]
    *predictions, rule_match = sorted(
        classify_urls(
            pages_df, labelled_df, host_unigrams(pages_df), equal_length_rules
        ).collect()
    )
    assert not {"ads", "cialis"} & {
        word for row in predictions[:4] for word in row.host_words
    }
    assert [" ".join(row.host_words) for row in predictions[4:]] == test_hosts[4:]
    assert [row.block_probability for row in predictions] == pytest.approx(
        [compute_block_probability(row.host_words) for row in predictions]
    )
    assert (rule_match.rule, rule_match.verdict) == ("b/cd", "block")
    assert [row.verdict for row in predictions[:5]] == ["allow"] * 4 + ["block"]


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(-30, 0)),
)
def test_viterbi_finds_optimal_segmentation(text, log_probs):
    def score(words: list[str]) -> float:
        return sum(
            max(
                log_probs.get(word, -math.inf),
                UNKNOWN_WORD_LOG_PROB + UNKNOWN_LETTER_LOG_PROB * len(word),
            )
            for word in words
        )

    spans = [
        span
        for span in combinations(range(len(text) + 1), 2)
        if text[slice(*span)] in log_probs
    ]
    words = viterbi(
        text,
        [
            {"start": start, "end": end, "log_probability": log_probs[text[start:end]]}
            for start, end in spans
        ],
    )
    segmentations = [
        boundaries
        for count in range(len(text))
        for boundaries in combinations(range(1, len(text)), count)
    ]
    best_score = max(
        score([text[start:end] for start, end in pairwise([0, *boundaries, None])])
        for boundaries in segmentations
    )
    assert "".join(words) == text and score(words) == pytest.approx(best_score)


def test_token_weights_are_smoothed_log_ratios(spark):
    examples = [(["a", "a"], True), (["a", "b", "b"], False), (["b"], False)]
    weights_df, prior = fit_naive_bayes(
        spark.createDataFrame(examples, "tokens array<string>, blocked boolean")
    )
    expected_ratios = {
        "a": (1 + 1 / 7) / (1 / 4 + 1 / 7),
        "b": (1 / 7) / (3 / 4 + 1 / 7),
    }
    assert {
        token: math.exp(weight) for token, weight in weights_df.collect()
    } == pytest.approx(expected_ratios)
    assert prior == pytest.approx(math.log(2 / 3))


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            make_df_with_extra_columns(spark, [], PAGES),
            make_df_with_extra_columns(spark, [], LABELS),
            fit_unigrams(make_df_with_extra_columns(spark, [])),
        ).count()
        == 0
    )
