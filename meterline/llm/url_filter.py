"""Classify URLs with explicit rules, falling back to naive Bayes over host and path tokens.

Hostnames are segmented into words, so `bestcasinobonus.example` gives the same signal as `best-casino-bonus.example`.
The classifier is trained on labelled URLs, with no built-in keywords. Counts and weights stay in DataFrames and are
applied with joins.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    flatten,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterline.llm.frames import ascii_lower, hash_join_key, text_or_empty
from meterline.llm.segmentation import LETTER_RUN_PATTERN, segment_names
from meterline.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Additive smoothing pseudocount per token, split between the classes in proportion to their size.
SMOOTHING = 1.0

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDRESS_KEY = ["host", "path"]


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    labelled: DataFrame,
    unigrams: DataFrame,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, `rule`, `verdict`, `host_words`, `block_probability`.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is blocked when that
    is the more probable class. A null URL, or one without `://`, has an empty host and path and is scored by the
    class prior. Duplicate rows are preserved. Other columns are ignored.

    The model is trained on the `url` and `blocked` columns of `labelled`. Null labels are dropped, and examples are
    deduplicated by host, path and label.
    """
    parsed = pages.select("page_id", *host_and_path("url"))
    labels = (
        labelled.select(*host_and_path("url"), col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    addresses = materialize(
        tokenize_addresses(
            parsed.select(*_ADDRESS_KEY).union(labels.select(*_ADDRESS_KEY)), unigrams
        )
    )
    examples = materialize(addresses.join(labels, _ADDRESS_KEY))
    scores = materialize(score_addresses(addresses, *fit_naive_bayes(examples)))

    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        parsed.join(scores, _ADDRESS_KEY)
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page_id",
            *_ADDRESS_KEY,
            "fit.rule",
            coalesce("fit.verdict", model_verdict).alias("verdict"),
            "host_words",
            "block_probability",
        )
    )


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`) and the path (up to `?` or `#`)."""
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def tokenize_addresses(addresses: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return each distinct `host` and `path` with its `host_words` and all `tokens`. Path tokens have a `/` prefix."""
    letter_runs = regexp_extract_all(lower("host"), lit(LETTER_RUN_PATTERN), 0)
    keyed = addresses.withColumn("host_key", hash_join_key("host"))
    distinct_hosts = keyed.select("host", "host_key").distinct()
    names = materialize(
        distinct_hosts.select(
            "host_key", posexplode(letter_runs).alias("place", "name")
        )
    )
    sorted_segments = sort_array(collect_list(struct("place", "words")))
    segmented_hosts = (
        names.join(materialize(segment_names(names, unigrams)), "name")
        .groupBy("host_key")
        .agg(flatten(sorted_segments["words"]).alias("host_words"))
    )
    path_words = regexp_extract_all(lower("path"), lit(LETTER_RUN_PATTERN), 0)
    return (
        keyed.select(*_ADDRESS_KEY, "host_key")
        .distinct()
        .join(materialize(segmented_hosts), "host_key", "left")
        .drop("host_key")
        .withColumn("host_words", coalesce("host_words", array()))
        .withColumn(
            "tokens",
            concat(
                "host_words", transform(path_words, lambda word: concat(lit("/"), word))
            ),
        )
    )


def fit_naive_bayes(examples: DataFrame) -> tuple[DataFrame, float]:
    """Fit on `tokens` and `blocked`, returning each `token`'s `weight` and the prior as log-odds of being blocked."""
    blocked = col("blocked")
    num_tokens = size("tokens")
    blocked_rows, allowed_rows, blocked_tokens, allowed_tokens = examples.agg(
        count_if(blocked),
        count_if(~blocked),
        F.sum(when(blocked, num_tokens)),
        F.sum(when(~blocked, num_tokens)),
    ).first()
    smoothing_term = SMOOTHING / ((blocked_tokens or 0) + (allowed_tokens or 0) + 1)
    weights = (
        examples.select("blocked", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            log(
                (count_if(blocked) / (blocked_tokens or 1) + smoothing_term)
                / (count_if(~blocked) / (allowed_tokens or 1) + smoothing_term)
            ).alias("weight")
        )
    )
    # Materialize so adaptive query execution can split join partitions skewed by very common tokens.
    return materialize(weights), math.log((blocked_rows + 1) / (allowed_rows + 1))


def score_addresses(
    addresses: DataFrame, weights: DataFrame, prior: float
) -> DataFrame:
    """Compute the `block_probability` of each tokenized address, ignoring tokens without a weight."""
    keyed = addresses.withColumn("key", hash_join_key(concat(*_ADDRESS_KEY)))
    log_odds = coalesce(F.sum("weight"), lit(0.0)) + prior
    scores = (
        keyed.select("key", explode_outer("tokens").alias("token"))
        .join(weights, "token", "left")
        .groupBy("key")
        .agg((1 / (1 + exp(-log_odds))).alias("block_probability"))
    )
    return keyed.join(scores, "key").drop("key", "tokens")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
