"""Resample a corpus to match target domain weights, where a document may belong to several domains.

A classifier trained on a labelled table gives document `i` a posterior `p[i, d]` for each domain. Sampled at
rate `r[i]`, it is expected to add `r[i] * tokens[i] * p[i, d]` tokens to domain `d`. The rates minimise the squared
errors between these totals and the targets, each divided by the domain's available tokens. They are fitted by
accelerated projected gradient descent (Beck and Teboulle, SIAM J. Imaging Sciences, 2009) from a uniform rate.

Each step updates a rate by the dot product of its posteriors and a per-domain vector. Tasks replay these small
vectors instead of storing rates, so each step is one scan of a narrow table and the lineage does not grow.
"""

import math
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
)

from meterline.llm.frames import uniform_draw
from meterline.llm.subword_classifier import SubwordClassifier
from meterline.llm.tokenization import token_count
from meterline.scratch import materialize

# When `size` is None, retry with a smaller size if a domain misses its target by more than this fraction of all tokens.
WEIGHT_TOLERANCE = 0.005


@dataclass(frozen=True)
class Mixture:
    """Target mixture: `weights` by domain, and output `size` as a multiple of the corpus token count.

    Tokens are words by default. With a `tokenizer_file` they are the token ids produced by packing, where an empty text
    has one. Tokenizing costs about as much as classification, and matters when domains differ in tokens per word.

    If `size` is None, the largest size that oversamples no domain is used, so a corpus that already matches the
    weights is kept in full. Domains absent from the corpus are ignored when choosing this size.

    Known domains without a weight default to 0. Weights of domains unknown to the classifier are redistributed
    among the rest; if none remain, the corpus keeps its proportions. Rates are capped at `max_rate`, so 1 disables
    oversampling. Infeasible targets are approximated as closely as the rates allow. The descent stops when a step
    changes no total by more than `tolerance` of all tokens, or with a warning after `max_steps`.
    """

    weights: Mapping[str, float]
    size: float | None = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 1
    tokenizer_file: str | None = None

    def __post_init__(self) -> None:
        if min(self.size or 0, self.max_rate, *self.weights.values()) < 0:
            raise ValueError("Weights, size and rates cannot be negative.")


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent history, replayed to compute the sampling rate of any document."""

    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()
    converged: bool = True
    residual: float = 0.0

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = previous = np.full(len(posteriors), self.first_rate, np.float64)
        for iteration, step in enumerate(self.steps):
            rates, previous = (
                np.clip(
                    _ahead(rates, previous, iteration) + posteriors @ step,
                    0,
                    self.max_rate,
                ),
                rates,
            )
        return rates


def _ahead(current: np.ndarray, previous: np.ndarray, iteration: int) -> np.ndarray:
    """Return the Nesterov momentum look-ahead point for the rates or their token totals."""
    return current + max(0, iteration - 1) / (iteration + 2) * (current - previous)


def plan_mixture(
    docs: DataFrame, classifier: SubwordClassifier, mixture: Mixture
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `memberships` (domain and posterior), `rate` and sampled `copies` for each row.

    `copies` is the rate stochastically rounded using a hash of `doc_id`, so its expected value is the rate. Texts
    without tokens do not affect the fit. Duplicate rows are each counted and get the same result.
    Other columns are ignored. The texts are read once and never shuffled.

    Every row also reports whether the descent `converged`, and its `residual`: the largest absolute difference
    between a domain's expected and target tokens, as a fraction of the total target.
    """
    classified = _classify(docs, classifier, mixture)
    state = _fit_rates(classified, classifier.classes, mixture)
    domains = lit([str(name) for name in classifier.classes]).cast("array<string>")
    return classified.withColumn("rate", _sampling_rate(state)).select(
        "doc_id",
        "n_tokens",
        arrays_zip(
            domains.alias("domain"), col("probabilities").alias("posterior")
        ).alias("memberships"),
        "rate",
        _draw_copy_count(col("rate"), mixture),
        lit(state.converged).alias("converged"),
        lit(state.residual).alias("residual"),
    )


def mix(docs: DataFrame, classifier: SubwordClassifier, mixture: Mixture) -> DataFrame:
    """Return each input row as many times as `plan_mixture` samples it.

    Full rows are materialized with their posteriors and never shuffled.
    """
    classified = _classify(docs, classifier, mixture, struct("*").alias("row"))
    sampled = classified.select(
        "row",
        _draw_copy_count(
            _sampling_rate(_fit_rates(classified, classifier.classes, mixture)), mixture
        ),
    )
    return sampled.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def mixture_report(plan: DataFrame) -> DataFrame:
    """Aggregate available, expected and sampled token counts by `domain`."""
    tokens = col("n_tokens") * col("posterior")
    return (
        plan.select("n_tokens", "rate", "copies", inline("memberships"))
        .groupBy("domain")
        .agg(
            F.sum(tokens).alias("available_tokens"),
            F.sum(tokens * col("rate")).alias("expected_tokens"),
            F.sum(tokens * col("copies")).alias("drawn_tokens"),
        )
    )


def _classify(
    docs: DataFrame,
    classifier: SubwordClassifier,
    mixture: Mixture,
    *extra_cols: Column,
) -> DataFrame:
    spark, text = docs.sparkSession, col("text")
    columns = [
        classifier.predict(spark, text).alias("prediction"),
        "doc_id",
        *extra_cols,
    ]
    if mixture.tokenizer_file:
        classified = docs.select(
            *columns, token_count(spark, text, mixture.tokenizer_file).alias("n_tokens")
        )
    else:
        classified = docs.select(*columns).withColumn(
            "n_tokens", col("prediction.words")
        )
    return materialize(
        classified.select("prediction.probabilities", *classified.columns[1:])
    )


def _fit_rates(classified: DataFrame, domains: list, mixture: Mixture) -> _DescentState:
    weights = np.array([mixture.weights.get(name, 0.0) for name in domains])
    if not weights.any():
        return _DescentState(
            min(1.0 if mixture.size is None else mixture.size, mixture.max_rate),
            mixture.max_rate,
        )
    available = _expected_tokens(classified, _DescentState(1, 1), len(domains))
    shares = weights / weights.sum() * available.sum()
    fit_for_size = partial(_run_descent, classified, mixture, available, shares)
    if mixture.size is not None:
        return fit_for_size(mixture.size)[0]

    def max_feasible_size(tokens: np.ndarray) -> float:
        is_limiting = (shares > 0) & (available >= 1)
        return (tokens[is_limiting] / shares[is_limiting]).min(initial=1)

    # The scarcest domain's target may be infeasible if some of its tokens are in documents dominated by another domain.
    state, totals = fit_for_size(max_feasible_size(available))
    while state.residual > WEIGHT_TOLERANCE:
        candidate, totals = fit_for_size(max_feasible_size(totals))
        if candidate.residual > state.residual / 2 or not totals.any():
            break
        state = candidate
    return state


def _run_descent(
    classified: DataFrame,
    mixture: Mixture,
    available: np.ndarray,
    shares: np.ndarray,
    size: float,
) -> tuple[_DescentState, np.ndarray]:
    """Fit rates to the token targets `size * shares`, returning the final state and expected tokens per domain."""
    state = _DescentState(min(size, mixture.max_rate), mixture.max_rate)
    targets = shares * size
    totals = previous = available * state.first_rate
    for iteration in range(mixture.max_steps):
        # Posteriors sum to 1, so with this residual scaling the largest safe step size is exactly 1.
        step = (targets - _ahead(totals, previous, iteration)) / np.maximum(
            available, 1
        )
        state = replace(state, steps=(*state.steps, step))
        totals, previous = _expected_tokens(classified, state, len(shares)), totals
        if np.abs(totals - previous).max() <= mixture.tolerance * targets.sum():
            break
    else:
        warnings.warn(
            f"The sampling rates were still changing after {mixture.max_steps} steps.",
            stacklevel=3,
        )
        state = replace(state, converged=False)
    return (
        replace(
            state,
            residual=float(np.abs(totals - targets).max() / max(targets.sum(), 1)),
        ),
        totals,
    )


def _sampling_rate(state: _DescentState) -> Column:
    @arrow_udf("double")
    def sampling_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(state.rates(_to_matrix(posteriors)))

    return sampling_rate("probabilities")


def _expected_tokens(
    classified: DataFrame, state: _DescentState, num_domains: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_domains)
        for batch in batches:
            posteriors = _to_matrix(batch["probabilities"])
            totals += (
                state.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"totals": [totals]})

    partition_totals = classified.select("probabilities", "n_tokens").mapInArrow(
        sum_partition, "totals array<double>"
    )
    sums = [
        coalesce(F.sum(col("totals")[domain]), lit(0.0))
        for domain in range(num_domains)
    ]
    return np.array(partition_totals.agg(*sums).first())


def _draw_copy_count(rate: Column, mixture: Mixture) -> Column:
    return floor(rate + uniform_draw(mixture.seed, "doc_id")).alias("copies")


def _to_matrix(rows: pa.Array) -> np.ndarray:
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(1, len(rows)))
