"""Resample a corpus to target domain weights using soft domain assignments.

A document with sampling rate r, n tokens and posterior p contributes r * n * p expected tokens to a domain. Rates
are fitted by projected gradient descent to minimise the squared error between domain totals and their targets. Each
step is one aggregation over a narrow table, returning a value per domain. Only native Spark expressions are used.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import KEY, uniform, join_decisions
from tablesync.llm.domains import DomainClassifier
from tablesync.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Number of steps between materializations of the rates, to keep the expression tree small.
_CHECKPOINT_INTERVAL = 8
# Relative tolerance for meeting a target. For a target of 0, it is relative to the sum of all targets.
_TARGET_TOLERANCE = 0.005
# Replicate rows in batches of this size to keep memory usage low even at very high sampling rates.
_COPIES_PER_BATCH = 2**14


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the ``available``, ``targeted`` and ``expected`` token counts per domain.

    ``rates`` contains ``KEY``, ``tokens``, ``posteriors`` (in the same domain order) and ``rate``.
    """

    rates: DataFrame
    available: dict[str, float]
    targeted: dict[str, float]
    expected: dict[str, float]

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of ``docs`` as a ``document`` struct with its sampling rate and number of ``copies``.

        ``copies`` is the rate after unbiased, hash-based stochastic rounding. Duplicate rows get the same count.
        """
        copies = F.floor(F.col("rate") + uniform(F.lit(seed), *KEY))
        return join_decisions(docs, self.rates, "inner").withColumn("copies", copies)

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the resampled corpus, with each row of ``docs`` emitted unchanged ``copies`` times."""
        sampled = self.draw(docs, seed).filter(F.col("copies") > 0)
        remaining = F.explode(
            F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH))
        ).alias("left")
        repeats = F.explode(
            F.array_repeat(
                F.lit(0), F.least("left", F.lit(_COPIES_PER_BATCH)).cast("int")
            )
        )
        return (
            sampled.select("document", remaining)
            .select("document", repeats)
            .select("document.*")
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit nonnegative sampling rates that split ``total_tokens`` across domains in proportion to ``weights``.

    ``total_tokens`` defaults to the corpus token count. Unweighted domains have a target of 0, and the weight of any
    domain with less than one token in the corpus is redistributed. Unreachable targets are approximated as closely
    as the bounds allow, with a warning for each missed target. Documents without words keep a rate of 1, as do all
    documents if the corpus contains no weighted domain.

    Args:
        max_rate: upper bound on the rates. If unset, rare domains are oversampled as much as their targets require.
        tolerance: stop when a step changes no domain's token count by more than this fraction of the corpus.
        max_steps: iteration limit. If reached without convergence, log a warning and return the current rates.
    """
    if min(weights.values(), default=0) < 0 or (max_rate is not None and max_rate < 1):
        raise ValueError(
            "weights must not be negative, and max_rate must be at least 1"
        )
    domains = classifier.domains
    rates = materialize(classifier.memberships(docs)).withColumn("rate", F.lit(1.0))
    available = expected = _expected_tokens(rates, domains)
    corpus_tokens = sum(available.values())
    active_weights = {
        domain: weights.get(domain, 0) for domain in domains if available[domain] >= 1
    }
    if not any(active_weights.values()):
        log.warning("no weighted domain occurs in the corpus, so it is left unmixed")
        return Mixture(rates, available, available, available)
    tokens_per_weight = (corpus_tokens if total_tokens is None else total_tokens) / sum(
        active_weights.values()
    )
    targets = {
        domain: active_weights.get(domain, 0) * tokens_per_weight for domain in domains
    }

    for step in range(1, max_steps + 1):
        # Errors are normalized by domain tokens and updates by document tokens, so a step size of 1 always descends.
        gradient = sum(
            F.col("posteriors")[domains.index(domain)]
            * ((expected[domain] - targets[domain]) / available[domain])
            for domain in active_weights
        )
        rate = F.greatest(F.col("rate") - gradient, F.lit(0.0))
        rates = rates.withColumn(
            "rate", rate if max_rate is None else F.least(rate, F.lit(max_rate))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = materialize(rates)
        previous, expected = expected, _expected_tokens(rates, domains)
        if all(
            abs(expected[domain] - previous[domain]) <= tolerance * corpus_tokens
            for domain in domains
        ):
            break
    else:
        log.warning(
            "the rates have not settled after %d steps: %s tokens for %s",
            max_steps,
            expected,
            targets,
        )
    _warn_on_missed_targets(expected, targets)
    return Mixture(rates, available, targets, expected)


def _warn_on_missed_targets(
    expected: Mapping[str, float], targets: Mapping[str, float]
) -> None:
    for domain, target in targets.items():
        if abs(expected[domain] - target) > _TARGET_TOLERANCE * (
            target or sum(targets.values())
        ):
            log.warning(
                "%s misses its target: %.0f tokens are expected for %.0f",
                domain,
                expected[domain],
                target,
            )


def _expected_tokens(rates: DataFrame, domains: tuple[str, ...]) -> dict[str, float]:
    """Sum the expected tokens per domain, using decimals so the fitted rates do not depend on partitioning."""
    if not domains:
        return {}
    tokens = F.col("rate") * F.col("rows") * F.col("tokens")
    totals = (
        F.sum((tokens * F.col("posteriors")[index]).cast("decimal(28,4)"))
        for index in range(len(domains))
    )
    return {
        domain: float(total or 0)
        for domain, total in zip(domains, rates.agg(*totals).first())
    }
