"""A naive Bayes classifier over hashed words that estimates each document's domain probabilities.

Training and inference use joins and aggregations. The model is a table with at most ``WORD_BUCKETS`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import KEY, balanced_sample, select_keyed_docs
from tablesync.runtime.scratch import materialize

WORD_BUCKETS = 2**17
# Together with WORD_BUCKETS, this keeps the broadcast model below 100 MB.
MAX_DOMAINS = 64
_SMOOTHING = 0.1
# Log-probabilities are stored as integer multiples of this unit, so results do not depend on summation order.
_LOG_PROB_UNIT = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model whose ``weights`` map each word ``bucket`` to an array of log-probabilities, one per domain."""

    domains: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Collection[str],
        max_examples: int = 20_000,
    ) -> DomainClassifier:
        """Train on a domain-balanced sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

        Labels are sampled first, so only their texts are fetched. If texts share an ID, the lexicographic minimum is
        used. Null labels and labels outside ``domains`` are ignored. Domains whose examples have no words are omitted.
        """
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"at most {MAX_DOMAINS} domains are supported")
        valid_labels = labels.select("doc_id", F.col("domain").cast("string")).filter(
            F.col("domain").isin(*domains)
        )
        sampled = select_keyed_docs(docs).join(
            F.broadcast(balanced_sample(valid_labels, "domain", max_examples)), "doc_id"
        )
        examples = sampled.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
        words = examples.select("domain", F.explode(_tokenize()).alias("word"))
        counts = materialize(words.groupBy(_word_bucket(), "domain").count())
        totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))

        def compute_weight(domain: str) -> Column:
            word_count = F.sum(
                F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
            )
            log_total = math.log(totals[domain] + _SMOOTHING * WORD_BUCKETS)
            return ((F.log(word_count + _SMOOTHING) - log_total) / _LOG_PROB_UNIT).cast(
                "bigint"
            )

        weights = counts.groupBy("bucket").agg(
            F.array(*map(compute_weight, totals)).cast("array<bigint>").alias("weights")
        )
        return cls(tuple(totals), weights)

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``rows``), words per row (``tokens``) and domain ``posteriors`` for each ``KEY``.

        Words are far from independent, so the log-likelihood of n words is divided by sqrt(n). This keeps the
        posteriors of mixed or short texts spread across domains. Texts without words get all-zero posteriors.
        """
        words = select_keyed_docs(docs).select(
            *KEY, F.posexplode_outer(_tokenize()).alias("position", "word")
        )
        weighted = words.select(*KEY, "position", _word_bucket()).join(
            F.broadcast(self.weights), "bucket", "left"
        )
        log_likelihoods = [
            F.coalesce(F.sum(F.col("weights")[index]), F.lit(0))
            for index in range(len(self.domains))
        ]
        scored = weighted.groupBy(KEY).agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("rows"),
            F.coalesce(F.max("position") + 1, F.lit(0)).cast("bigint").alias("tokens"),
            F.array(*log_likelihoods).cast("array<bigint>").alias("evidence"),
        )
        scale = _LOG_PROB_UNIT / F.col("rows") / F.sqrt(F.greatest("tokens", F.lit(1)))
        odds = F.transform(
            "evidence", lambda score: F.exp((score - F.array_max("evidence")) * scale)
        )
        normalizer = F.sign("tokens") / F.aggregate(
            "odds", F.lit(0.0), lambda acc, x: acc + x
        )
        posteriors = F.transform("odds", lambda x: x * normalizer)
        return scored.withColumn("odds", odds).select(
            *KEY, "rows", "tokens", posteriors.alias("posteriors")
        )


def _tokenize() -> Column:
    return F.regexp_extract_all("text", F.lit(r"\S+"), 0)


def _word_bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).alias("bucket")
