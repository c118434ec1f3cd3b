from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.domains import DomainClassifier
from tablesync.llm.mixing import fit_mixture
from tablesync.runtime.frames import literal_rows
from tests.support import data_dir, collect_rows

# Synthetic domain vocabularies with one word in common.
WORDS = {"code": ["def", "return", "for"], "news": ["said", "today", "for"]}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (doc_id, " ".join(words * 5), domain)
        for doc_id, (domain, words) in enumerate(WORDS.items())
    ]
    rows += [(7, None, "wordless"), (8, "def", None), (9, "def", "unlisted")]
    labelled_df = literal_rows(spark, rows, "doc_id bigint, text string, domain string")
    return DomainClassifier.fit(labelled_df, labelled_df, [*WORDS, "wordless"])


@pytest.fixture
def corpus(docs_of):
    rng = random.Random(0)
    return docs_of(
        (
            doc_id,
            " ".join(rng.choices(WORDS["code"] * 2 + WORDS["news"], k=1 + doc_id % 9)),
        )
        for doc_id in range(600)
    )


@pytest.fixture
def skewed(docs_of):
    """Return a corpus in which 1% of tokens belong to the news domain."""
    return docs_of(
        (doc_id, " ".join(WORDS["code" if doc_id else "news"] * 10))
        for doc_id in range(100)
    )


def test_posteriors_are_soft_and_unaffected_by_duplicate_rows(docs_of, classifier):
    texts = [None, "said", "def said", "def def for", "words of no domain"]
    memberships_df = classifier.memberships(
        docs_of([*enumerate(texts), (5, "said"), (5, "said")])
    )
    empty, single, duplicated, ambiguous, code, unknown = collect_rows(
        memberships_df.select("tokens", "rows", "posteriors")
    )
    assert classifier.domains == ("code", "news")
    assert (empty[2], ambiguous[2], unknown[2]) == ([0, 0], [0.5, 0.5], [0.5, 0.5])
    assert (
        single[2] == duplicated[2] == pytest.approx([0.1 / 5.2, 5.1 / 5.2], abs=1e-4)
        and duplicated[1] == 2
    )
    assert 0.98 < code[2][0] < 1


@pytest.mark.parametrize(("news", "reachable"), [(0.5, True), (0.98, False)])
def test_sampling_rates_solve_bounded_least_squares(
    corpus, classifier, news, reachable
):
    mixture = fit_mixture(
        corpus,
        classifier,
        {"code": 1 - news, "news": news},
        max_rate=2.5,
        tolerance=1e-6,
    )
    tokens, posteriors, rates = map(
        np.array,
        zip(*collect_rows(mixture.rates.select("tokens", "posteriors", "rate"))),
    )
    expected_tokens = tokens * rates @ posteriors
    target_tokens = tokens.sum() * np.array([1 - news, news])
    assert list(mixture.expected.values()) == pytest.approx(expected_tokens, abs=0.1)
    assert (expected_tokens == pytest.approx(target_tokens, rel=0.002)) == reachable

    gradient = posteriors @ ((expected_tokens - target_tokens) / (tokens @ posteriors))
    assert np.clip(rates - gradient, 0, 2.5) == pytest.approx(rates, abs=0.01)


def test_upsamples_rare_domain_to_target(skewed, classifier, caplog):
    mixture = fit_mixture(skewed, classifier, {"code": 1, "news": 1})
    assert mixture.expected == pytest.approx({"code": 1_500, "news": 1_500}, rel=0.001)
    assert mixture.resample(skewed).filter("doc_id = 0").count() == pytest.approx(
        50, abs=1
    )
    assert "misses its target" not in caplog.text


def test_warns_when_optimizer_converges_off_target(skewed, classifier, caplog):
    fit_mixture(skewed, classifier, {"code": 1, "news": 1}, max_rate=4)
    assert "news misses its target: 120 tokens are expected for 1500" in caplog.text
    assert "code misses" not in caplog.text


def test_resample_emits_all_copies_at_high_sampling_rate(skewed, classifier):
    mixture = fit_mixture(skewed, classifier, {"news": 1}, total_tokens=1_500_000)
    sampled_rows = collect_rows(
        mixture.draw(skewed).filter("copies > 0").select("document.doc_id", "copies")
    )
    assert (
        collect_rows(mixture.resample(skewed).groupBy("doc_id").count())
        == sampled_rows
        == [(0, pytest.approx(50_000, abs=5))]
    )


def test_warns_when_optimizer_does_not_converge(corpus, classifier, caplog):
    fit_mixture(corpus, classifier, {"code": 1, "news": 1}, max_steps=1)
    assert "have not settled" in caplog.text


def test_resampled_row_counts_approximate_sampling_rates(corpus, classifier):
    mixture = fit_mixture(
        corpus, classifier, {"code": 1, "news": 1, "absent": 5}, total_tokens=4_000
    )
    sampled_rows = collect_rows(
        mixture.draw(corpus).select("document.doc_id", "copies", "rate")
    )
    resampled_df = mixture.resample(corpus.repartition(3))
    assert all(abs(copies - rate) < 1 for _, copies, rate in sampled_rows)
    assert collect_rows(resampled_df.groupBy("doc_id").count()) == [
        row[:2] for row in sampled_rows if row[1]
    ]
    assert resampled_df.agg(F.sum(F.size(F.split("text", " ")))).first()[
        0
    ] == pytest.approx(4_000, rel=0.05)


def test_resample_is_noop_without_labels(odd_docs):
    empty_classifier = DomainClassifier.fit(
        odd_docs, odd_docs.withColumn("domain", F.lit(None)), WORDS
    )
    assert collect_rows(
        fit_mixture(odd_docs, empty_classifier, {"code": 1}).resample(odd_docs)
    ) == collect_rows(odd_docs)


def test_sample_corpus_mixture_matches_target_weights_by_true_language(spark, sample):
    rates_df = queries.mixing_rates(spark, data_dir("sf0.01")).join(
        sample("documents"), "doc_id"
    )
    tokens_by_language = dict(
        collect_rows(
            rates_df.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens")))
        )
    )
    for language, expected_tokens in tokens_by_language.items():
        assert expected_tokens / sum(tokens_by_language.values()) == pytest.approx(
            queries.DOMAIN_WEIGHTS[language], abs=0.005
        )
