from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.byte_network import ByteNetwork, split_into_windows, init_network
from tablesync.llm.documents import balanced_sample
from tablesync.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(sample):
    return fit_language_model(with_conflicting_columns(sample("documents")), steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in init_network(3, 2, rng))
    )
    windows = split_into_windows([rng.bytes(size) for size in (128, 40, 3)])[0]
    classes = np.arange(3)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[classes, classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        for index in np.argsort(-abs(gradient), axis=None)[:3]:
            baseline_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            )


def test_classifies_held_out_documents_correctly_despite_corrupted_labels(
    spark, sample, tmp_path
):
    true_labels = dict(collect_rows(sample("documents").select("doc_id", "lang")))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    sample("documents").withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = collect_rows(
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert [doc_id for doc_id, _ in predictions] == held_out_ids
    assert (
        np.mean(
            [prediction == true_labels[doc_id] for doc_id, prediction in predictions]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(sample, docs_of, model):
    def get_longest_text(language: str) -> str:
        return (
            sample("documents")
            .filter(F.col("lang") == language)
            .orderBy(F.desc("n_chars"))
            .first()
            .text
        )

    mixed_text = get_longest_text("en")[:1_500] + get_longest_text("de")[:4_500]
    ((_, prediction, score),) = collect_rows(
        identify_languages(docs_of([(1, mixed_text)]), model)
    )
    assert prediction == "de" and 0.5 < score < 0.9


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    predictions = collect_rows(
        odd_docs.select("text", model.predict(F.col("text")).alias("guess")).select(
            "text", "guess.*"
        )
    )
    assert (
        len(predictions)
        == len(EDGE_CASE_ROWS)
        == identify_languages(with_conflicting_columns(odd_docs), model).count()
    )
    for text, prediction, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction in model.languages and 0 < score <= 1
            if has_letter
            else (prediction, score) == ("und", 0)
        )


@pytest.mark.parametrize(("label", "guesses"), [(None, {"und"}), ("la", {"und", "la"})])
def test_model_trained_on_zero_or_one_language_returns_predictions(
    odd_docs, label, guesses
):
    model = fit_language_model(odd_docs.withColumn("lang", F.lit(label)), steps=2)
    assert {
        prediction
        for _, prediction, _ in collect_rows(identify_languages(odd_docs, model))
    } == guesses


def test_balanced_sample_is_bounded_favours_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id % 2 = 0 THEN 'usual' END AS lang"
    )
    sampled_rows = collect_rows(balanced_sample(df, "lang", 100))
    assert (
        len(sampled_rows) == 100
        and [label for _, label in sampled_rows].count("rare") == 20
    )
    assert collect_rows(balanced_sample(df.repartition(3), "lang", 100)) == sampled_rows
