from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm.isolation_forest import IsolationForest
from tablesync.llm.quality import (
    QualityRules,
    assess_quality,
    calibrate_threshold,
    drop_low_quality,
)
from tablesync.llm.rule_statistics import measure
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import generate_text
from tests.support import collect_rows


def test_text_statistics_match_hand_computed_values():
    stats = measure("a b c <É>\n \na b c <É>\nX a b #".encode())
    assert stats._asdict() == {
        "n_words": 11,
        "word_chars": 17,
        "n_symbols": 5,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "n_lines": 3,
        "n_capitals": 1,
        "n_punctuation": 5,
        "n_short_words": 7,
        "n_top_word": 2,
    }


def test_isolation_forest_detects_outlier_and_is_neutral_when_fit_on_constant_data():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 2)), [9, 9]])
    scores = IsolationForest.fit(
        points, np.ones(2), trees=100, points_per_tree=256, seed=0
    ).scores(points)
    assert scores[-1] > 0.8 > scores[:-1].max() and np.median(scores) < 0.5
    constant_forest = IsolationForest.fit(
        np.ones((9, 2)), np.ones(2), trees=3, points_per_tree=256, seed=0
    )
    assert constant_forest.scores(points) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("good", "bad", "cost", "threshold"),
    [
        ([0.3, 0.4], [0.6, 0.8], 2, 0.5),
        ([0.3, 0.7], [0.5, 0.5, 0.9], 2, 0.8),
        ([0.3, 0.7], [0.5, 0.5, 0.9], 1, 0.4),
        ([0.5], [0.5, 0.5, 0.5], 2, 1),
        ([0.3, 0.9], [], 2, 1),
        ([], [0.3, 0.9], 2, 1),
    ],
)
def test_threshold_minimizes_misclassification_cost(spark, good, bad, cost, threshold):
    rows = [(score, True) for score in good] + [(score, False) for score in bad]
    scored_df = literal_rows(spark, rows, "score double, good boolean")
    assert calibrate_threshold(scored_df, cost) == pytest.approx(threshold)


def test_classifies_held_out_documents_correctly(sample):
    labels_df = sample("labels")
    quality_df = assess_quality(
        sample("documents"),
        labels_df.filter("doc_id % 2 = 0"),
        QualityRules(max_fit_rows=150),
    )
    held_out_df = quality_df.filter(~F.col("base_failed")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_by_label = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.1


def test_falls_back_to_exact_rule_thresholds_without_usable_labels(spark, docs_of):
    passage = generate_text(1, 25)
    texts = [
        generate_text(2, 49),
        generate_text(2, 50),
        f"{passage} {generate_text(3, 50)} {passage}",
        f"{passage} {generate_text(3, 49)} {passage}",
    ]
    labels_df = literal_rows(
        spark,
        [(None, 0), (1, None), (2, 1), (2, 0), (99, 1)],
        "doc_id bigint, quality int",
    )
    docs_df = docs_of([*enumerate(texts), (1, texts[1]), (1, None)])
    assert collect_rows(drop_low_quality(docs_df, labels_df)) == [
        (1, texts[1]),
        (1, texts[1]),
        (2, texts[2]),
    ]
