"""Filter documents by quality using two heuristic rules and isolation forest anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import KEY, select_keyed_docs, uniform, drop_rejected
from tablesync.llm.isolation_forest import IsolationForest
from tablesync.llm.rule_statistics import rule_statistics
from tablesync.runtime.scratch import materialize

# Use only ratios as features, so document length alone does not make an outlier.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_top_word", "n_words"),
)
# Round scores to bound the size of the histogram used to calibrate the threshold.
SCORE_DIGITS = 4
# Baseline weight for selecting a split feature, even if it is uncorrelated with the labels.
_MIN_FEATURE_WEIGHT = 0.02


@dataclass(frozen=True)
class QualityRules:
    """Heuristic rule thresholds and isolation forest training and calibration settings.

    Attributes:
        max_fit_rows: Maximum number of labelled rows used for training. Calibration uses all labelled rows.
        points_per_tree: Subsample size per tree. Kept small because clustered anomalies mask each other in
            large samples.
        rejection_cost: Cost of rejecting a good document relative to keeping a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_fit_rows: int = 10_000
    trees: int = 200
    points_per_tree: int = 64
    rejection_cost: float = 2.0
    seed: int = 0


def assess_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``KEY``, ``doc_id``, rule statistics, ``base_failed``, ``anomaly_score`` and ``kept`` for each row.

    A document is rejected if it fails a heuristic rule (as null and empty texts do) or scores above the threshold.
    The threshold minimizes misclassification cost on the labelled documents that pass the rules.

    Args:
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with nulls are ignored, and duplicate ids use
            the minimum label. The forest rejects nothing unless both classes are present.
    """
    measured = select_keyed_docs(docs).select(
        *KEY, "doc_id", rule_statistics(F.col("text")).alias("counts")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    stats = materialize(
        measured.select(*KEY, "doc_id", "counts.*").withColumn(
            "base_failed", base_failed
        )
    )

    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    labelled = materialize(
        stats.filter(~F.col("base_failed")).join(materialize(doc_labels), "doc_id")
    )
    score = _anomaly_score(_fit_forest(labelled, rules))
    threshold = calibrate_threshold(
        labelled.select(score.alias("score"), "good"), rules.rejection_cost
    )
    scored = stats.withColumn("anomaly_score", score)
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``."""
    return drop_rejected(
        docs, assess_quality(docs, labels, rules).filter(~F.col("kept"))
    )


def calibrate_threshold(scored: DataFrame, rejection_cost: float) -> float:
    """Return the midpoint between adjacent ``score`` values that minimizes cost against the ``good`` labels.

    Ties resolve to the highest threshold. Returns 1, which exceeds every score, if no threshold costs less than
    keeping all rows or if there are no good rows.
    """
    histogram = scored.groupBy("score").agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    )
    scores, good_counts, bad_counts = (
        np.array(sorted(histogram.collect(), reverse=True), float).reshape(-1, 3).T
    )
    gains = np.cumsum(bad_counts - rejection_cost * good_counts)[:-1]
    if not good_counts.any() or gains.max(initial=0) <= 0:
        return 1.0
    last_rejected = gains.argmax()
    return float(scores[last_rejected : last_rejected + 2].mean())


def _ratio_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIOS
        )
    )


def _fit_forest(labelled: DataFrame, rules: QualityRules) -> IsolationForest:
    """Fit the forest, splitting more often on label-correlated features to downweight benign outliers."""
    sample_key = uniform(F.lit(rules.seed), *KEY)
    sampled = labelled.filter(sample_key * labelled.count() < rules.max_fit_rows)
    examples = (
        sampled.orderBy(sample_key)
        .limit(rules.max_fit_rows)
        .select(_ratio_features(), "good")
        .collect()
    )
    features = np.array([vector for vector, _ in examples]).reshape(-1, len(RATIOS))
    labels = np.array([label for _, label in examples], float)
    feature_weights = np.array(
        [
            _MIN_FEATURE_WEIGHT + _explained_variance(values, labels)
            for values in features.T
        ]
    )
    return IsolationForest.fit(
        features, feature_weights, rules.trees, rules.points_per_tree, rules.seed
    )


def _explained_variance(values: np.ndarray, labels: np.ndarray) -> float:
    return (
        np.corrcoef(values, labels)[0, 1] ** 2
        if len(set(values)) > 1 and len(set(labels)) > 1
        else 0.0
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(features.flatten().to_numpy().reshape(-1, len(RATIOS))).round(
                SCORE_DIGITS
            )
        )

    return F.arrow_udf(score_batch, "double")(_ratio_features())
