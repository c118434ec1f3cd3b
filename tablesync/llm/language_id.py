"""Identify a document's language with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.byte_network import ByteNetwork, split_into_windows, train
from tablesync.llm.documents import balanced_sample, null_to_empty, uniform

UNDETERMINED = "und"
# This batch size keeps the network's intermediate arrays within the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each class. ``network`` is None if there are no languages."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, text: Column) -> Column:
        """Predict the language, returning a struct of ``lang_pred`` and a ``score`` between 0 and 1.

        Class probabilities are averaged over windows, weighted by each window's count of potential letter bytes.
        Ties are broken alphabetically. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model is untrained.
        """

        def classify(texts: pa.Array) -> pa.Array:
            votes = self._votes(
                [_lowercase_utf8(text or b"") for text in texts.to_pylist()]
            )
            labels = pa.array((UNDETERMINED, *self.languages)).take(
                votes.argmax(axis=1)
            )
            scores = votes.max(axis=1) / np.maximum(
                votes.sum(axis=1), np.finfo(float).tiny
            )
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang_pred", "score"]
            )

        text = null_to_empty(text)
        return F.arrow_udf(classify, "lang_pred string, score double")(
            F.when(_has_letter(text), text).cast("binary")
        )

    def _votes(self, texts: list[bytes]) -> np.ndarray:
        """Return weighted votes per text. Column 0 (``und``) stays zero, so it is chosen only if no window votes."""
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        windows, text_indices = split_into_windows(texts)
        for start in range(0, len(windows) if self.network else 0, _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            is_letter = (windows[batch] >= ord("a")) & (windows[batch] <= ord("z")) | (
                windows[batch] >= 0x80
            )
            weighted_probs = self.network.probabilities(windows[batch]) * is_letter.sum(
                axis=1, keepdims=True
            )
            np.add.at(votes[:, 1:], text_indices[batch], weighted_probs)
        return votes


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    excerpt_chars: int = 1_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on the rows of ``docs`` that have a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_examples`` rows, balanced across languages, and collects one excerpt of at most
    ``excerpt_chars`` from each. Sampling is hash-based, so it does not depend on partitioning.
    """
    text = null_to_empty(F.col("text"))
    start = uniform(F.lit(seed), text) * F.greatest(
        F.length(text) - excerpt_chars, F.lit(0)
    )
    excerpt = F.substring(text, start.cast("int") + 1, excerpt_chars)
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), excerpt.alias("text")
    )
    sampled = balanced_sample(labelled, "lang", max_examples, seed).filter(
        _has_letter(F.col("text"))
    )
    examples = sorted(sampled.select("lang", F.col("text").cast("binary")).collect())
    if not examples:
        return LanguageModel()

    languages = sorted({example.lang for example in examples})
    class_ids = np.array([languages.index(example.lang) for example in examples])
    texts = [_lowercase_utf8(example.text) for example in examples]
    network = train(
        texts, class_ids, filters_per_width=filters_per_width, steps=steps, seed=seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its text and without a shuffle."""
    return docs.select("doc_id", model.predict(F.col("text")).alias("guess")).select(
        "doc_id", "guess.*"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _lowercase_utf8(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode()
