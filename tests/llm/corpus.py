"""Synthetic text data for the corpus operator tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE two",
    "Ünï İstanbul ΣΑΣ KK 😀 漢字 no-break em\x1cgroup\x85next \x00 nul",
    "line\nline\n\n \nline\r\nline\r\n",
    "a a a a a a a a a a a a",
    "12345 !!! <s> </s> <|endoftext|>  ▁▁ x",
    "x" * 30_000,
    generate_text(1, 40_000),
]
# One row per edge-case text, plus a duplicate row, a duplicate id with different text, and rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (None, None),
]

CONFLICTING_COLUMN_NAMES = (
    "id_hash text_hash document count hash bytes rate copies tokens fingerprint words position kept kind hex "
    "score domain prefix depth slot window good col _salt odd.name"
).split()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns to ``docs`` whose names collide with the operators' internal column names."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
