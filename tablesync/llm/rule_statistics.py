"""Text statistics used by the quality rules, computed in one pass over each full text."""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.documents import null_to_empty

# Markup and decorative characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
SHORT_WORD_BYTES = 3

_SPACES = string.whitespace.encode()
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class RuleStatistics(NamedTuple):
    """Per-text counts. Words are split on ASCII whitespace and lines on line feeds. Characters are code points.

    Attributes:
        word_chars: Total characters in all words.
        n_dup_lines: Non-blank lines that duplicate an earlier line.
        n_repeat_words: Words covered by a repeated trigram, including its first occurrence.
        n_short_words: Words of up to three bytes that start with a letter, a proxy for stop words in most languages.
        n_top_word: Occurrences of the most frequent word.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_punctuation: int
    n_short_words: int
    n_top_word: int


def measure(text: bytes) -> RuleStatistics:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return RuleStatistics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_SPACES + _CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=count_bytes(_CAPITALS),
        n_punctuation=count_bytes(_PUNCTUATION),
        n_short_words=sum(
            n
            for word, n in frequencies.items()
            if len(word) <= SHORT_WORD_BYTES and word[:1].isalpha()
        ),
        n_top_word=max(frequencies.values(), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    if len(frequencies) == len(trigrams):
        return 0
    starts = [
        start
        for start, frequency in enumerate(map(frequencies.__getitem__, trigrams))
        if frequency > 1
    ]
    return 3 + sum(
        min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    counts = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(
        -1, len(RuleStatistics._fields)
    )
    return pa.StructArray.from_arrays(list(counts.T), RuleStatistics._fields)


def rule_statistics(text: Column) -> Column:
    """Return a struct column with the ``RuleStatistics`` fields. All fields are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in RuleStatistics._fields)
    return F.arrow_udf(_compute_batch_statistics, schema)(
        null_to_empty(text).cast("binary")
    )
