"""All credentials and tokens in these tests are fake."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from tablesync.llm import queries, randomness
from tablesync.llm.randomness import (
    ALPHABETS,
    filter_random_tokens,
    with_randomness_tests,
)
from tablesync.runtime.frames import literal_rows
from tests.support import collect_rows

# Maps each secret type to its regex, the capture group holding the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "API_key",
    "toKen",
    "=",
    " : ",
    '"',
    "short",
    "AKIA",
    "0123ABCD",
    "0123abcd4567",
    "😀",
    "\n",
]
NON_SECRET_TEXTS = [
    "donaudampfschifffahrtsgesellschaft",
    "THISISAVERYLOUDHEADLINEINDEED",
    "AbstractSingletonProxyFactoryBeanImplementation",
    "maximum_number_of_concurrent_requests",
    "/usr/local/share/applications/settings",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "-" * 70,
]


def scan_with_regex(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(serialized.count(kind) for kind in SECRET_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.mark.parametrize(
    ("token", "failing"),
    [
        ("0ff00f0f00ff0ff0f00ff00f0f0ff00f", "p_symbols"),
        ("kqzwbxmfjdvhygcpntlrsoeuai", "p_classes"),
        ("08192a3b4c5d6e7f7869584a3b2c1d0e", "p_runs"),
        ("00112233445566778899aabbccddeeff", "p_serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, failing):
    p_values_df = with_randomness_tests(
        literal_rows(spark, [(token,), (None,), ("no such encoding",)], "token string")
    )
    (p_value,), null_token_row, unknown_encoding_row = collect_rows(
        p_values_df.select(failing)
    )
    assert p_value < 0.001 and null_token_row == unknown_encoding_row == (None,)


def test_randomness_results_are_independent_of_chunk_size(spark, monkeypatch):
    rng = random.Random(0)
    random_tokens = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS.values()
        for size in (2, 21, 22, 200)
    ]
    tokens_df = literal_rows(
        spark, zip([*NON_SECRET_TEXTS, *random_tokens, "", None]), "token string"
    )
    expected = collect_rows(with_randomness_tests(tokens_df))
    monkeypatch.setattr(randomness, "_STRETCH_CHARS", 7)
    assert collect_rows(with_randomness_tests(tokens_df)) == expected


def test_filter_applies_benjamini_hochberg_per_length_bucket(spark):
    p_values = {
        20: [0.001, 0.035, 0.038, 0.05, 0.07],
        31: [0.5],
        32: [0.035, 0.5, 0.6, 0.7],
        64: [0.2] + [0.06] * 9,
    }
    rows = [("hex", length, p) for length, values in p_values.items() for p in values]
    p_values_df = literal_rows(
        spark, rows, "encoding string, length int, p_value double"
    )
    assert collect_rows(filter_random_tokens(p_values_df, "p_value", 0.1)) == sorted(
        rows[5:]
    )
