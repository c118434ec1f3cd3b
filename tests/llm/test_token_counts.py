from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablesync.llm import queries, token_counts
from tablesync.llm.token_counts import TokenCounter, count_merges, count_tokens
from tablesync.llm.vocabularies import BYTE_LEVEL_PATTERN, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import data_dir, sort_rows, collect_rows

TOKENIZER_FILES = [
    queries.TOKENIZER_FILE,
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
]
FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "aaa",
    "the",
    "ing",
    "'s",
    "12",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "é",
    "😀",
    "\0",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Callable[[str], list]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    if name.endswith(".json"):
        return Tokenizer.from_file(get_tokenizer_path(name)).encode
    lines = Path(get_tokenizer_path(name)).read_text().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


@cache
def counter(name: str) -> TokenCounter:
    return TokenCounter(load_vocabulary(get_tokenizer_path(name)))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_token_count_matches_reference_tokenizer(name, text):
    assert counter(name).count(text) == len(library(name)(text))


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
@settings(database=None, deadline=None)
def test_heap_merge_count_matches_naive_bpe_including_tied_ranks(text, ranks):
    symbols = list(text)
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert len(text) - count_merges(
        list(text), lambda left, right: ranks.get(left + right)
    ) == len(symbols)


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_CHUNKS", 5)
    token_counter = TokenCounter(counter(TOKENIZER_FILES[0]).vocabulary)
    text = " ".join(map(str, range(50)))
    assert (
        token_counter.count(text) == len(library(TOKENIZER_FILES[0])(text))
        and len(token_counter) <= 5
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"pre_tokenizer": {"type": "Whitespace"}}, "byte-level"),
        (
            {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True}},
            "byte-level",
        ),
        ({"model": {"type": "BPE", "dropout": 0.1}}, "always apply"),
        (
            {
                "added_tokens": [
                    {"content": "<mask>", "single_word": False, "lstrip": True}
                ]
            },
            "added tokens",
        ),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change, complaint):
    config_path = tmp_path / "altered.json"
    config_path.write_text(
        json.dumps(
            json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
            | change
        )
    )
    with pytest.raises(ValueError, match=complaint):
        load_vocabulary(str(config_path))


@pytest.mark.parametrize("name", TOKENIZER_FILES[:3])
def test_counts_tokens_for_all_edge_case_rows(odd_docs, name):
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    counts_df = count_tokens(
        with_conflicting_columns(odd_docs), counter(name).vocabulary, limit=1
    )
    assert collect_rows(counts_df) == sort_rows(
        (*row, row[2] > 1) for row in expected_counts
    )


def test_sample_corpus_token_counts_match_reference_tokenizer(spark, sample):
    expected = [
        (doc_id, len(library(TOKENIZER_FILES[0])(text)))
        for doc_id, text in collect_rows(sample("documents").select("doc_id", "text"))
    ]
    assert (
        collect_rows(
            queries.token_counts(spark, data_dir("sf0.01")).select("doc_id", "n_tokens")
        )
        == expected
    )
