from __future__ import annotations

import random
import re

import pytest

from tablesync.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows


@pytest.fixture
def benchmark_of(spark):
    return lambda rows: literal_rows(spark, rows, "item_id bigint, text string")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlap(
    docs: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_window.setdefault(
                words[start : start + window_words], set()
            ).add(item_id)
    report = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window_words, len(words)) + 1):
                if words[start:end] in item_ids_by_window:
                    matched_positions.update(range(start, end))
                    matched_item_ids.update(item_ids_by_window[words[start:end]])
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sort_rows(report)


@pytest.mark.parametrize(
    ("shingle_words", "block_shingles"), [(1, 1_000), (3, 15), (9, 1_000)]
)
def test_dense_overlaps_match_reference_across_shingle_and_block_sizes(
    docs_of, benchmark_of, large, shingle_words, block_shingles
):
    rng = random.Random(0)

    def random_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(word_count)
        )

    docs = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(60)]
    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate([3, 4, 5, 5, 6, 9, 20, 20, 30, 30, 30, 30])
    ]
    options = {
        "window_words": 5,
        "shingle_words": shingle_words,
        "block_shingles": block_shingles,
    }
    assert collect_rows(
        contamination_report(docs_of(docs), benchmark_of(items), **options)
    ) == compute_expected_overlap(docs, items, 5)


@pytest.mark.parametrize(("shingle_words", "min_percent"), [(1, 80), (2, 60)])
def test_fuzzy_matching_finds_all_windows_meeting_min_percent(
    docs_of, benchmark_of, shingle_words, min_percent
):
    rng = random.Random(0)
    docs = [rng.choices("aabcde", k=rng.randrange(40)) for _ in range(40)]
    items = [rng.choices("aabcdef", k=size) for size in (1, 4, 6, 15, 15)]

    def get_ngrams(words: list[str], width: int) -> list[list[str]]:
        return [words[start : start + width] for start in range(len(words) - width + 1)]

    def is_fuzzy_match(window: list[str], candidate: list[str]) -> bool:
        width = min(shingle_words, len(window))
        matches = [
            left == right
            for left, right in zip(
                get_ngrams(window, width), get_ngrams(candidate, width)
            )
        ]
        return 100 * sum(matches) >= min_percent * len(matches)

    expected = {
        (doc_id, " ".join(window), start): window == candidate
        for window in (
            window for item in items for window in get_ngrams(item, min(6, len(item)))
        )
        for doc_id, words in enumerate(docs)
        for start, candidate in enumerate(get_ngrams(words, len(window)))
        if is_fuzzy_match(window, candidate)
    }
    tables = docs_of(enumerate(map(" ".join, docs))), benchmark_of(
        enumerate(map(" ".join, items))
    )
    overlaps = find_overlaps(
        *tables, window_words=6, shingle_words=shingle_words, min_percent=min_percent
    )
    assert collect_rows(
        overlaps.occurrences.select("doc_id", "window", "start")
    ) == sorted(expected)
    assert not all(expected.values())


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, benchmark_of):
    items = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (3, "one"),
        (None, generate_text(3, 12)),
        (10, "One!"),
        (11, EDGE_CASE_TEXTS[-1][-200:]),
    ]
    report_df = contamination_report(
        with_conflicting_columns(odd_docs),
        with_conflicting_columns(benchmark_of(items)),
    )
    assert collect_rows(report_df) == compute_expected_overlap(
        EDGE_CASE_ROWS, items, 10
    )
    assert collect_rows(
        contamination_report(odd_docs, benchmark_of([]))
    ) == compute_expected_overlap(EDGE_CASE_ROWS, [], 10)


def test_contamination_requires_ten_consecutive_matching_words(docs_of, benchmark_of):
    words = generate_text(5, 30).split()
    texts = [["x", "y", *words[4:14]], words[4:13], words[4:14][::-1]]
    docs_df = docs_of(enumerate(map(" ".join, texts)))
    benchmark_df = benchmark_of([(1, generate_text(5, 30))])
    assert collect_rows(
        find_overlaps(docs_df, benchmark_df).occurrences.select(
            "doc_id", "start", "end"
        )
    ) == [(0, 2, 12)]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [
        (1,),
        (2,),
    ]
