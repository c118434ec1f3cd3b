"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tablesync.llm.chat import END, SEPARATOR, START, format_chats, parse_turns
from tablesync.llm.queries import chat_digests
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, collect_rows, settings

FRAGMENTS = [
    START,
    SEPARATOR,
    END,
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "assistant\n",
    "😀",
    "%0A",
    "+",
]


@pytest.fixture
def turns_of(spark):
    return lambda rows: literal_rows(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    normalized_rows = sort_rows(
        (key, -1 if turn is None else turn, role or "", text or "")
        for key, turn, role, text in rows
    )
    for conv_id, group in groupby(normalized_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return expected


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    turns_of,
):
    rows = [
        (1, 10, "assistant", "<|b"),
        (1, 9, "assistant", "😀"),
        (1, 2, "user", "q"),
        (1, 11, "user", None),
    ]
    formatted_df = format_chats(turns_of(rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\nq<|im_end|>\n"
        "<|im_start|>assistant\n😀<|im_sep|><\\|b<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "😀",
        "<\\|b",
    ]
    assert "Python" not in get_physical_plan(formatted_df)


def test_text_and_role_values_cannot_inject_turns(turns_of, sample):
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None, "assistant\n", END, "a b+c%"]
    rows = [
        (*map(rng.choice, ([None, *range(-40, 0)], [None, 1, 2], roles)), random_text())
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        *((-99, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += collect_rows(sample("conversations"))
    assert collect_rows(
        chat_digests(with_conflicting_columns(turns_of(rows))).drop("formatted_chars")
    ) == compute_expected_digests(rows)


def test_splits_large_conversation_into_bounded_segments_without_data_loss(turns_of):
    rows = [
        (None, turn**2, ["user", "assistant"][turn % 3 > 0], str(turn))
        for turn in range(2_500)
    ]
    rows += [(1, 0, "assistant", "same")] * 1_025 + [(2, 0, "user", "short")]
    sizes_df = format_chats(turns_of(rows)).select(
        "conv_id", "segment", F.size(parse_turns(F.col("formatted")))
    )
    assert collect_rows(sizes_df) == [
        (1, 0, 1_024),
        (1, 1, 1),
        (2, 0, 1),
        (None, 0, 1_024),
        (None, 1, 1_024),
        (None, 2, 452),
    ]
    assert collect_rows(
        chat_digests(turns_of(rows)).drop("formatted_chars")
    ) == compute_expected_digests(rows)


def test_long_turns_stay_intact_and_ordered_across_segments(spark, turns_of):
    texts = ["x" * 300 + suffix for suffix in "abcde"] + ["y" * 5_000, "z"]
    rows = [(1, 0, "user", text) for text in reversed(texts)] + [
        (2, 0, "user", "y" * 5_000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments_df = format_chats(turns_of(rows), segment_turns=8, turn_bytes=100)
        actual = collect_rows(
            segments_df.select(
                "conv_id", "segment", "is_whole", parse_turns(F.col("formatted")).text
            )
        )
    expected_splits = [
        (1, segment, False, part)
        for segment, part in enumerate([texts[:2], texts[2:4], texts[4:6], texts[6:]])
    ]
    assert actual == [*expected_splits, (2, 0, True, ["y" * 5_000])]


def test_consecutive_same_role_turns_share_one_header_across_segments(turns_of):
    (row,) = chat_digests(turns_of([(1, 0, "assistant", "same")] * 1_025)).collect()
    assert row.formatted_chars == len(
        f"{START}assistant\n{SEPARATOR.join(['same'] * 1_025)}{END}"
    )


@pytest.mark.parametrize(
    "sizes", [{"segment_turns": 1}, {"segment_turns": 5, "turn_bytes": 8}]
)
def test_concatenated_text_and_loss_spans_are_independent_of_segment_boundaries(
    spark, turns_of, sizes
):
    rng = random.Random(0)
    choices = (
        [None, 1, 2],
        [None, *range(9)],
        ["user", "assistant", "assistant", None, "a b%"],
    )
    texts = [
        "".join(rng.choices([*FRAGMENTS, "%"], k=rng.randrange(4))) for _ in range(120)
    ]
    turns_df = turns_of([(*map(rng.choice, choices), text) for text in texts])

    def format_and_concatenate(**options) -> dict:
        parsed_col = parse_turns(F.col("formatted"), F.col("continued_role"))
        conversations = {}
        segments = (
            format_chats(turns_df, **options).withColumn("parsed", parsed_col).collect()
        )
        for row in sorted(segments, key=lambda row: row.segment):
            text, spans, parsed_turns = conversations.get(row.conv_id, ("", [], []))
            shifted_spans = [
                (len(text) + start, len(text) + end) for start, end in row.loss_spans
            ]
            conversations[row.conv_id] = (
                text + row.formatted,
                spans + shifted_spans,
                parsed_turns + row.parsed,
            )
        return conversations

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert format_and_concatenate(**sizes) == format_and_concatenate()


def test_hashes_long_conversations_without_collecting_segments(spark, turns_of):
    rows = [
        (conv_id, turn, "assistant", f"é{turn}")
        for conv_id in (None, 1)
        for turn in range(2_100)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        digests_df = chat_digests(turns_of(rows))
        assert "collect_list(struct(segment" not in get_physical_plan(digests_df)
        assert collect_rows(
            digests_df.drop("formatted_chars")
        ) == compute_expected_digests(rows)


def test_empty_input_returns_no_conversations(turns_of):
    assert collect_rows(chat_digests(turns_of([]))) == []
