"""Format chat turns as training text with a loss mask, and parse it back, using only native Spark expressions.

Consecutive turns with the same role are merged into a block::

    <|im_start|>assistant
    first text<|im_sep|>second text<|im_end|>

Text is escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes. This is
reversible and prevents special token injection. Roles are URL-encoded, which leaves common role names unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import null_to_empty
from tablesync.operators.ordering import TOTAL, in_ranges, with_preceding_aggregate
from tablesync.runtime.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
# Range partitioning collects a sample of the sort keys on the driver, so limit the text prefix used in each key.
_KEY_CHARS = 256
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(
    turns: DataFrame,
    *,
    trained_role: str = "assistant",
    segment_turns: int = 1_024,
    turn_bytes: int = 2**14,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training text, shuffling them once.

    Returns ``conv_id``, ``segment``, ``is_whole``, the ``formatted`` text and its ``loss_spans``: the code point
    range [``start``, ``end``) of each ``trained_role`` text. Conversations longer than ``segment_turns`` are split
    into segments, numbered from 0, that concatenate to the full conversation. To bound segment size as well, a long
    text counts as one turn per ``turn_bytes``, but an individual text is never split.

    A block may span several segments. All but the last omit the end token, and all but the first start with the
    separator and set ``continued_role`` to the block's role. Otherwise ``continued_role`` is null.

    Null roles and texts become empty strings. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ID form a single conversation.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        *(null_to_empty(F.col(name)).alias(name) for name in ("role", "text")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    merged = F.aggregate(sorted_turns, F.array().cast(_BLOCKS_SCHEMA), _add_turn).alias(
        "blocks"
    )
    segments = _split_into_segments(normalized, segment_turns, turn_bytes)
    blocks = segments.groupBy(
        "conv_id", "segment", "is_whole", "continued_role", "stays_open"
    ).agg(merged)
    prefixed = blocks.withColumn("blocks", F.transform("blocks", _with_block_prefix))
    suffix = F.when(F.col("stays_open"), "").otherwise(END)
    formatted = F.concat(
        F.array_join(F.transform("blocks", _render_block), END), suffix
    )
    return prefixed.withColumns(
        {"formatted": formatted, "loss_spans": _role_spans(trained_role)}
    ).drop("blocks", "stays_open")


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into individual, unescaped turns, as structs of ``role`` and ``text``.

    Turns whose header is in an earlier segment get ``continued_role``, or a null role if it is not provided.
    """

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        is_continuation = block.startswith(SEPARATOR)
        header_role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        role = (
            F.when(is_continuation, continued_role).otherwise(header_role).alias("role")
        )
        prefix_length = F.when(is_continuation, len(SEPARATOR)).otherwise(
            F.length(header) + 1
        )
        texts = F.split(F.substr(block, prefix_length + 1), re.escape(SEPARATOR))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted, re.escape(END)), ""), parse_block)
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _split_into_segments(
    turns: DataFrame, segment_turns: int, turn_bytes: int
) -> DataFrame:
    """Assign turns to segments, range-partitioning long conversations so that none must fit in a single task."""
    turns = turns.withColumns(
        {
            "conversation": F.struct("conv_id"),
            "segment": F.lit(0),
            "is_whole": F.lit(True),
        }
    )
    unsplit = turns.withColumns(
        {"continued_role": F.lit(None).cast("string"), "stays_open": F.lit(False)}
    )
    weight = F.least(
        F.greatest(F.ceil(F.octet_length("text") / turn_bytes), F.lit(1)),
        F.lit(segment_turns),
    )
    weights = turns.groupBy("conversation").agg(F.sum(weight).alias("weight"))
    oversized = materialize(weights.filter(F.col("weight") > segment_turns))
    if oversized.isEmpty():
        return unsplit
    # Identical texts may span partitions; texts that could differ after the key prefix must be sorted in the same one.
    tiebreaker = F.when(F.length("text") < _KEY_CHARS, F.monotonically_increasing_id())
    sort_keys = {"opening": F.substring("text", 1, _KEY_CHARS), "tie": tiebreaker}
    keyed = materialize(
        turns.join(oversized, "conversation", "left_semi").withColumns(sort_keys)
    )
    partitioned = in_ranges(keyed, ["conv_id", "turn", "role", *sort_keys])
    with_offsets = with_preceding_aggregate(
        partitioned,
        "before",
        TOTAL,
        weight,
        key=["conversation"],
        order=_TURN_SORT_COLUMNS,
    )
    segmented = with_offsets.withColumns(
        {
            "segment": (F.col("before") / segment_turns).cast("int"),
            "is_whole": F.lit(False),
        }
    )
    return unsplit.join(oversized, "conversation", "left_anti").unionByName(
        _with_segment_boundaries(segmented.select(turns.columns))
    )


def _with_segment_boundaries(segmented: DataFrame) -> DataFrame:
    """Add ``continued_role`` and ``stays_open`` by comparing the roles on either side of each segment boundary."""
    segment_key = ["conversation", "segment"]
    sort_key = F.struct("turn", "role")
    bounds = materialize(
        segmented.groupBy(segment_key).agg(
            F.min(sort_key).role.alias("first"), F.max(sort_key).role.alias("last")
        )
    )
    prev_roles = bounds.selectExpr(
        "conversation", "segment + 1 AS segment", "last AS role_before"
    )
    next_roles = bounds.selectExpr(
        "conversation", "segment - 1 AS segment", "first AS role_after"
    )
    continued_role = F.when(
        F.col("first") == F.col("role_before"), F.col("first")
    ).alias("continued_role")
    stays_open = F.col("last").eqNullSafe(F.col("role_after")).alias("stays_open")
    neighbours = bounds.join(prev_roles, segment_key, "left").join(
        next_roles, segment_key, "left"
    )
    return segmented.join(
        neighbours.select(*segment_key, continued_role, stays_open), segment_key
    )


def _add_turn(blocks: Column, turn: Column) -> Column:
    last_block = F.try_element_at(blocks, F.lit(-1))
    is_same_role = last_block.role == turn.role
    texts = F.concat(
        F.when(is_same_role, last_block.texts).otherwise(F.array()),
        F.array(escape(turn.text)),
    )
    completed_blocks = F.when(
        is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
    ).otherwise(blocks)
    return F.concat(
        completed_blocks,
        F.array(F.struct(turn.role.alias("role"), texts.alias("texts"))),
    )


def _with_block_prefix(block: Column, index: Column) -> Column:
    header = F.concat(F.lit(START), F.url_encode(block.role), F.lit("\n"))
    is_continuation = (index == 0) & F.col("continued_role").isNotNull()
    return block.withField(
        "opening", F.when(is_continuation, SEPARATOR).otherwise(header)
    )


def _render_block(block: Column) -> Column:
    return F.concat(block.opening, F.array_join(block.texts, SEPARATOR))


def _role_spans(role: str) -> Column:
    """Compute the span of each ``role`` text by folding over ``blocks`` with a running offset."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_block(state: Column, block: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            end = acc.offset + F.length(text)
            updated_spans = F.concat(
                acc.spans,
                F.array(F.struct(acc.offset.alias("start"), end.alias("end"))),
            )
            return make_state(
                end + len(SEPARATOR),
                F.when(block.role == role, updated_spans).otherwise(acc.spans),
            )

        initial = make_state(state.offset + F.length(block.opening), state.spans)
        return F.aggregate(
            block.texts,
            initial,
            accumulate_text,
            lambda acc: make_state(acc.offset + end_adjustment, acc.spans),
        )

    end_adjustment = len(END) - len(SEPARATOR)
    return F.aggregate(
        "blocks",
        make_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)),
        accumulate_block,
        lambda acc: acc.spans,
    )
