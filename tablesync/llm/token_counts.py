"""Count BPE tokens without materializing them, as the number of initial symbols minus the number of merges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.documents import null_to_empty
from tablesync.llm.vocabularies import Vocabulary

# Per-task cache limits: maximum entries and maximum chunk length. A full cache uses about 60 MB.
CACHED_CHUNKS = 400_000
CACHED_CHUNK_CHARS = 48


def count_merges(symbols: list, rank: Callable) -> int:
    """Count BPE merges, merging the lowest-``rank`` adjacent pair (leftmost on ties) until no ranked pair remains.

    Uses a linked list of symbols and a min-heap of candidate pairs to run in O(n log n). Merges leave stale heap
    entries, which are skipped when either symbol has changed. ``None`` symbols are never merged.
    """
    symbols = [None, *symbols, None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap: list[tuple] = []

    def push_pair(pos: int) -> None:
        left, right = symbols[pos], symbols[next_pos[pos]]
        if left and right and (pair_rank := rank(left, right)) is not None:
            heappush(heap, (pair_rank, pos, left, right))

    for pos in range(1, len(symbols) - 2):
        push_pair(pos)
    n_merges = 0
    while heap:
        _, pos, left, right = heappop(heap)
        right_pos = next_pos[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        symbols[pos], symbols[right_pos] = left + right, None
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        n_merges += 1
        push_pair(prev_pos[pos])
        push_pair(pos)
    return n_merges


class TokenCounter(dict):
    """Lazily populated cache of token counts by chunk. A few frequent words make up most of a corpus."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> int:
        symbols = self.vocabulary.symbols(chunk)
        n_tokens = len(symbols) - count_merges(symbols, self.vocabulary.rank)
        if len(chunk) <= CACHED_CHUNK_CHARS:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = n_tokens
        return n_tokens

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.vocabulary.chunks(text)))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text, excluding BOS/EOS tokens. Null or empty text has 0 tokens."""

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array(
                (
                    counter.count(text.as_py().decode(errors="replace"))
                    for text in texts
                ),
                pa.int64(),
            )

    return F.arrow_udf(count_batch_tokens, "bigint")(null_to_empty(text).cast("binary"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each row."""
    text = null_to_empty(F.col("text"))
    size_cols = F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(
        text, vocabulary
    ).alias("n_tokens")
    return docs.select("doc_id", *size_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
