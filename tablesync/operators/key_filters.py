"""Bloom filters that can be persisted and used to find keys that are definitely not in a set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.runtime.scratch import materialize
from tablesync.runtime.sizes import reads_little

BITS_PER_KEY = 16
_BLOCK_WORDS = 8
# Broadcast filters are capped at 16 MiB. Above MAX_SIEVE_KEYS, the false positive rate is too high to be useful.
MAX_SIEVE_BLOCKS = 2**18
MAX_SIEVE_KEYS = 2**25
# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = ("int", "bigint", "string", "date", "timestamp")


@dataclass(frozen=True)
class KeyFilter:
    """A split-block Bloom filter stored as a DataFrame, so it can scale beyond a single machine's memory.

    Each key sets one bit in each of the eight 64-bit words of its block. The false positive rate is
    about 0.1%, and there are no false negatives.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from ``keys``, using all of its columns as the key."""
        return cls.with_blocks(keys, _required_block_count(keys.count()))

    @classmethod
    def with_blocks(cls, keys: DataFrame, block_count: int) -> KeyFilter:
        """Like ``build``, but with an explicit number of blocks."""
        word_aggregates = [
            F.expr(f"bit_or({_bit_mask_sql(word)}) AS _word_{word}")
            for word in range(_BLOCK_WORDS)
        ]
        return cls(
            _with_bloom_hashes(keys, keys.columns, block_count)
            .groupBy("_block")
            .agg(*word_aggregates),
            block_count,
        )

    def to_table(self) -> DataFrame:
        return self.blocks.withColumn(
            "block_count", F.lit(self.block_count).cast("bigint")
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> KeyFilter:
        first_row = table.select("block_count").first()
        return cls(table.drop("block_count"), first_row.block_count if first_row else 1)

    def certainly_absent(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return self.marked(rows, key, "_passes").filter("NOT _passes").drop("_passes")

    def marked(
        self, rows: DataFrame, key: Sequence[Column | str], flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``: true if the filter might contain the key, false if it definitely does not."""
        joined = _with_bloom_hashes(rows, key, self.block_count).join(
            self.blocks, "_block", "left"
        )
        all_bits_set = " AND ".join(
            f"(_word_{word} & {_bit_mask_sql(word)}) != 0"
            for word in range(_BLOCK_WORDS)
        )
        return joined.withColumn(
            flag_column, F.expr(f"({all_bits_set}) <=> true")
        ).drop("_bits", *self.blocks.columns)


class JoinPrefilter:
    """Applies Bloom filters at scan time to avoid shuffling rows that cannot match a join.

    Each DataFrame in ``keys`` holds the values of one join key, with the same column names as the filtered rows.
    This is only an optimization: false positives pass, so the join is still required. Filtering is skipped if
    the input is small or not file-based, or if there are too many keys for a filter of bounded size.
    """

    def __init__(self, *keys: DataFrame):
        self._keys = keys

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return every row that matches one of the keys (null-safe), plus any false positives."""
        return self.split(rows)[0]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into the ``passing`` rows and the rest. Each result scans ``rows`` separately."""
        if not self._suits(rows) or not self._filters:
            return rows, rows.filter(F.lit(False))
        flag_columns = [f"_passes_{index}" for index in range(len(self._keys))]
        for keys, key_filter, flag_column in zip(
            self._keys, self._filters, flag_columns
        ):
            rows = key_filter.marked(rows, [F.xxhash64(*keys.columns)], flag_column)
        might_match = F.expr(" OR ".join(flag_columns))
        return rows.filter(might_match).drop(*flag_columns), rows.filter(
            ~might_match
        ).drop(*flag_columns)

    def _suits(self, rows: DataFrame) -> bool:
        hashable_columns = {
            (name, dtype) for name, dtype in rows.dtypes if dtype in _HASHED_TYPES
        }
        key_types_match = all(
            hashable_columns.issuperset(keys.dtypes) for keys in self._keys
        )
        return key_types_match and bool(rows.inputFiles()) and not reads_little(rows)

    @cached_property
    def _filters(self) -> list[KeyFilter]:
        counts = [keys.count() for keys in self._keys]
        return (
            list(map(_broadcast_filter, self._keys, counts))
            if max(counts, default=0) <= MAX_SIEVE_KEYS
            else []
        )


def _broadcast_filter(keys: DataFrame, count: int) -> KeyFilter:
    """Build a broadcast filter of key hashes. Shuffles the hashes, as they are smaller than each task's partial blocks."""
    # Round up to a power of two so that Spark can reuse generated code across filters.
    block_count = min(
        1 << (_required_block_count(count) - 1).bit_length(), MAX_SIEVE_BLOCKS
    )
    hashes = keys.select(F.xxhash64(*keys.columns).alias("_hash"))
    rebalanced = (
        hashes.withColumn("_block", _block(["_hash"], block_count))
        .hint("rebalance", "_block")
        .drop("_block")
    )
    key_filter = KeyFilter.with_blocks(rebalanced, block_count)
    return replace(key_filter, blocks=F.broadcast(materialize(key_filter.blocks)))


def _required_block_count(key_count: int) -> int:
    return max(1, math.ceil(key_count * BITS_PER_KEY / (64 * _BLOCK_WORDS)))


def _block(key: Sequence[Column | str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(block_count))


def _with_bloom_hashes(
    rows: DataFrame, key: Sequence[Column | str], block_count: int
) -> DataFrame:
    return rows.withColumns(
        {"_block": _block(key, block_count), "_bits": F.xxhash64(F.lit("bits"), *key)}
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
