"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

Each shard holds the documents whose hash starts with its prefix. An oversized shard splits on the next bit without
affecting the others, so adding documents only repartitions the shards that overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.documents import null_to_empty
from tablesync.operators.ordering import number_rows
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import materialize

HASH_BITS = 64
# Number of split levels resolved in each pass over the hashes.
BITS_PER_PASS = 12
_TASK_BITS = 30


class Sharding(NamedTuple):
    """Documents with their assigned ``shard``, and the shard directory.

    A shard name is ``h`` followed by its binary prefix. The directory lists each shard's ``depth``, ``prefix``,
    ``bytes`` and ``rows``. Prefixes with no documents are omitted.
    """

    documents: DataFrame
    directory: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int) -> Sharding:
    """Assign rows to shards of at most ``max_bytes`` of UTF-8 text, using the XXH64 hash of ``doc_id``.

    A shard exceeds the limit only if it consists of a single oversized document. Null text counts as zero bytes.
    Rows with the same id, including null, share a shard unless their total size exceeds the limit, in which case
    their hashes are salted with a row number. Any existing ``shard`` column is replaced.
    """
    if max_bytes <= 0:
        raise ValueError("max_bytes must be positive")
    size = F.octet_length(null_to_empty(F.col("text"))).cast("bigint")
    rows = (
        docs.drop("shard")
        .select(F.xxhash64("doc_id"), size, F.struct("*"))
        .toDF("hash", "bytes", "document")
    )
    buckets = _split_oversized_buckets(rows, max_bytes)
    hot_hashes = buckets.filter(
        (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
    ).select(F.col("least").alias("hash"))
    if not hot_hashes.isEmpty():
        rows = _rehash_collisions(rows, materialize(hot_hashes))
        buckets = _split_oversized_buckets(rows, max_bytes)

    shard_name = F.concat(F.lit("h"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
    directory = buckets.select(
        shard_name.alias("shard"), "depth", "prefix", "bytes", "rows"
    )
    return Sharding(
        _lookup_buckets(rows, directory).select("document.*", "shard"), directory
    )


def write_shards(documents: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per ``shard`` to a new directory, and return the documents read back from it.

    Each partition covers an equal range of the hash space. Hash partitioning on shard name would cause skew, giving
    some tasks several times the average load.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.conv(
        F.rpad(F.substring("shard", 2, _TASK_BITS), _TASK_BITS, "0"), 2, 10
    ).cast("bigint")
    partitioned = documents.repartitionById(
        n_partitions, F.shiftright(start * n_partitions, _TASK_BITS).cast("int")
    )
    partitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(documents.schema).parquet(path)


def _bit_prefix(bits: Column, width: Column | int, depth: Column | int) -> Column:
    """Return the leading ``depth`` bits of a ``width``-bit value.

    Depth 0 is special-cased because shifting by 64 is a no-op.
    """
    return F.when(F.lit(depth) == 0, 0).otherwise(
        F.call_function("shiftrightunsigned", bits, F.lit(width - depth))
    )


def _split_oversized_buckets(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets repeatedly and return the leaves. A bucket with one distinct hash cannot be split."""
    agg_exprs = {
        "bytes": F.sum("bytes"),
        "rows": F.sum("rows"),
        "least": F.min("least"),
        "most": F.max("most"),
    }

    def roll_up(df: DataFrame, depth: Column) -> DataFrame:
        prefix = _bit_prefix(F.col("least"), HASH_BITS, F.col("depth")).alias("prefix")
        buckets = df.withColumn("depth", depth).groupBy("depth", prefix)
        return buckets.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash != max_hash)

    sibling_window = Window.partitionBy("depth", F.shiftrightunsigned("prefix", 1))
    parent_splits = should_split(
        *(agg_exprs[name].over(sibling_window) for name in ("bytes", "least", "most"))
    )
    needs_split = should_split(F.col("bytes"), F.col("least"), F.col("most"))

    sizes = materialize(rows.select("hash", "bytes"))
    pending = sizes.selectExpr("bytes", "1 AS rows", "hash AS least", "hash AS most")
    leaves, min_depth = [], 0
    while True:
        max_depth = min(min_depth + BITS_PER_PASS - 1, HASH_BITS)
        levels = roll_up(
            roll_up(pending, F.lit(max_depth)),
            F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))),
        )
        reachable = materialize(
            levels.withColumn("reached", (F.col("depth") == 0) | parent_splits).filter(
                "reached"
            )
        )
        leaves.append(reachable.filter(~needs_split))
        frontier = reachable.filter(needs_split & (F.col("depth") == max_depth)).select(
            "prefix"
        )
        if frontier.isEmpty():
            return union_all(leaves)
        prefix_match = _bit_prefix(F.col("least"), HASH_BITS, max_depth) == F.col(
            "prefix"
        )
        pending = materialize(pending.join(frontier, prefix_match, "left_semi"))
        min_depth = max_depth + 1


def _rehash_collisions(rows: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Salt the rows matching ``hot_hashes`` with a row number so that each gets a distinct hash."""
    colliding = rows.join(hot_hashes, "hash", "left_semi").withColumn(
        "text_hash", F.xxhash64("document.text")
    )
    numbered = number_rows(colliding, "serial", ["hash", "text_hash"])
    rehashed = numbered.withColumn("hash", F.xxhash64("hash", "serial")).select(
        rows.columns
    )
    return rows.join(hot_hashes, "hash", "left_anti").unionByName(rehashed)


def _lookup_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Join each row to its bucket, using a fixed-width hash prefix (slot) sized to the directory as the join key.

    Shallower buckets span multiple slots. Deeper buckets share a slot, so one deep split does not inflate the index.
    """
    bits = max(directory.count(), 1).bit_length()
    depth = F.col("depth")
    row_hash = F.col("hash")
    span = F.pow(2.0, F.greatest(bits - depth, F.lit(0))).cast("bigint")
    start = _bit_prefix(F.col("prefix"), depth, F.least(depth, F.lit(bits))) * span
    slots = directory.select(
        F.explode(F.sequence(start, start + span - 1)).alias("slot"),
        "depth",
        "prefix",
        "shard",
    )
    slot_match = _bit_prefix(row_hash, HASH_BITS, bits) == F.col("slot")
    return rows.join(
        materialize(slots),
        slot_match & (_bit_prefix(row_hash, HASH_BITS, depth) == F.col("prefix")),
    )
