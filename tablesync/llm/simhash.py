"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablesync.llm.documents import (
    KEY,
    select_keyed_docs,
    null_to_empty,
    join_decisions,
    drop_rejected,
)
from tablesync.llm.popcount_join import spanning_links
from tablesync.operators.graph import connected_components
from tablesync.operators.skew import lookup_join
from tablesync.runtime.scratch import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    bit_sums, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        _SHINGLES_PER_BATCH,
    ):
        bit_sums += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_sums > n_shingles).tobytes(), signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return F.arrow_udf(simhash_batch, "bigint")(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``KEY``, ``doc_id``, ``fingerprint``, ``component_id`` and a ``representative`` flag for each row.

    Groups are connected components, with edges between fingerprints within Hamming distance ``max_distance``.
    Blank texts are grouped like any other. The representative is the row with the smallest id (nulls last), with
    ties broken by text hash. Fingerprints are deduplicated before the similarity search.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    rows = materialize(select_keyed_docs(docs).select(*KEY, "doc_id", fingerprint_col))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    components = connected_components(spanning_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    clustered = distinct.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR rows > 1"
    )
    members = materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    with_representative = lookup_join(
        members, representatives, ["component"], spread_by=["fingerprint"]
    )
    group_lookup = materialize(with_representative.select("fingerprint", "leader"))

    representative_key = F.coalesce("leader", sort_key)
    group_cols = {
        "component_id": representative_key["doc_id"],
        "representative": representative_key == sort_key,
    }
    return (
        lookup_join(rows, group_lookup, ["fingerprint"], spread_by=KEY)
        .withColumns(group_cols)
        .drop("leader")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row of ``docs`` per near-duplicate group, even if the representative has exact duplicates."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    drop_keys = materialize(
        groups.groupBy(*KEY, "representative")
        .count()
        .filter("NOT representative OR count > 1")
    )
    unique_docs = drop_rejected(docs, drop_keys)
    repeated_keys = drop_keys.filter("representative").select(KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    # Grouping directly by the join keys would reuse the join's partitioning and stop Spark splitting skewed partitions.
    duplicates = join_decisions(docs, repeated_keys, "left_semi").groupBy(
        F.struct(*KEY)
    )
    return unique_docs.union(
        duplicates.agg(F.any_value("document").alias("document")).select("document.*")
    )
