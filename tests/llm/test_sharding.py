from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablesync.llm import sharding
from tablesync.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import sort_rows, collect_rows


def compute_expected_shards(
    docs: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    if len(docs) <= 1 or sum(len(text.encode()) for _, text in docs) <= max_bytes:
        return [(doc_id, f"h{prefix}") for doc_id, _ in docs]
    buckets = {"0": [], "1": []}
    for doc in docs:
        buckets[
            f"{xxh64_intdigest(doc[0].to_bytes(8, 'little'), 42):064b}"[len(prefix)]
        ].append(doc)
    return sorted(
        row
        for bit, bucket in buckets.items()
        for row in compute_expected_shards(bucket, max_bytes, prefix + bit)
    )


@pytest.mark.parametrize(
    ("bits_per_pass", "limit"), [(12, 1_000), (5, 1_000), (12, 10**9)]
)
def test_only_oversized_buckets_split(docs_of, monkeypatch, bits_per_pass, limit):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    rng = random.Random(0)
    docs = [
        (doc_id, "é" * rng.choice([0, 5, 5, 20, 20, 100, 250, 500, 501]))
        for doc_id in range(400)
    ]
    sharded_df, manifest_df = assign_shards(docs_of(docs), limit)
    assert collect_rows(
        sharded_df.select("doc_id", "shard")
    ) == compute_expected_shards(docs, limit)
    shard_sizes_df = sharded_df.groupBy("shard").agg(
        F.sum(F.octet_length("text")), F.count("*")
    )
    assert collect_rows(manifest_df.select("shard", "bytes", "rows")) == collect_rows(
        shard_sizes_df
    )


def test_spreads_duplicate_rows_and_only_single_document_shards_exceed_limit(docs_of):
    rows = [
        *EDGE_CASE_ROWS,
        *[(77, "x" * 100)] * 60,
        *((None, f"{i:0100d}") for i in range(30)),
    ]
    sharded_df, manifest_df = assign_shards(
        docs_of(rows).withColumn("shard", F.lit("stale")), 1_000
    )
    assert collect_rows(sharded_df.drop("shard")) == sort_rows(rows)
    assert collect_rows(manifest_df.filter("bytes > 1000").select("rows")) == [
        (1,),
        (1,),
    ]
    assert collect_rows(
        assign_shards(docs_of(rows[::-1]).repartition(3), 1_000).documents
    ) == collect_rows(sharded_df)


def test_each_shard_is_written_as_one_file(odd_docs, tmp_path):
    sharded_df, manifest_df = assign_shards(odd_docs, 1_000)
    assert collect_rows(
        write_shards(sharded_df, str(tmp_path / "out"))
    ) == collect_rows(sharded_df)
    partition_dirs = sorted(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert partition_dirs == [
        f"shard={name}" for (name,) in collect_rows(manifest_df.select("shard"))
    ]
