from __future__ import annotations

import random
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablesync.llm import popcount_join, queries
from tablesync.llm.popcount_join import embed, grid_masks, spanning_links
from tablesync.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import data_dir, sort_rows, collect_rows


def compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints: set[int], radius: int) -> list[tuple]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if left < right and hamming_distance(left, right) <= radius
    ]


def compute_expected_groups(docs: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in docs
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if doc_id is not None and other in components[fingerprint]
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    pairs_df = spark.range(300).select(
        F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b")
    )
    bounds_df = pairs_df.withColumn(
        "bound", F.bit_count(embed(F.col("a")).bitwiseXOR(embed(F.col("b"))))
    )
    for a, b, bound in collect_rows(bounds_df):
        manhattan = sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert bound == manhattan <= hamming_distance(a, b)


@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([10, 10**8, 10**11]))
@settings(database=None, deadline=None)
def test_at_least_one_grid_mask_excludes_all_flipped_bits(flipped_bits, point_count):
    assert any(
        all(not mask >> bit & 1 for bit in flipped_bits)
        for mask in grid_masks(len(flipped_bits), point_count)
    )


@pytest.mark.parametrize(
    ("radius", "tile_points"), [(4, 2_048), (4, 8), (1, 8), (7, 64)]
)
def test_spanning_links_match_brute_force_connected_components(
    spark, radius, tile_points
):
    rng = random.Random(radius)
    unsigned = [0, 2**63, 2**64 - 1]
    for _ in range(500):
        base = rng.choice([rng.getrandbits(64), unsigned[-1], unsigned[-1], 0])
        unsigned.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    fingerprints = {
        int.from_bytes(value.to_bytes(8), signed=True) for value in unsigned
    }
    edges = collect_rows(
        spanning_links(
            literal_rows(spark, zip(fingerprints), "fingerprint bigint"),
            radius,
            tile_points,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_skips_pairwise_comparison_and_keeps_border_points_connected(
    spark,
):
    # All 2,048 patterns of 11 bits, plus border points whose only neighbour in the cluster is at Hamming distance 4.
    cluster = [
        sum((pattern >> bit & 1) << 2 * bit for bit in range(11))
        for pattern in range(2_048)
    ]
    border_points = [cluster[200 * i] | 0b1111 << 24 + 4 * i for i in range(9)]
    outlier = 0b11111 << 26
    fingerprints = {*cluster, *border_points, outlier}
    with mock.patch.object(
        popcount_join, "_links_in_tiles", wraps=popcount_join._links_in_tiles
    ) as comparison_spy:
        edges = collect_rows(
            spanning_links(
                literal_rows(spark, zip(fingerprints), "fingerprint bigint"),
                4,
                tile_points=16,
            )
        )
    assert find_connected_components(fingerprints, edges)[0] == fingerprints - {outlier}
    assert sum(
        call.args[0].count() for call in comparison_spy.call_args_list
    ) < 3 * len(fingerprints) * len(grid_masks(4, 0))


def test_deduplicates_edge_case_rows_and_large_clusters_to_one_row_per_group(
    docs_of, large
):
    near_duplicates = [
        (200 + i, f"{generate_text(7, 400)} extra{i}") for i in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(6, 60)) for i in range(40)),
        (None, generate_text(6, 60)),
        *near_duplicates,
    ]
    expected = compute_expected_groups(rows)
    groups_df = near_duplicate_groups(with_conflicting_columns(docs_of(rows)))
    assert (
        collect_rows(
            groups_df.select(
                "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
            )
        )
        == expected
    )

    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected
        if doc_id == component_id
    }
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_of(rows)))
    assert sort_rows(
        (doc_id, f"{compute_expected_fingerprint(text):016x}")
        for doc_id, text in deduplicated_rows
    ) == sort_rows(representatives)


def test_sample_corpus_groups_match_brute_force(spark, sample):
    expected = compute_expected_groups(
        collect_rows(sample("documents").select("doc_id", "text"))
    )
    assert collect_rows(queries.simhash_groups(spark, data_dir("sf0.01"))) == expected
