"""Link 64-bit fingerprints within a given Hamming distance without comparing all pairs.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments. Flipping a
bit changes one coordinate by one, so the Manhattan distance between points is a lower bound on Hamming distance.

The range join buckets these points into several grids. With the coordinates split into ``radius + k`` bands, two
points within the radius match on at least ``k`` entire bands, so they share a cell in the grid over those bands.
Within a cell, pairs that pass the Manhattan bound are verified by Hamming distance. There are no false negatives.

Large clusters of near-duplicates skew a few cells. These are split into small chunks whose edges connect most of
the cluster, and only points outside the largest component are then compared with the entire cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.graph import connected_components
from tablesync.operators.skew import lookup_join
from tablesync.runtime.scratch import materialize

SEGMENTS = 32
TILE_POINTS = 2_048
_LOW_BITS = 0x5555_5555_5555_5555
# Probability that two random segments have the same popcount.
_SAME_COUNT = 3 / 8
_MEAN_CELL_POINTS = 512


def embed(fingerprint: Column) -> Column:
    """Replace each segment with its popcount in unary, so that Manhattan distance is the popcount of the XOR."""
    high, low = (
        bits.bitwiseAND(_LOW_BITS)
        for bits in (F.shiftrightunsigned(fingerprint, 1), fingerprint)
    )
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high).bitwiseOR(low)


def grid_masks(radius: int, point_count: int) -> list[int]:
    """Return a bitmask selecting the coordinates of each grid. Larger inputs use more and finer grids."""
    if not 0 <= radius <= SEGMENTS - 2:
        raise ValueError(f"the distance must lie between 0 and {SEGMENTS - 2}")
    for bands_per_grid in range(2, SEGMENTS - radius + 1):
        band_count = radius + bands_per_grid
        if (
            point_count * _SAME_COUNT ** (SEGMENTS * bands_per_grid / band_count)
            <= _MEAN_CELL_POINTS
        ):
            break
    bands = [
        sum(0b11 << 2 * segment for segment in range(band, SEGMENTS, band_count))
        for band in range(band_count)
    ]
    return (
        np.array([sum(grid) for grid in combinations(bands, bands_per_grid)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def spanning_links(
    fingerprints: DataFrame, radius: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``radius`` bits.

    Points are compared in tiles of one or two chunks of about ``tile_points``, so no task holds a whole skewed cell.
    Tasks return spanning trees, so the edge count of a dense cluster is linear in its size.

    Args:
        fingerprints: a materialized DataFrame of distinct ``fingerprint`` values.
    """
    point = embed(F.col("fingerprint"))
    masks = F.explode(
        F.array(
            *(
                F.lit(mask).cast("bigint")
                for mask in grid_masks(radius, fingerprints.count())
            )
        )
    )
    with_masks = fingerprints.select("fingerprint", masks.alias("mask"))
    bucketed = with_masks.select(
        "fingerprint", F.xxhash64("mask", point.bitwiseAND(F.col("mask"))).alias("cell")
    )

    skewed_cells = materialize(
        bucketed.groupBy("cell").count().filter(F.col("count") > tile_points)
    )
    with_counts = lookup_join(
        bucketed, skewed_cells, ["cell"], spread_by=["fingerprint"]
    ).fillna({"count": 1})
    edges = _links_in_tiles(
        with_counts.withColumn(
            "tile", _assign_cell_part(F.ceil(F.col("count") / tile_points))
        ),
        radius,
    )
    if skewed_cells.isEmpty():
        return edges

    components = connected_components(edges).toDF("fingerprint", "component")
    skewed_points = with_counts.filter(F.col("count") > tile_points).join(
        components, "fingerprint", "left"
    )
    labelled = skewed_points.select(
        "cell", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    component_edges = components.toDF(*edges.columns).filter(
        F.col("left") != F.col("right")
    )
    return component_edges.union(
        _links_in_tiles(
            _build_unconnected_tiles(materialize(labelled), tile_points), radius
        )
    )


def _assign_cell_part(num_chunks: Column) -> Column:
    """Hash a point to a chunk of its cell. The hash varies by cell, so one grid's chunks connect those of another."""
    return F.pmod(F.xxhash64("cell", "fingerprint"), num_chunks)


def _build_unconnected_tiles(skewed_points: DataFrame, tile_points: int) -> DataFrame:
    """Build tiles that pair each point outside its cell's largest ``component`` with every other point in the cell.

    These unconnected points go in the first chunks. The remaining chunks need no comparison with each other.
    """
    largest_size = F.max("count")
    cells = skewed_points.groupBy("cell", "component").count().groupBy("cell")
    cell_stats = cells.agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.ceil(largest_size / tile_points).alias("main_parts"),
        F.ceil((F.sum("count") - largest_size) / tile_points).alias("stray_parts"),
    )
    unresolved_cells = materialize(cell_stats.filter("stray_parts > 0"))
    members = lookup_join(
        skewed_points,
        unresolved_cells,
        ["cell"],
        spread_by=["fingerprint"],
        how="inner",
    )

    is_unconnected = F.col("component") != F.col("main")
    unconnected_chunks = F.col("stray_parts")
    main_chunks = F.col("main_parts")
    chunk_id = F.when(is_unconnected, _assign_cell_part(unconnected_chunks)).otherwise(
        unconnected_chunks + _assign_cell_part(main_chunks)
    )
    num_pairs = unconnected_chunks + F.when(is_unconnected, main_chunks).otherwise(0)
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
    return paired.withColumn(
        "tile",
        F.greatest(chunk_id, "other") * unconnected_chunks + F.least(chunk_id, "other"),
    )


def _links_in_tiles(tiled: DataFrame, radius: int) -> DataFrame:
    tiles = tiled.groupBy("cell", "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates = tiles.filter(F.size("members") > 1).select(
        "members", F.transform("members", embed).alias("points")
    )
    return candidates.mapInArrow(
        partial(_find_tile_spanning_edges, radius=radius), "left bigint, right bigint"
    )


def _find_tile_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing tile members at offsets 1, 2, 3, ..., vectorized over each batch's tiles."""
    for batch in batches:
        members, points = (
            batch[name].flatten().to_numpy().view(np.uint64)
            for name in ("members", "points")
        )
        tile_sizes = batch["members"].value_lengths().to_numpy()
        indices = np.arange(len(members))
        remaining = tile_sizes.cumsum().repeat(tile_sizes) - indices
        values, nodes = np.unique(members.view(np.int64), return_inverse=True)
        parents = np.arange(len(values))
        for offset in range(1, tile_sizes.max(initial=0)):
            indices = indices[remaining[indices] > offset]
            candidates = indices[
                np.bitwise_count(points[indices] ^ points[indices + offset]) <= radius
            ]
            matches = candidates[
                np.bitwise_count(members[candidates] ^ members[candidates + offset])
                <= radius
            ]
            _union_components(parents, nodes[matches], nodes[matches + offset])
        roots = values[_find_roots(parents, np.arange(len(values)))]
        yield pa.record_batch(
            {"left": values[roots != values], "right": roots[roots != values]}
        )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        np.minimum.at(parents, left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents
