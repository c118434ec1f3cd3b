"""Group members that are transitively connected by shared tokens.

Connected components are found by randomized contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each node is merged into the neighbor that ranks first in a random
ordering. This shrinks a graph of any shape by a constant factor, so the number of iterations is logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.skew import lookup_join, with_group_values
from tablesync.runtime.scratch import materialize

# With a fixed ordering a component contracts toward its lowest-ranked node, so most converge before reseeding.
STEPS_PER_ORDER = 3


def group_by_shared_token(
    member_tokens: DataFrame, member_column: str, token_columns: Sequence[str]
) -> DataFrame:
    """Return ``member_column`` and ``component`` for each member that shares a token with another member.

    Members are linked only to the smallest member id of each token, so the edge count for a common token is
    linear rather than quadratic. ``component`` is the id of an arbitrary member of the group.
    """
    distinct_pairs = member_tokens.select(member_column, *token_columns).distinct()
    with_min_member = with_group_values(
        distinct_pairs,
        token_columns,
        {"anchor": F.min(member_column)},
        profile=member_tokens,
    )
    edges = with_min_member.select(
        F.col(member_column).alias("left"), F.col("anchor").alias("right")
    )
    return connected_components(edges).withColumnRenamed("node", member_column)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``left``, ``right``) to a different node."""
    edges, leader_maps = _normalize_edges(edges), []
    while not leader_maps or not edges.isEmpty():
        leaders = _select_leaders(edges, order=len(leader_maps) // STEPS_PER_ORDER)
        leader_maps.append(leaders)
        contracted = edges
        for side in ("left", "right"):
            side_leaders = leaders.toDF(side, f"{side}_leader")
            contracted = lookup_join(
                contracted,
                side_leaders,
                [side],
                spread_by=["left", "right"],
                profile=edges,
            )
        edges = _normalize_edges(
            contracted.select(
                F.col("left_leader").alias("left"), F.col("right_leader").alias("right")
            )
        )

    labels = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], spread_by=["node"]
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("left", "right").alias("left"),
        F.least("left", "right").alias("right"),
    )
    return materialize(ordered.filter(F.col("left") != F.col("right")).distinct())


def _select_leaders(edges: DataFrame, order: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked node among itself and its neighbors.

    ``order`` seeds the ranking. Order 0 ranks by id, so a star centered on its smallest id contracts in one iteration.
    """

    def rank_node(side: str) -> Column:
        rank = F.xxhash64(F.lit(order), side) if order else F.col(side)
        return F.struct(rank.alias("rank"), F.col(side).alias("id"))

    min_endpoint = F.least(*map(rank_node, edges.columns))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("offer.id", "offer.rank").alias("leader")
        )
    )
