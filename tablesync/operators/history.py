"""Analyze document version history, which a merged table does not retain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.ordering import (
    GREATEST,
    LEAST,
    in_ranges,
    with_preceding_aggregate,
)
from tablesync.operators.skew import hot_key_condition, lookup_join
from tablesync.operators.versions import VERSION, distinct_versions, latest_versions

_BY_DOCUMENT = {"key": ["doc_id"], "order": ["changed_at"]}


def validity_periods(versions: DataFrame, column: str) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive versions with the same ``column`` value (null-safe).

    Returns ``doc_id``, ``valid_from``, ``valid_to`` (null for the current period), ``column`` and ``versions``.
    """

    def compute_periods(df: DataFrame) -> DataFrame:
        df = with_preceding_aggregate(
            df, "_previous", GREATEST, F.struct("changed_at", column), **_BY_DOCUMENT
        )
        has_changed = ~F.col("_previous")[column].eqNullSafe(F.col(column))
        change_time = F.when(has_changed, F.col("changed_at"))
        df = with_preceding_aggregate(
            df, "valid_to", LEAST, change_time, backwards=True, **_BY_DOCUMENT
        )
        runs = df.groupBy("doc_id", "valid_to", column)
        return runs.agg(
            F.min("changed_at").alias("valid_from"), F.count("*").alias("versions")
        )

    periods = _apply_per_document(versions.select(*VERSION, column), compute_periods)
    return periods.select("doc_id", "valid_from", "valid_to", column, "versions")


def find_non_increasing_versions(versions: DataFrame, column: str) -> DataFrame:
    """Return the versions whose ``column`` does not exceed ``blocking``, its maximum over earlier versions."""

    def filter_non_increasing(df: DataFrame) -> DataFrame:
        df = with_preceding_aggregate(
            df, "blocking", GREATEST, F.col(column), **_BY_DOCUMENT
        )
        return df.filter(F.col(column) <= F.col("blocking")).select(
            *VERSION, column, "blocking"
        )

    return _apply_per_document(versions.select(*VERSION, column), filter_non_increasing)


def find_lost_values(
    versions: DataFrame, column: str, is_known: Callable[[Column], Column]
) -> DataFrame:
    """Return the latest version of each document whose ``column`` once satisfied ``is_known`` but no longer does.

    Adds ``last_known`` (the last known value), ``known_at`` (its timestamp) and ``lost_at`` (the next change time).
    """
    has_known_value = is_known(F.col(column)).eqNullSafe(True)
    known_at = F.when(has_known_value, F.col("changed_at"))
    last_known = F.max_by(column, known_at).alias("last_known")
    latest = latest_versions(versions, last_known, F.max(known_at).alias("known_at"))
    lost_values = latest.filter(F.col("known_at") < F.col("changed_at"))
    unknown_versions = (
        versions.filter(~has_known_value)
        .select("doc_id", F.col("changed_at").alias("lost_at"))
        .distinct()
    )
    is_after_last_known = F.col("lost_at") > F.col("known_at")
    later_versions = lookup_join(
        unknown_versions,
        lost_values,
        ["doc_id"],
        spread_by=["lost_at"],
        how="inner",
        where=is_after_last_known,
    )
    return later_versions.groupBy(*lost_values.columns).agg(
        F.min("lost_at").alias("lost_at")
    )


def _apply_per_document(
    versions: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to deduplicated versions, partitioned for per-document window functions.

    Non-skewed documents need a single shuffle for all steps. Hot keys (documents with very many
    versions) are range-partitioned so that no single task has to process a whole history.
    """
    is_hot_key = hot_key_condition(versions, ["doc_id"])
    non_skewed_result = transform(
        distinct_versions(
            (
                versions if is_hot_key is None else versions.filter(~is_hot_key)
            ).repartition("doc_id")
        )
    )
    if is_hot_key is None:
        return non_skewed_result
    return non_skewed_result.unionByName(
        transform(in_ranges(distinct_versions(versions.filter(is_hot_key)), VERSION))
    )
