"""Joins and group aggregates that keep partitions balanced when keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case after an aggregation, and it never splits a window. These operators detect hot keys
by sampling and redistribute them explicitly. Sampling only affects the query plan: results are exact
regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.key_filters import JoinPrefilter
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import materialize
from tablesync.runtime.sizes import reads_little

SAMPLE_FRACTION = 0.01
# A key is hot if it reaches both this row count and this fraction of an average task's rows.
HOT_KEY_ROWS = 2_000
HOT_TASK_SHARE = 0.5
# Any key outside the top N accounts for less than 1/N of the rows.
MAX_HOT_KEYS = 20_000
SALTS_PER_TASK = 16


def salt_counts(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key: 1, or more for hot keys based on row count.

    Returns None if there are no hot keys.
    """
    if reads_little(rows):
        return None
    key_hash = F.xxhash64(*key)
    counts_df = (
        rows.select(key_hash.alias("hashed"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("hashed")
        .count()
    )
    frequent_keys_df = counts_df.filter(
        F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    sample_counts = dict(frequent_keys_df.take(MAX_HOT_KEYS + 1))
    samples_per_task = sample_counts.pop(None, 0) / _shuffle_partitions(rows)

    hashes_by_num_salts = defaultdict(list)
    for hash_value, count in sample_counts.items():
        if count >= HOT_TASK_SHARE * samples_per_task:
            hashes_by_num_salts[
                2 ** math.ceil(math.log2(1 + SALTS_PER_TASK * count / samples_per_task))
            ].append(hash_value)
    hot_key_cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_num_salts.items()
    ]
    return F.coalesce(*hot_key_cases, F.lit(1)) if hot_key_cases else None


def hot_key_condition(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of ``key``, or None if there are none."""
    num_salts = salt_counts(rows, key)
    return None if num_salts is None else num_salts > 1


def _shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``lookup_df``, which has few rows per key.

    ``lookup_df`` is broadcast if its input files are small. Otherwise, hot keys are salted and their
    lookup rows are replicated.

    Args:
        spread_by: columns that distinguish rows with the same key, hashed into a salt that is
            deterministic across task retries. May be empty if ``rows`` is unique on the key.
        how: left, inner, left_semi or left_anti.
        where: an additional join condition.
        profile: a cheaper DataFrame to sample for hot keys. It must contain every key at least as
            often as ``rows`` does.
    """
    key = list(key)
    if reads_little(lookup_df):
        return _join_preserving_column_order(
            rows, F.broadcast(lookup_df), key, how, where
        )
    num_salts = (
        salt_counts(rows if profile is None else profile, key) if spread_by else None
    )
    if num_salts is None:
        return _join_preserving_column_order(rows, lookup_df, key, how, where)

    lookup_df = lookup_df.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in key}
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_preserving_column_order(
        salted_df, replicated_df, [*key, "_salt"], how, where
    ).drop("_salt")


def sparse_lookup_join(
    rows: DataFrame, lookups: Mapping[str, DataFrame], *, spread_by: Sequence[str]
) -> DataFrame:
    """Apply a left ``lookup_join`` on each column in ``lookups``, optimized for a low match rate.

    Rows that the prefilter rules out are not shuffled.
    """

    def join_lookups(df: DataFrame) -> DataFrame:
        for column, lookup_df in lookups.items():
            df = lookup_join(df, lookup_df, [column], spread_by=spread_by, profile=rows)
        return df

    if all(map(reads_little, lookups.values())):
        return join_lookups(rows)
    candidates_df, unmatched_df = JoinPrefilter(
        *(lookup_df.select(column) for column, lookup_df in lookups.items())
    ).split(rows)
    return union_all([join_lookups(candidates_df), unmatched_df])


def _join_preserving_column_order(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Equi-join on ``key``, keeping the columns of ``rows`` first and in their original order."""
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_values(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregates`` per key and add the results to every row in the group.

    Non-skewed keys use a window. Hot keys are aggregated map-side and the results are joined back.
    """
    window_exprs = {
        name: expr.over(Window.partitionBy(*key)) for name, expr in aggregates.items()
    }
    is_hot_key = hot_key_condition(rows if profile is None else profile, key)
    if is_hot_key is None:
        return rows.withColumns(window_exprs)

    skewed_df = materialize(rows.filter(is_hot_key)).withColumn(
        "_group", F.struct(*key)
    )
    aggregated_df = skewed_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined_df = lookup_join(
        skewed_df, materialize(aggregated_df), ["_group"], spread_by=rows.columns
    ).drop("_group")
    return rows.filter(~is_hot_key).withColumns(window_exprs).unionByName(joined_df)
