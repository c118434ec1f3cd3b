"""Tag every flattened row with an ``outcome`` so that bad rows are quarantined rather than lost.

Each step validates only the rows that are still accepted and passes the others through. A load is
therefore one linear query plan, and a single write routes its rows to the table or the quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import join_matching_names
from tablesync.model.spec import MergeRule, SortPreference
from tablesync.operators.dedupe import last_write_order, deduplicate_by_key, rank
from tablesync.operators.key_filters import JoinPrefilter
from tablesync.operators.skew import lookup_join, sparse_lookup_join, with_group_values
from tablesync.operators.versions import VERSION
from tablesync.runtime.scratch import materialize
from tablesync.runtime.sizes import reads_little

ACCEPTED = "accepted"
INVALID = "invalid"
ORPHAN = "orphan"
DUPLICATE = "duplicate"
SET_ASIDE = (INVALID, ORPHAN, DUPLICATE)


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def reject(
    rows: DataFrame, condition: Column, outcome: str, reason: Column
) -> DataFrame:
    """Set ``outcome`` and ``reason`` on the accepted rows that match ``condition``."""
    should_reject = is_accepted() & condition
    return rows.withColumns(
        {
            "outcome": F.when(should_reject, outcome).otherwise(F.col("outcome")),
            "reason": F.when(should_reject, reason).otherwise(F.col("reason")),
        }
    )


def reject_invalid(flat_df: DataFrame) -> DataFrame:
    return flat_df.withColumn(
        "outcome", F.when(F.col("sound"), ACCEPTED).otherwise(INVALID)
    ).drop("sound")


def accept_all(rows: DataFrame, id_column: str = "id") -> DataFrame:
    """Mark rows read from a table (rather than documents) as accepted, adding the columns later steps need."""
    return rows.select(
        F.col(id_column).alias("doc_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        "*",
        F.lit(None).cast("string").alias("reason"),
        F.lit(ACCEPTED).alias("outcome"),
    )


def reject_orphans(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Reject rows with a non-null foreign key that has no match in the parent table.

    ``parents`` maps each foreign key column to a single-column DataFrame of distinct parent keys. For a large
    parent, the distinct foreign key values are anti-joined to it, and the rows are joined only to the missing keys.
    """
    if not parents:
        return rows
    joined_df = rows
    orphan_conditions = {}
    missing_key_dfs = {}
    for column, parent_df in parents.items():
        match_flag = f"_found_{column}"
        if reads_little(parent_df):
            lookup_df = parent_df.select(
                parent_df[0].alias(column), F.lit(True).alias(match_flag)
            )
            joined_df = lookup_join(joined_df, lookup_df, [column], spread_by=VERSION)
            orphan_conditions[column] = (
                F.col(column).isNotNull() & F.col(match_flag).isNull()
            )
        else:
            fk_df = rows.select(column).filter(F.col(column).isNotNull()).distinct()
            unmatched_df = fk_df.join(
                parent_df.select(parent_df[0].alias(column)), column, "left_anti"
            )
            missing_key_dfs[column] = materialize(unmatched_df).withColumn(
                match_flag, F.lit(True)
            )
            orphan_conditions[column] = F.col(match_flag).isNotNull()
    joined_df = sparse_lookup_join(joined_df, missing_key_dfs, spread_by=VERSION)
    failed_fks = join_matching_names(orphan_conditions)
    return reject(
        joined_df, failed_fks != "", ORPHAN, F.concat(F.lit("no parent: "), failed_fks)
    ).select(rows.columns)


def reject_duplicates(
    rows: DataFrame, rule: MergeRule, profile: DataFrame | None = None
) -> DataFrame:
    """Reject all but the preferred accepted row per key, and record its ``doc_id`` as ``winner_id``.

    For large inputs, only rows whose key may be duplicated are shuffled. See ``lookup_join`` for ``profile``.
    """
    aggregates = {"winner_id": _preferred_value(rows, rule.prefer, F.col("doc_id"))}
    profile = rows if profile is None else profile
    if reads_little(profile):
        return _reject_non_preferred(
            with_group_values(rows, rule.key, aggregates, profile=profile), rule
        )

    key_hash = F.xxhash64(*rule.key).alias("_key_hash")
    duplicate_hashes_df = materialize(
        profile.groupBy(key_hash).count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = JoinPrefilter(duplicate_hashes_df).split(
        rows.select("*", key_hash)
    )
    marked_df = _reject_non_preferred(
        with_group_values(
            candidates_df.drop("_key_hash"), rule.key, aggregates, profile=profile
        ),
        rule,
    )
    return marked_df.unionByName(
        unique_df.drop("_key_hash").withColumn(
            "winner_id", F.when(is_accepted(), F.col("doc_id"))
        )
    )


def merge_and_mark_duplicates(
    rows: DataFrame, rule: MergeRule, profile: DataFrame | None = None
) -> DataFrame:
    """Merge accepted rows per key like ``dedupe.merge_duplicates``, but mark duplicates instead of dropping them."""
    aggregates = {
        "winner_id": F.min(F.when(is_accepted(), F.col("doc_id"))),
        "merged_rows": F.count_if(is_accepted()),
    }
    if rule.update:
        aggregates["_newest"] = _preferred_value(
            rows, last_write_order(rule, "doc_id"), F.struct(*rule.update)
        )
    marked_df = _reject_non_preferred(
        with_group_values(rows, rule.key, aggregates, profile=profile), rule
    )
    updates = {
        name: F.when(is_accepted(), F.col("_newest")[name]).otherwise(F.col(name))
        for name in rule.update
    }
    return marked_df.withColumns(updates).drop("_newest")


def drop_superseded(rows: DataFrame, rule: MergeRule) -> DataFrame:
    """Keep the preferred accepted row per key, and deduplicate rejected rows by version."""
    keyed_df = rows.withColumn("_version", F.when(~is_accepted(), F.struct(*VERSION)))
    return deduplicate_by_key(keyed_df, [*rule.key, "_version"], rule.prefer).drop(
        "_version"
    )


def _preferred_value(
    rows: DataFrame, prefer: Sequence[SortPreference], value: Column
) -> Column:
    return F.min_by(value, F.when(is_accepted(), rank(rows, prefer)))


def _reject_non_preferred(rows: DataFrame, rule: MergeRule) -> DataFrame:
    reason = F.concat(
        F.lit(f"same {','.join(rule.key)} as "), F.col("winner_id").cast("string")
    )
    return reject(rows, F.col("doc_id") != F.col("winner_id"), DUPLICATE, reason)
