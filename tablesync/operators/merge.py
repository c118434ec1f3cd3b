"""Upsert, upsert-if-newer and insert-if-absent, implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.model.spec import MergeRule
from tablesync.operators.dedupe import deduplicate_by_key
from tablesync.operators.skew import lookup_join

INSERTED = "inserted"
UPDATED = "updated"
SKIPPED = "skipped"
REJECTED = "rejected"
UNTOUCHED = "untouched"


def merge_effects(
    target: DataFrame,
    batch: DataFrame,
    rule: MergeRule,
    primary_key: str | None = None,
    *,
    eligible: Column | None = None,
    spread_by: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute the merge outcome for each row of a batch that is unique on the merge key.

    The result has one row per batch row, regardless of the target's size. The target's columns hold their
    post-merge values, and the batch's other columns pass through. The following columns are added:

    * ``action``: inserted, updated, skipped, or rejected if the key is new but ``primary_key`` already exists;
    * ``previous``: the matched target row, or null;
    * ``changed``: whether the row modifies the target.

    Rows that are not ``eligible`` may have duplicate keys; they pass through with a null action. See
    ``lookup_join`` for ``spread_by`` and ``profile``.
    """
    profile = batch if profile is None else profile
    source = batch.withColumn(
        "_eligible", F.lit(True) if eligible is None else eligible
    )
    joined = lookup_join(
        source,
        _pack_target_by_key(target, rule),
        rule.key,
        spread_by=spread_by,
        where=F.col("_eligible"),
        profile=profile,
    )
    return _resolve_actions(
        _with_id_conflicts(joined, target, rule, primary_key), target, batch, rule
    )


def insert_effects(batch: DataFrame, schema: str, eligible: Column) -> DataFrame:
    """Compute ``merge_effects`` for an empty target with the given schema, without a join."""
    null_row = F.lit(None).cast(f"struct<{schema}>")
    return batch.withColumns(
        {
            "action": F.when(eligible, INSERTED),
            "previous": null_row,
            "changed": eligible,
        }
    )


def merge(
    target: DataFrame, batch: DataFrame, rule: MergeRule, primary_key: str | None = None
) -> DataFrame:
    """Return the full merged table with each row's ``action``. The batch is first deduplicated according to ``rule``."""
    effects = merge_effects(
        target, deduplicate_by_key(batch, rule.key, rule.prefer), rule, primary_key
    )
    return with_actions(target, effects, rule.key).select(*target.columns, "action")


def with_actions(rows: DataFrame, effects: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the output of ``merge_effects`` to ``rows``, adding ``action``, ``previous`` and ``changed``.

    The effects already hold the post-merge values, so they simply replace the rows they matched.
    """
    applied = effects.filter(F.col("action") != REJECTED)
    untouched = mark_untouched(
        rows.join(applied, list(key), "left_anti").select(rows.columns)
    )
    return untouched.union(applied.select(untouched.columns))


def mark_untouched(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "action": F.lit(UNTOUCHED),
            "previous": F.struct(*rows.columns),
            "changed": F.lit(False),
        }
    )


def soft_delete_action(tombstone_column: str = "deleted_at") -> Column:
    """Return ``action``, relabeling updates that set ``tombstone_column`` as deleted and those that clear it as restored."""
    is_updated = F.col("action") == UPDATED
    was_deleted = F.col("previous")[tombstone_column].isNotNull()
    is_deleted = F.col(tombstone_column).isNotNull()
    return (
        F.when(is_updated & ~was_deleted & is_deleted, "deleted")
        .when(is_updated & was_deleted & ~is_deleted, "restored")
        .otherwise(F.col("action"))
    )


def _pack_target_by_key(target: DataFrame, rule: MergeRule) -> DataFrame:
    return target.select(*rule.key, F.struct(*target.columns).alias("previous"))


def _with_id_conflicts(
    joined: DataFrame, target: DataFrame, rule: MergeRule, primary_key: str | None
) -> DataFrame:
    """Add ``_taken``, which is non-null if the row's primary key already exists in the target."""
    if not primary_key or rule.key == (primary_key,):
        return joined.withColumn("_taken", F.lit(None))
    return joined.join(
        target.select(primary_key).toDF("_taken"),
        F.col(primary_key) == F.col("_taken"),
        "left",
    )


def _resolve_actions(
    joined: DataFrame, target: DataFrame, batch: DataFrame, rule: MergeRule
) -> DataFrame:
    """Determine the merge action and post-merge values for each batch row and its matching target row."""
    previous = F.col("previous")
    should_update = F.lit(bool(rule.update))
    if rule.if_newer:
        should_update &= F.struct(*rule.if_newer) > _fields(previous, rule.if_newer)
    action = (
        F.when(~F.col("_eligible"), None)
        .when(previous.isNotNull(), F.when(should_update, UPDATED).otherwise(SKIPPED))
        .when(F.col("_taken").isNotNull(), REJECTED)
        .otherwise(INSERTED)
    )
    is_new = previous.isNull()
    is_updated = F.col("action") == UPDATED

    def resolve_value(name: str) -> Column:
        if name in rule.key or name not in target.columns:
            return F.col(name)
        # Select by action rather than with coalesce, because an incoming null must overwrite the target value.
        use_batch_value = is_new | is_updated if name in rule.update else is_new
        return (
            F.when(use_batch_value, F.col(name)).otherwise(previous[name]).alias(name)
        )

    values_differ = (
        F.struct(*rule.update) != _fields(previous, rule.update)
        if rule.update
        else F.lit(False)
    )
    changed = (
        F.when(is_updated, values_differ)
        .otherwise(F.col("action").eqNullSafe(INSERTED))
        .alias("changed")
    )
    columns = [
        *target.columns,
        *(name for name in batch.columns if name not in target.columns),
    ]
    return joined.withColumn("action", action).select(
        *map(resolve_value, columns), "action", "previous", changed
    )


def _fields(row: Column, names: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))
