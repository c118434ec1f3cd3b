"""Repair drift that merges cannot fix: rows of hard-deleted documents and id ranges that differ from the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.numbers import floor_div
from tablesync.functions.times import ALL_TIME, Instant, before
from tablesync.model.spec import TableSpec
from tablesync.operators.reconcile import (
    DIFFERENT,
    EXTRA,
    MISSING,
    compare_rows,
    differing_ranges,
)
from tablesync.operators.skew import lookup_join
from tablesync.runtime.frames import union_with_labels
from tablesync.runtime.scratch import materialize, scratch_scope
from tablesync.runtime.threads import for_each_table, run_in_dependency_order
from tablesync.sources.documents import Extraction, Source
from tablesync.sources.warehouse import StagedRows, Warehouse

GONE = "gone"
DEPENDANT = "dependant"
DETACHED = "detached"
KEPT = "kept"


class PurgeResult(NamedTuple):
    """Each original row's primary key and ``outcome``, and the deleted row count, both keyed by table name."""

    outcomes: Mapping[str, DataFrame]
    removed: Mapping[str, int]


def purge_hard_deleted_rows(
    source: Source, target: Warehouse, tables: Sequence[TableSpec]
) -> PurgeResult:
    """Delete rows with no matching source document version, cascading through required foreign keys.

    Optional foreign keys that reference a deleted row are set to null, so no new orphans are created. Existing
    orphans are left unchanged. All tables are committed in one transaction.
    """
    staged_by_table: dict[str, StagedRows] = {}

    def stage_purge(table: TableSpec, rows: DataFrame) -> int:
        existing, fk_updates = txn.read(table.name), {}
        outcome = F.when(F.col("_present").isNull(), GONE)
        foreign_keys = [
            fk for fk in table.foreign_keys if fk.parent.name in staged_by_table
        ]
        for fk in sorted(foreign_keys, key=lambda fk: fk.column not in table.required):
            deleted_flag = f"_lost_{fk.column}"
            deleted_parents = (
                staged_by_table[fk.parent.name].only(GONE, DEPENDANT).read()
            )
            deleted_keys = deleted_parents.select(
                F.col(fk.parent.primary_key).alias(fk.column),
                F.lit(True).alias(deleted_flag),
            )
            rows = lookup_join(
                rows,
                deleted_keys,
                [fk.column],
                spread_by=[table.primary_key],
                profile=existing,
            )
            outcome = outcome.when(
                F.col(deleted_flag),
                DEPENDANT if fk.column in table.required else DETACHED,
            )
            fk_updates[fk.column] = F.when(
                F.col(deleted_flag).isNull(), F.col(fk.column)
            )
        rows = rows.withColumns(
            {"outcome": outcome.otherwise(KEPT), **fk_updates}
        ).select(*existing.columns, "outcome")
        staged_by_table[table.name] = txn.write(
            table.name, rows, label=F.col("outcome")
        )
        return staged_by_table[table.name].only(GONE, DEPENDANT).read().count()

    def apply_purge(table: TableSpec, _: int) -> None:
        staged = staged_by_table[table.name]
        columns = txn.read(table.name).columns
        affected_keys = staged.only(GONE, DEPENDANT, DETACHED).select(
            [table.primary_key]
        )
        txn.append(
            table.name, staged.only(DETACHED).select(columns), removing=affected_keys
        )

    with scratch_scope(), target.transaction() as txn:
        deleted_counts = run_in_dependency_order(
            target.spark,
            tables,
            lambda table: _with_source_presence(source, table, txn.read(table.name)),
            stage_purge,
            apply_purge,
        )
    return PurgeResult(
        {
            t.name: staged_by_table[t.name].select([t.primary_key, "outcome"]).read()
            for t in tables
        },
        deleted_counts,
    )


def _with_source_presence(
    source: Source, table: TableSpec, rows: DataFrame
) -> DataFrame:
    """Add ``_present``, which is null unless a source version, valid or not, matches the row's normalized key."""
    key = table.columns[0]
    if key.is_document_id:
        source_keys = source.document_ids(table)
    else:
        normalized = source.flat(
            table.only(key.name),
            ALL_TIME,
            keep=lambda versions: versions.dropDuplicates([key.name]),
        )
        source_keys = normalized.select(key.name).distinct()
    with_join_key = rows.withColumn(
        "_sought", key.convert(F.col(key.name)) if key.convert else F.col(key.name)
    )
    return with_join_key.join(
        source_keys.toDF("_present"), F.col("_sought") == F.col("_present"), "left"
    )


def resync_ranges(
    source: Source,
    target: Warehouse,
    tables: Sequence[TableSpec],
    cutoff: Instant,
    width: int,
) -> DataFrame:
    """Replace each range of ``width`` ids in which a table differs from the valid rows of the snapshot at ``cutoff``.

    Ranges are compared by fingerprint, so only rows in mismatched ranges are joined or copied. Stored values
    are normalized for the comparison in the same way as during a load. Key constraints are not checked.

    Returns, per table and replaced ``range_id``, the missing, extra and different row counts, the committed
    ``target_rows`` count, and a ``still_differs`` flag. Any other range that differs afterwards is also included.
    """
    if unsupported := [
        table.name for table in tables if not table.columns[0].is_document_id
    ]:
        raise ValueError(f"{unsupported} have no ids to make ranges of")
    snapshot = Extraction(source, tables, before(cutoff))
    expected = for_each_table(
        source.spark, tables, lambda table: materialize(snapshot.sound_rows(table))
    )

    def with_range_id(table: TableSpec, rows: DataFrame) -> DataFrame:
        return rows.withColumn("range_id", floor_div(F.col(table.primary_key), width))

    def find_mismatched_ranges(table: TableSpec, existing: DataFrame) -> DataFrame:
        return differing_ranges(
            expected[table.name],
            _normalize_columns(table, existing),
            table.primary_key,
            [width],
        )

    def resync_table(table: TableSpec) -> DataFrame:
        existing = txn.read(table.name)
        ranges = materialize(find_mismatched_ranges(table, existing).select("range_id"))
        replacements, stale = (
            txn.write(
                table.name,
                with_range_id(table, rows)
                .join(ranges, "range_id", "left_semi")
                .select(rows.columns),
            )
            for rows in (expected[table.name], existing)
        )
        txn.append(table.name, replacements, removing=stale.select([table.primary_key]))
        comparison = compare_rows(
            replacements.read(),
            _normalize_columns(table, stale.read()),
            table.primary_key,
        )
        counts = [
            F.count_if(F.col("status") == status).alias(f"{status}_rows")
            for status in (MISSING, EXTRA, DIFFERENT)
        ]
        return with_range_id(table, comparison).groupBy("range_id").agg(*counts)

    with target.transaction() as txn:
        diff_counts = for_each_table(target.spark, tables, resync_table)

    def build_report(table: TableSpec) -> DataFrame:
        committed = target.read(table.name)
        row_counts = (
            with_range_id(table, committed)
            .groupBy("range_id")
            .agg(F.count("*").alias("target_rows"))
        )
        unresolved = find_mismatched_ranges(table, committed).select(
            "range_id", F.lit(True).alias("still_differs")
        )
        return (
            diff_counts[table.name]
            .join(row_counts, "range_id", "left")
            .join(unresolved, "range_id", "full")
            .fillna(0)
            .fillna(False)
        )

    return union_with_labels({table.name: build_report(table) for table in tables})


def _normalize_columns(table: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.select(
        *(
            (c.convert(F.col(c.name)).alias(c.name) if c.convert else c.name)
            for c in table.columns
        )
    )
