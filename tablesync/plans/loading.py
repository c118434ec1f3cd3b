"""Load a batch into a table: validate it, merge the accepted rows and quarantine the rest."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.model.spec import TableSpec
from tablesync.operators.constraints import ConstraintError
from tablesync.operators.key_filters import JoinPrefilter
from tablesync.operators.merge import (
    INSERTED,
    REJECTED,
    UPDATED,
    mark_untouched,
    insert_effects,
    merge_effects,
    with_actions,
)
from tablesync.operators.screening import (
    is_accepted,
    reject,
    reject_duplicates,
    reject_orphans,
    reject_invalid,
)
from tablesync.operators.verification import violations
from tablesync.operators.versions import VERSION
from tablesync.plans.id_maps import remap_foreign_keys
from tablesync.plans.quarantine import quarantine
from tablesync.runtime.scratch import materialize_if_large, scratch_scope
from tablesync.runtime.threads import run_in_parallel
from tablesync.sources.warehouse import (
    StagedRows,
    WarehouseSnapshot,
    Transaction,
    Warehouse,
)

UNCHANGED = "unchanged"
QUARANTINED = "quarantined"
TAKEN = "primary key is taken"

ParentKeyLookup = Callable[[DataFrame], Mapping[str, DataFrame]]


@dataclass(frozen=True)
class TableLoadResult:
    """Result of loading a batch. ``rows`` holds every row, labeled inserted, updated, unchanged or quarantined."""

    table: TableSpec
    rows: StagedRows

    def apply(self, changes: Transaction) -> None:
        """Rewrite the key ranges affected by the batch and update the quarantine table."""
        table = self.table
        updated_keys = self.rows.only(UPDATED).select(
            list(dict.fromkeys([table.primary_key, *table.merge.key]))
        )
        run_in_parallel(
            changes.spark,
            lambda: changes.append(table.name, self.written(), removing=updated_keys),
            lambda: quarantine(changes, table, self.rows, QUARANTINED),
        )

    def effects(self) -> DataFrame:
        """Return the rows that passed validation, in the output schema of ``merge_effects``."""
        return self.rows.read().filter(F.col("action").isNotNull())

    def written(self) -> StagedRows:
        """Return the rows that the batch inserted or updated."""
        return self.rows.only(INSERTED, UPDATED).select(self.table.column_names)

    def with_new_keys(self) -> StagedRows:
        """Return the rows that could violate a key constraint: inserts, plus updates if they overwrite a foreign key."""
        updates_foreign_key = any(
            fk.column in self.table.merge.update for fk in self.table.foreign_keys
        )
        return self.written() if updates_foreign_key else self.written().only(INSERTED)

    def touched(self) -> StagedRows:
        """Return the rows that the batch inserted or matched, including those left unchanged."""
        return self.rows.only(INSERTED, UPDATED, UNCHANGED).select(
            self.table.column_names
        )

    def table_with_actions(self, tables: WarehouseSnapshot) -> DataFrame:
        """Return the full committed table with this batch's action per row. Rows that cannot match skip the join."""
        effects = self.effects()
        in_range, out_of_range = tables.split(
            self.table.name, effects.select(self.table.primary_key)
        )
        candidates, unmatched = JoinPrefilter(
            effects.select(*self.table.merge.key)
        ).split(in_range)
        return with_actions(candidates, effects, self.table.merge.key).union(
            mark_untouched(out_of_range.union(unmatched))
        )


def prepare_batch(flattened: DataFrame, table: TableSpec) -> DataFrame:
    """Run the checks that need no other table: row validity, and uniqueness of a primary key documents can share."""
    rows = reject_invalid(flattened)
    return (
        rows
        if table.columns[0].is_document_id
        else reject_duplicates(materialize_if_large(rows), table.merge)
    )


def prepare_unstaged_batch(
    tables: WarehouseSnapshot, flattened: DataFrame, table: TableSpec
) -> DataFrame:
    """Run ``prepare_batch`` for direct input to ``match_batch``, materializing large batches to avoid recomputation."""
    rows = prepare_batch(flattened, table)
    related_names = [table.name, *(fk.parent.name for fk in table.foreign_keys)]
    join_inputs = [
        tables.read(name) for name in related_names if tables.has_files(name)
    ]
    return (
        materialize_if_large(rows, join_inputs)
        if join_inputs or table.foreign_keys or table.has_natural_key
        else rows
    )


def match_batch(
    changes: Transaction,
    table: TableSpec,
    prepared: DataFrame,
    parents: ParentKeyLookup,
) -> TableLoadResult:
    """Validate prepared rows against the keys returned by ``parents``, then match accepted rows to the table."""
    remapped = remap_foreign_keys(changes, table, prepared)
    rows = reject_orphans(remapped, parents(remapped))
    if table.has_natural_key:
        rows = reject_duplicates(rows, table.merge, profile=remapped)
    return match_validated_rows(
        changes, table, rows, table.primary_key, profile=remapped
    )


def load_single_table(
    changes: Transaction, table: TableSpec, flattened: DataFrame
) -> TableLoadResult:
    """Merge flattened rows into a single table without checking its foreign keys."""
    table = table.without_foreign_keys()
    with scratch_scope():
        result = match_batch(
            changes,
            table,
            prepare_unstaged_batch(changes, flattened, table),
            lambda _: {},
        )
        result.apply(changes)
    return result


def merge_into(
    target: Warehouse, table: TableSpec, flattened: DataFrame
) -> TableLoadResult:
    """Run ``load_single_table`` in its own transaction."""
    with target.transaction() as changes:
        return load_single_table(changes, table, flattened)


def match_validated_rows(
    changes: Transaction,
    table: TableSpec,
    rows: DataFrame,
    primary_key: str | None,
    profile: DataFrame | None = None,
) -> TableLoadResult:
    """Stage the batch with the merge action for each accepted row. Accepted rows must be unique on the merge key.

    The batch is joined only to the key ranges of the table that could contain its rows.
    """
    if changes.has_files(table.name):
        existing = read_merge_candidates(
            changes, table, rows if profile is None else profile
        )
        effects = merge_effects(
            existing,
            rows,
            table.merge,
            primary_key,
            eligible=is_accepted(),
            spread_by=VERSION,
            profile=profile,
        )
        effects = reject(effects, F.col("action") == REJECTED, REJECTED, F.lit(TAKEN))
    else:
        effects = insert_effects(rows, table.schema, is_accepted())

    label = (
        F.when(~is_accepted(), QUARANTINED)
        .when(F.col("changed"), F.col("action"))
        .otherwise(UNCHANGED)
    )
    return TableLoadResult(table, changes.write(table.name, effects, label))


def read_merge_candidates(
    tables: WarehouseSnapshot, table: TableSpec, batch: DataFrame
) -> DataFrame:
    """Read the table rows that could match a row in ``batch`` on the primary key or merge key.

    Tables are range-partitioned by primary key, so any other key is first resolved by scanning only the key columns.
    """
    ids = batch.select(table.primary_key)
    merge_key = list(table.merge.key)
    prefilter = (
        JoinPrefilter(ids, batch.select(merge_key))
        if table.has_natural_key
        else JoinPrefilter(ids)
    )
    if table.has_natural_key:
        candidates = prefilter.passing(tables.read(table.name, table.schema))
        matched = candidates.join(
            batch.select(merge_key).distinct(), merge_key, "left_semi"
        )
        ids = ids.union(matched.select(table.primary_key))
    return prefilter.passing(tables.read(table.name, table.schema, near=ids))


def verify_written_rows(
    changes: Transaction,
    table: TableSpec,
    written: StagedRows,
    parents: Mapping[str, DataFrame] | None = None,
) -> None:
    """Read back the written rows and raise on a constraint violation, so that it is never committed."""
    if not written.folders:
        return
    rows = written.read()
    candidates = (
        rows
        if changes.consists_of(table.name, written)
        else read_merge_candidates(changes, table, rows)
    )
    parents = read_parent_keys(changes, table, rows) if parents is None else parents
    if not violations(table, rows, candidates, parents, by_hash=True).collect():
        return
    if violation_counts := violations(table, rows, candidates, parents).collect():
        raise ConstraintError(
            f"{table.name} would break "
            + ", ".join(f"{rule} ({n})" for rule, n in sorted(violation_counts))
        )


def read_parent_keys(
    tables: WarehouseSnapshot, table: TableSpec, rows: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Read the parent primary keys per foreign key column, optionally pruned to those ``rows`` could reference."""

    def read_keys(column: str, parent: TableSpec) -> DataFrame:
        fk_values = None if rows is None else rows.select(column)
        parent_keys = tables.read(parent.name, parent.schema, near=fk_values).select(
            parent.primary_key
        )
        # Prefilter string keys only: a numeric key costs no more to shuffle than its hash.
        is_string_key = parent.columns[0].sql_type == "string"
        return (
            JoinPrefilter(fk_values.toDF(parent.primary_key)).passing(parent_keys)
            if fk_values is not None and is_string_key
            else parent_keys
        )

    return {fk.column: read_keys(fk.column, fk.parent) for fk in table.foreign_keys}
