"""Hand over from batch runs to change streams without applying stale versions or violating key constraints.

Table schemas are unchanged, so batch runs can resume at any time. Each table has two auxiliary tables: one for
versions pending a parent row, and one that tracks which streamed version last wrote each row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import ALL_TIME, Period
from tablesync.model.spec import ColumnSpec, TableGroup, TableSpec
from tablesync.operators.dedupe import deduplicate_by_key
from tablesync.operators.mapping import followed_references
from tablesync.operators.merge import INSERTED, REJECTED, UPDATED, merge_effects
from tablesync.operators.screening import (
    ACCEPTED,
    INVALID,
    ORPHAN,
    is_accepted,
    reject,
    reject_orphans,
)
from tablesync.operators.skew import lookup_join, with_group_values
from tablesync.operators.versions import VERSION, distinct_versions, latest_versions
from tablesync.plans.id_maps import remap_foreign_keys, record_survivors
from tablesync.plans.ledger import get_high_watermark, read_last_run
from tablesync.plans.loading import (
    TAKEN,
    read_parent_keys,
    read_merge_candidates,
    verify_written_rows,
)
from tablesync.plans.quarantine import quarantine, read_quarantine
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import (
    materialize,
    materialize_if_large,
    create_scratch_folder,
)
from tablesync.runtime.threads import run_in_dependency_order, run_in_parallel
from tablesync.sources.documents import Extraction, Source, filter_by_collection
from tablesync.sources.warehouse import StagedRows, Transaction, Warehouse
from tablesync.streaming.runner import StreamJob
from tablesync.streaming.versioning import (
    prune_linked_collections,
    log_schema,
    with_version_columns,
    validate_versions,
)

# Flags rows inserted by a stream. Updates never overwrite this column.
_STREAMED_COLUMN = ColumnSpec("streamed", "boolean", rule=lambda _: F.lit(True))
_MAX_ID = 2**63 - 1


def get_pending_table_name(table: TableSpec) -> str:
    return f"{table.name}_awaiting"


def get_last_writers_table_name(table: TableSpec) -> str:
    return f"{table.name}_writers"


def hand_over_to_streaming(
    streams: Mapping[TableSpec, DataFrame],
    group: TableGroup,
    target: Warehouse,
    source: Source,
    *,
    source_is_final: bool = False,
) -> StreamJob:
    """Merge change streams for a subset of a group's tables into a migrated target, one transaction per micro-batch.

    Versions older than the end of the ledger's last run, or of any window merged since, are ignored. Invalid
    versions and versions whose id belongs to another row are quarantined. The rest stay pending, with no timeout,
    until their parents exist. They are then merged as in ``mirror_table``, except that a migrated row wins a tie.

    ``source`` supplies the referenced documents; see ``mirror_table``.
    """
    tables = list(streams)
    referencing_tables = [
        table for table in tables if source_is_final and followed_references(table)
    ]
    extraction = Extraction(source, referencing_tables, ALL_TIME)
    static_linked = {table: extraction.linked(table) for table in referencing_tables}

    def pack_stream(table: TableSpec) -> DataFrame:
        documents = filter_by_collection(streams[table], table.collection)
        return documents.select(
            F.lit(table.name).alias("_table"), F.struct("*").alias(table.name)
        )

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        last_run_end = read_last_run(txn, group).end
        cutoffs = {
            t: max(
                filter(None, [last_run_end, get_high_watermark(txn, t)]), default=None
            )
            for t in tables
        }
        cutoff_filters = [
            (F.col("_table") == t.name)
            & Period(cutoffs[t]).contains(F.col(t.name)["_ts"])
            for t in tables
        ]
        folder = create_scratch_folder(txn.spark, "batch")
        incoming = StagedRows.write(
            batch.filter(reduce(or_, cutoff_filters)),
            folder,
            folder / "rows",
            F.col("_table"),
        )

        def prepare_versions(table: TableSpec) -> DataFrame:
            documents = incoming.only(table.name).read().select(f"{table.name}.*")
            linked = prune_linked_collections(
                documents, table, static_linked.get(table, {})
            ) or source.linked(table, needed_by=documents)
            return _union_pending_versions(
                txn,
                table,
                validate_versions(_to_tracked_spec(table), documents, linked),
                cutoffs[table],
            )

        def verify_inserts(table: TableSpec, inserted: StagedRows) -> None:
            verify_written_rows(txn, table, inserted)

        run_in_dependency_order(
            txn.spark,
            tables,
            prepare_versions,
            lambda table, df: _load_versions(txn, table, df),
            verify_inserts,
        )

    name = "_".join(["handover", *sorted(table.name for table in tables)])
    return StreamJob(name, union_all(map(pack_stream, tables)), target, process_batch)


def _to_tracked_spec(table: TableSpec) -> TableSpec:
    return with_version_columns(table).with_columns(_STREAMED_COLUMN)


def _writers(table: TableSpec) -> TableSpec:
    """Return the spec of the last-writers table: the primary key plus the tracking columns absent from ``table``."""
    tracked_spec = _to_tracked_spec(table)
    return tracked_spec.only(
        table.primary_key,
        *(name for name in tracked_spec.column_names if name not in table.column_names),
    )


def _union_pending_versions(
    txn: Transaction, table: TableSpec, incoming: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Union and deduplicate incoming and pending versions, excluding any that are already quarantined."""
    pending = txn.read(
        get_pending_table_name(table), log_schema(_to_tracked_spec(table))
    ).withColumn("outcome", F.lit(ACCEPTED))
    versions = distinct_versions(
        union_all(
            [incoming, pending.filter(Period(cutoff).contains(F.col("changed_at")))]
        )
    )
    quarantined = read_quarantine(txn, table, near=incoming.select("doc_id"))
    return materialize(versions.join(quarantined, list(VERSION), "left_anti"))


def _load_versions(
    txn: Transaction, table: TableSpec, versions: DataFrame
) -> StagedRows:
    """Merge accepted versions, store orphans as pending and quarantine the rest. Return the inserted rows."""
    tracked_spec = _to_tracked_spec(table)
    writers_spec = _writers(table)
    merge_key = list(table.merge.key)
    existing = _read_existing_rows(txn, table, versions)
    if table.has_natural_key:
        existing = materialize_if_large(existing)
    validated = txn.write(
        table.name, _validate_versions(txn, table, versions, existing), F.col("outcome")
    )
    accepted = validated.only(ACCEPTED).read()
    effects = merge_effects(
        existing,
        deduplicate_by_key(accepted, merge_key, tracked_spec.merge.prefer),
        tracked_spec.merge,
    )
    merged = txn.write(table.name, effects, F.col("action"))
    upserted = merged.only(INSERTED, UPDATED)
    updated_keys = merged.only(UPDATED).select([table.primary_key])
    pending = validated.only(ORPHAN).select([*VERSION, *tracked_spec.column_names])

    def update_id_map() -> None:
        if table.has_natural_key:
            document_keys = latest_versions(accepted.select(*VERSION, *merge_key))
            row_keys = merged.select([*merge_key, table.primary_key])
            id_map = lookup_join(
                document_keys,
                row_keys.read(),
                merge_key,
                spread_by=VERSION,
                profile=accepted,
            )
            record_survivors(txn, table, id_map.select("doc_id", table.primary_key))

    run_in_parallel(
        txn.spark,
        lambda: txn.append(
            table.name, upserted.select(table.column_names), removing=updated_keys
        ),
        lambda: txn.append(
            get_last_writers_table_name(table),
            upserted.select(writers_spec.column_names),
            removing=updated_keys,
        ),
        lambda: txn.append(
            get_pending_table_name(table), pending, removing=validated.select(VERSION)
        ),
        lambda: quarantine(
            txn, table, validated.only(INVALID, REJECTED), INVALID, REJECTED
        ),
        update_id_map,
    )
    return merged.only(INSERTED).select(table.column_names)


def _read_existing_rows(
    txn: Transaction, table: TableSpec, versions: DataFrame
) -> DataFrame:
    """Read the target rows that could match ``versions``, each with the streamed version that last wrote it, if any."""
    candidates = read_merge_candidates(txn, table, versions)
    last_writers = txn.read(
        get_last_writers_table_name(table),
        _writers(table).schema,
        near=candidates.select(table.primary_key),
    )
    existing = candidates.join(last_writers, table.primary_key, "left").select(
        _to_tracked_spec(table).column_names
    )
    return (
        existing.withColumn("version_id", F.coalesce("version_id", F.lit(_MAX_ID)))
        if table.merge.update
        else existing
    )


def _validate_versions(
    txn: Transaction, table: TableSpec, versions: DataFrame, existing: DataFrame
) -> DataFrame:
    """Flag orphan versions and reject those that would create a duplicate primary key."""

    def check_foreign_keys(df: DataFrame) -> DataFrame:
        remapped = remap_foreign_keys(txn, table, df)
        return reject_orphans(remapped, read_parent_keys(txn, table, remapped))

    if not table.has_natural_key:
        return check_foreign_keys(versions)
    pk_columns = [table.primary_key]
    merge_key = F.struct(*table.merge.key)
    pk_owners = existing.select(
        *pk_columns,
        merge_key.alias("_holder"),
        F.col("streamed").isNull().alias("_migrated"),
    )
    df = lookup_join(versions, pk_owners, pk_columns, spread_by=VERSION)
    existing_keys = existing.select(*table.merge.key, F.lit(True).alias("_known"))
    df = materialize(
        lookup_join(
            df, existing_keys, table.merge.key, spread_by=VERSION, profile=versions
        )
    )
    df = check_foreign_keys(
        reject(
            df,
            F.col("_migrated") & (F.col("_holder") != merge_key),
            REJECTED,
            F.lit(TAKEN),
        )
    )

    is_new = F.col("_known").isNull()
    earliest_key_agg = {
        "_claim": F.min_by(
            merge_key, F.when(is_accepted() & is_new, F.col("changed_at"))
        )
    }
    with_earliest_key = with_group_values(
        df, pk_columns, earliest_key_agg, profile=versions
    )
    has_pk_conflict = is_new & (F.coalesce("_holder", "_claim") != merge_key)
    return reject(with_earliest_key, has_pk_conflict, REJECTED, F.lit(TAKEN)).select(
        versions.columns
    )
