"""Archive change windows, and rebuild a lost target from the archives when the source is no longer available."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import Period, at, before, from_epoch_micros, utc_now
from tablesync.model.spec import ColumnSpec, TableGroup, TableSpec, highest
from tablesync.plans.ledger import read_last_run, record_run
from tablesync.plans.loading import prepare_batch, prepare_unstaged_batch
from tablesync.plans.migration import load_group, require_empty
from tablesync.runtime.folders import Location
from tablesync.runtime.scratch import materialize, scratch_scope
from tablesync.runtime.threads import for_each_table
from tablesync.sources.archive import (
    Archive,
    archive_name,
    public_part,
    read_archive,
    write_archive,
)
from tablesync.sources.documents import Extraction, Source
from tablesync.sources.warehouse import WarehouseSnapshot, Transaction, Warehouse


def archive_window(
    source: Source,
    group: TableGroup,
    period: Period,
    archive_root: Location,
    ledger: Warehouse,
) -> Archive:
    """Archive a period's valid changes without merging them, and record the run in the group's ``ledger``."""
    extraction = Extraction(source, group.tables, period)
    with scratch_scope():
        valid_dfs = for_each_table(
            source.spark,
            group.tables,
            lambda table: materialize(extraction.sound_rows(table)),
        )
        archive = write_archive(archive_root, period.end, group.tables, valid_dfs)
    with ledger.transaction() as txn:
        record_run(
            txn,
            group,
            read_last_run(txn, group).run_id + 1,
            period,
            utc_now(),
            archive=archive,
        )
    return archive


def rebuild_from_archives(
    ledger_df: DataFrame, archive_root: Location, target: Warehouse, group: TableGroup
) -> WarehouseSnapshot:
    """Replay the archive of each run in ``ledger_df`` into empty tables, in run order, in a single transaction.

    The rebuilt tables omit private columns and add ``archive_name``, the last archive that wrote each row. The
    job fails if an archive is missing or its contents do not match the archive id recorded in the ledger.
    """
    runs = (
        ledger_df.orderBy("id").select(F.unix_micros("dump_ended_at"), "cid").collect()
    )
    with target.transaction() as txn:
        require_empty(txn, group)
        for end_micros, archive_id in runs:
            with scratch_scope():
                _replay_archive(
                    txn,
                    archive_root,
                    group,
                    before(from_epoch_micros(end_micros)),
                    archive_id,
                )
    return target.tables()


def _replay_archive(
    txn: Transaction,
    archive_root: Location,
    group: TableGroup,
    period: Period,
    archive_id: str,
) -> None:
    archived_dfs = read_archive(archive_root, period.end, group.tables, archive_id)

    def extract(table: TableSpec) -> DataFrame:
        has_doc_ids = table.columns[0].is_document_id
        doc_id = (
            F.col(table.primary_key) if has_doc_ids else F.monotonically_increasing_id()
        )
        metadata_cols = {
            "doc_id": doc_id,
            "changed_at": at(period.end),
            "archive_name": F.lit(archive_name(period.end)),
        }
        flat_df = archived_dfs[table.name].withColumns(
            metadata_cols | {"sound": F.lit(True), "reason": F.lit(None).cast("string")}
        )
        # The rows are already persisted; only generated ids are nondeterministic and need materializing.
        return (
            prepare_batch(flat_df, table)
            if has_doc_ids
            else prepare_unstaged_batch(txn, materialize(flat_df), table)
        )

    load_group(
        txn,
        replace(group, tables=tuple(map(_to_archived_spec, group.tables))),
        period,
        extract,
        strays={},
    )


def _to_archived_spec(table: TableSpec) -> TableSpec:
    """Return the spec used to merge a table's archived rows.

    Archives only retain document ids that are primary keys, so other tables break ties by highest column values.
    """
    public_spec = public_part(table).with_columns(ColumnSpec("archive_name"))
    update_columns = tuple(
        name for name in table.merge.update if name in public_spec.column_names
    )
    ordering = table.merge.prefer
    if not table.columns[0].is_document_id:
        tiebreakers = (
            highest(column.name)
            for column in public_spec.columns
            if column.sql_type != "string"
        )
        ordering = (
            *(criterion for criterion in ordering if criterion.column != "doc_id"),
            *tiebreakers,
        )
    return public_spec.with_merge(
        update=update_columns and (*update_columns, "archive_name"), prefer=ordering
    )
