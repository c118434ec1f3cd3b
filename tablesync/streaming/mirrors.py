"""Keep a table in sync with a change stream that may deliver duplicate and out-of-order versions.

The target table serves as the state, so late data is never dropped and there is no state store growth to manage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import utc_now
from tablesync.model.spec import TableSpec
from tablesync.operators.constraints import enforce_not_null
from tablesync.operators.screening import drop_superseded
from tablesync.plans.catch_up import single_table_group
from tablesync.plans.loading import match_validated_rows
from tablesync.runtime.frames import literal_rows
from tablesync.runtime.scratch import materialize
from tablesync.runtime.sizes import reads_little
from tablesync.runtime.threads import run_in_parallel
from tablesync.sources.csv_dumps import stream_dumps
from tablesync.sources.documents import Source, filter_by_collection
from tablesync.sources.warehouse import Transaction, Warehouse
from tablesync.streaming.handover import hand_over_to_streaming
from tablesync.streaming.runner import StreamJob
from tablesync.streaming.versioning import (
    prune_linked_collections,
    with_version_columns,
    validate_versions,
)

BATCH_LEDGER = "stream_batches"
BATCH_LEDGER_SCHEMA = "table_name string, batch_id bigint, applied_at timestamp"


def mirror_table(
    stream: DataFrame,
    table: TableSpec,
    target: Warehouse,
    source: Source,
    *,
    source_is_final: bool = False,
) -> StreamJob:
    """Merge each micro-batch into ``with_version_columns(table)`` and record it in the batch ledger.

    For a table owned by the stream, uniqueness is enforced only on the merge key. A table loaded by other jobs
    must keep its rows and all its key constraints, so it is delegated to ``hand_over_to_streaming``. ``source``
    supplies the referenced documents and is re-read for every micro-batch unless ``source_is_final`` is set.
    """
    snapshot = target.tables()
    mirror_marker = f"{table.name}_is_mirror"
    if table.name in snapshot.names() and mirror_marker not in snapshot.marks:
        return hand_over_to_streaming(
            {table: stream},
            single_table_group(table),
            target,
            source,
            source_is_final=source_is_final,
        )
    table = with_version_columns(table)
    static_linked = (
        {name: materialize(df) for name, df in source.linked(table).items()}
        if source_is_final
        else {}
    )

    def merge_documents(txn: Transaction, documents: DataFrame) -> None:
        linked = prune_linked_collections(
            documents, table, static_linked
        ) or source.linked(table, needed_by=documents)
        deduplicated = drop_superseded(
            validate_versions(table, documents, linked), table.merge
        )
        if txn.has_files(table.name) and not reads_little(txn.read(table.name)):
            deduplicated = materialize(deduplicated)
        match_validated_rows(txn, table, deduplicated, primary_key=None).apply(txn)

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        txn.marks[mirror_marker] = 1
        ledger_entry = literal_rows(
            txn.spark, [(table.name, batch_id, utc_now())], BATCH_LEDGER_SCHEMA
        )
        run_in_parallel(
            txn.spark,
            lambda: merge_documents(txn, filter_by_collection(batch, table.collection)),
            lambda: txn.append(BATCH_LEDGER, ledger_entry, ranged_by="applied_at"),
        )

    return StreamJob(f"mirror_{table.name}", stream, target, process_batch)


def load_arriving_dumps(
    landing_path: str, table: TableSpec, target: Warehouse
) -> StreamJob:
    """Append each CSV dump under ``landing_path`` exactly once, with its subfolder name as ``dump_name``."""
    records = stream_dumps(target.spark, f"{landing_path}/*", table.schema)
    dump_name = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    validated = enforce_not_null(records.withColumn("dump_name", dump_name), table)

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        txn.append(table.name, batch)

    return StreamJob(f"dumps_{table.name}", validated, target, process_batch)
