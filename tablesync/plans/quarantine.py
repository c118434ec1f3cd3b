"""Per-table quarantine: one entry for each document version rejected by a load, with its outcome and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablesync.model.spec import TableSpec
from tablesync.operators.versions import VERSION
from tablesync.sources.warehouse import StagedRows, WarehouseSnapshot, Transaction


def get_quarantine_table_name(name: str) -> str:
    return f"{name}_quarantine"


def quarantine(
    txn: Transaction, table: TableSpec, staged: StagedRows, *rejected_labels: str
) -> None:
    """Quarantine the versions with one of ``rejected_labels``, deleting earlier entries for all ``staged`` versions.

    A version that is rejected again therefore keeps a single entry, and one that is accepted is removed.
    """
    entries = staged.only(*rejected_labels).select(
        [*VERSION, *table.column_names, "outcome", "reason"]
    )
    txn.append(
        get_quarantine_table_name(table.name), entries, removing=staged.select(VERSION)
    )


def read_quarantine(
    snapshot: WarehouseSnapshot, table: TableSpec, near: DataFrame | None = None
) -> DataFrame:
    """Read rejected rows with ``outcome`` and ``reason``, optionally range-pruned by the document ids in ``near``."""
    schema = f"doc_id bigint, changed_at timestamp, {table.schema}, outcome string, reason string"
    return snapshot.read(get_quarantine_table_name(table.name), schema, near=near)


def quarantine_unknown_documents(
    txn: Transaction, dataset: str, unknown_docs: DataFrame
) -> None:
    txn.update(
        get_quarantine_table_name(dataset), unknown_docs, [*VERSION, "collection_name"]
    )


def read_unknown_documents(snapshot: WarehouseSnapshot, dataset: str) -> DataFrame:
    """Read a shared dataset's quarantined versions that did not belong to any known collection."""
    schema = "doc_id bigint, changed_at timestamp, collection_name string, body string, reason string"
    return snapshot.read(get_quarantine_table_name(dataset), schema)
