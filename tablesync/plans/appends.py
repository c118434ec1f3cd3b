"""Append to Parquet tables with SQL INSERT semantics: column defaults and auto-increment ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablesync.functions.times import Instant
from tablesync.model.spec import TableSpec
from tablesync.operators.constraints import with_defaults
from tablesync.operators.ordering import assign_ids
from tablesync.sources.warehouse import Warehouse


def append_with_defaults(
    target: Warehouse, table: TableSpec, batch_df: DataFrame, run_time: Instant
) -> None:
    """Append a batch, filling missing columns with defaults. Fails if a missing required column has no default."""
    with target.transaction() as txn:
        txn.append(table.name, with_defaults(batch_df, table, run_time))


def append_with_new_ids(
    target: Warehouse, table: TableSpec, batch_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Append a batch with ids assigned in ``order`` after the table's maximum id, and return the new rows."""
    with target.transaction() as txn:
        existing_df = txn.read(table.name, table.schema)
        staged_batch = txn.write(
            table.name, assign_ids(existing_df, batch_df, order, table.primary_key)
        )
        txn.append(table.name, staged_batch.select(table.column_names))
    return staged_batch.select(table.column_names).read()
