"""Versioning rules that make streaming results independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablesync.model.spec import ColumnSpec, TableSpec, highest, lowest
from tablesync.operators.key_filters import JoinPrefilter
from tablesync.operators.mapping import flatten, referenced_ids
from tablesync.operators.screening import reject_invalid
from tablesync.operators.versions import distinct_versions, every_row

_VERSION_COLUMNS = (
    ColumnSpec("version_id", "bigint", source="id"),
    ColumnSpec("version_at", "timestamp", rule=lambda document: document["_ts"]),
)


def with_version_columns(table: TableSpec) -> TableSpec:
    """Return the table spec adapted for streaming merges.

    If the table allows updates, each row also records which version last wrote it, and only a later version may
    overwrite it.
    """
    if not table.merge.update:
        return table.with_merge(prefer=(lowest("changed_at"), lowest("doc_id")))
    version_columns = tuple(column.name for column in _VERSION_COLUMNS)
    ordering_columns = (
        table.merge.if_newer + version_columns
        if table.merge.if_newer
        else version_columns[::-1]
    )
    return table.with_columns(*_VERSION_COLUMNS).with_merge(
        update=table.merge.update + version_columns,
        if_newer=ordering_columns,
        prefer=tuple(map(highest, ordering_columns)),
    )


def validate_versions(
    table: TableSpec,
    documents: DataFrame,
    linked: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Flatten a micro-batch's versions and mark each as accepted or invalid. Duplicates may remain."""
    # Salting cannot spread duplicates of one version across partitions, so deduplicate before joining.
    return reject_invalid(
        flatten(
            documents, table, linked, keep=distinct_versions if linked else every_row
        )
    )


def prune_linked_collections(
    documents: DataFrame, table: TableSpec, linked: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter the full ``linked`` collections to the rows that a micro-batch's documents could reference."""

    def prune_collection(name: str, df: DataFrame) -> DataFrame:
        join_keys = referenced_ids(
            documents, table.collection, table.collection.field(name)
        )
        return JoinPrefilter(join_keys.toDF(df.columns[0])).passing(df)

    return {name: prune_collection(name, df) for name, df in linked.items()}


def log_schema(table: TableSpec) -> str:
    """Return the DDL schema of a version log: the document id and change time, followed by the table's columns."""
    return f"doc_id bigint, changed_at timestamp, {table.schema}"
