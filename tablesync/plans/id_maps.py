"""Map deduplicated document ids to surviving row ids, so that even late-arriving child rows can be remapped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.model.spec import TableSpec
from tablesync.operators.dedupe import ID_MAP_SCHEMA, remap_foreign_key
from tablesync.operators.screening import DUPLICATE, is_accepted
from tablesync.operators.skew import lookup_join
from tablesync.operators.versions import VERSION
from tablesync.runtime.scratch import materialize_if_large
from tablesync.sources.warehouse import WarehouseSnapshot, Transaction


def get_id_map_table_name(table_name: str) -> str:
    return f"{table_name}_id_map"


def read_id_map(
    snapshot: WarehouseSnapshot, table: TableSpec, near: DataFrame | None = None
) -> DataFrame:
    """Read the ``discarded_id`` to ``surviving_id`` mapping for documents merged into another document's row."""
    return snapshot.read(get_id_map_table_name(table.name), ID_MAP_SCHEMA, near=near)


def remap_foreign_keys(
    snapshot: WarehouseSnapshot, table: TableSpec, rows: DataFrame
) -> DataFrame:
    """Remap the foreign keys in a table's flattened rows from discarded parent ids to surviving ids."""
    for fk in table.foreign_keys:
        if snapshot.has_files(get_id_map_table_name(fk.parent.name)):
            id_map = read_id_map(snapshot, fk.parent, rows.select(fk.column))
            remapped = remap_foreign_key(rows, fk.column, id_map, spread_by=VERSION)
            rows = materialize_if_large(
                remapped, [snapshot.read(fk.parent.name, fk.parent.schema)]
            )
    return rows


def initialize_id_map(txn: Transaction, table: TableSpec, validated: DataFrame) -> None:
    """Create the id map from the duplicates in a table's first batch."""
    txn.replace(get_id_map_table_name(table.name), build_duplicate_id_map(validated))


def extend_id_map(txn: Transaction, table: TableSpec, merged: DataFrame) -> None:
    """Map each document in a merged batch to its target row. Duplicates map to the surviving document's row."""
    accepted_map = (
        merged.filter(is_accepted())
        .select("doc_id", table.primary_key)
        .toDF("discarded_id", "surviving_id")
    )
    duplicates = build_duplicate_id_map(merged).toDF("loser_id", "discarded_id")
    duplicate_map = lookup_join(
        duplicates, accepted_map, ["discarded_id"], spread_by=["loser_id"], how="inner"
    ).drop("discarded_id")
    record_survivors(txn, table, accepted_map.union(duplicate_map))


def record_survivors(txn: Transaction, table: TableSpec, id_pairs: DataFrame) -> None:
    """Upsert (document id, row id) pairs into the id map. A pair of equal ids deletes the document's entry."""
    label = F.when(
        F.col("discarded_id") != F.col("surviving_id"), "absorbed"
    ).otherwise("own")
    staged = txn.write(
        get_id_map_table_name(table.name),
        id_pairs.toDF("discarded_id", "surviving_id"),
        label,
    )
    txn.append(
        get_id_map_table_name(table.name),
        staged.only("absorbed"),
        removing=staged.select(["discarded_id"]),
    )


def update_id_map_after_repair(
    txn: Transaction, table: TableSpec, id_map: DataFrame
) -> None:
    """Add mappings for rows discarded by a repair, and remap existing entries that pointed to those rows."""
    if txn.has_files(get_id_map_table_name(table.name)):
        existing = (
            read_id_map(txn, table)
            .join(id_map, "discarded_id", "left_anti")
            .toDF("discarded_id", "older")
        )
        id_map = id_map.union(
            remap_foreign_key(existing, "older", id_map, spread_by=["discarded_id"])
        )
    txn.replace(get_id_map_table_name(table.name), id_map)


def build_duplicate_id_map(validated: DataFrame) -> DataFrame:
    """Build an id map from the rows that validation marked as duplicates."""
    duplicates = validated.filter(F.col("outcome") == DUPLICATE)
    return duplicates.select("doc_id", "winner_id").toDF("discarded_id", "surviving_id")
