"""Export collections as CSV dumps, and load dumps into tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import Instant, before
from tablesync.model.spec import TableSpec
from tablesync.operators.constraints import enforce_not_null
from tablesync.operators.reports import null_cells
from tablesync.plans.quarantine import get_quarantine_table_name
from tablesync.runtime.folders import Location
from tablesync.runtime.frames import union_all, union_with_labels
from tablesync.runtime.scratch import scratch_scope
from tablesync.runtime.threads import for_each_table, run_in_parallel
from tablesync.sources import csv_dumps
from tablesync.sources.csv_dumps import (
    dump_of,
    read_dump,
    read_unchecked_dump,
    require_dumps,
    write_dump,
)
from tablesync.sources.documents import Extraction, Source
from tablesync.sources.warehouse import StagedRows, Warehouse


def dump_collections(
    source: Source,
    model: Sequence[TableSpec],
    cutoff: Instant,
    path: str,
    collections: Iterable[str] | None = None,
) -> DataFrame:
    """Write the snapshot at ``cutoff`` as one CSV dump per table in ``model``, then read back and summarize each.

    ``collections`` selects the collections to dump (default: all). Invalid rows, and documents from collections
    not mapped to any table, are written to ``quarantine/`` with their rejection reasons.
    """
    tables = model if collections is None else _resolve_tables(model, collections)
    spark = source.spark
    dump_dir = Location(source.spark, path)
    period = before(cutoff)
    extraction = Extraction(source, tables, period)

    def dump_table(table: TableSpec) -> DataFrame:
        staging_dir = dump_dir.new_folder("draft")
        quarantine_dir = dump_dir / "quarantine" / table.name
        staged = StagedRows.write(
            extraction.flat(table), staging_dir, staging_dir / "rows", F.col("sound")
        )
        write_dump(
            staged.only("true").select(table.column_names).read(),
            dump_of(dump_dir, table).path,
        )
        for invalid_partition in staged.only("false").folders.values():
            (staging_dir / invalid_partition).move_to(quarantine_dir)
        quarantine_dir.make()
        staging_dir.remove()

        rejected = spark.read.schema(staged.schema).parquet(quarantine_dir.path)
        written = read_dump(spark, dump_of(dump_dir, table).path, table.schema)
        rows = union_all(
            [
                written.select(null_cells(table).alias("nulls")),
                rejected.select("reason"),
            ]
        )
        return rows.agg(
            F.lit(",".join(table.column_names)).alias("header"),
            F.count("nulls").alias("written_rows"),
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_cells"),
            F.count("reason").alias("rejected_rows"),
        )

    def quarantine_unknown_documents() -> None:
        datasets = {table.collection.dataset for table in tables}
        for dataset, unknown_docs in source.strays(
            [t for t in model if t.collection.dataset in datasets], period
        ).items():
            unknown_docs.write.parquet((dump_dir / "quarantine" / dataset).path)

    (dump_dir / "quarantine").make()
    with scratch_scope():
        reports, _ = run_in_parallel(
            spark,
            partial(for_each_table, spark, tables, dump_table),
            quarantine_unknown_documents,
        )
    return union_with_labels(reports)


def _resolve_tables(
    model: Sequence[TableSpec], collections: Iterable[str]
) -> list[TableSpec]:
    """Return the target tables for the named collections. Raise ``ValueError`` for unknown names."""
    tables_by_collection = {table.collection.name: table for table in model}
    names = list(dict.fromkeys(collections))
    if unknown := [name for name in names if name not in tables_by_collection]:
        raise ValueError(
            f"unknown collections {unknown}; choose from {list(tables_by_collection)}"
        )
    return [tables_by_collection[name] for name in names]


def ingest_dumps(path: str, target: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Append each dump to its table, with no conflict handling.

    A missing dump fails before anything is read. A malformed record or a null in a required column fails
    the load and leaves all tables unchanged.
    """
    dump_dir = Location(target.spark, path)
    require_dumps(dump_dir, tables)
    with target.transaction() as txn:

        def ingest_table(table: TableSpec) -> None:
            rows = read_dump(target.spark, dump_of(dump_dir, table).path, table.schema)
            txn.append(table.name, enforce_not_null(rows, table))

        for_each_table(target.spark, tables, ingest_table)


def get_rejects_table_name(table: TableSpec) -> str:
    return get_quarantine_table_name(f"{table.name}_csv")


def ingest_with_rejects(path: str, target: Warehouse, table: TableSpec) -> None:
    """Append the valid records of an unvalidated dump and quarantine the rest with their raw text and reason."""
    records = read_unchecked_dump(target.spark, path, table)
    is_valid = F.col("outcome") == csv_dumps.LOADED
    with target.transaction() as txn:
        label = F.when(is_valid, "loaded").otherwise("rejected")
        staged = txn.write(
            table.name,
            records.withColumn("raw", F.when(~is_valid, F.col("raw"))),
            label,
        )
        txn.append(table.name, staged.only("loaded").select(table.column_names))
        txn.append(
            get_rejects_table_name(table),
            staged.only("rejected").select(
                [table.primary_key, "raw", "outcome", "reason"]
            ),
        )
