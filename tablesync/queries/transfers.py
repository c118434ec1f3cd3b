"""Import and export queries: CSV dumps, archives and a sampled copy for dry runs."""

from __future__ import annotations

from dataclasses import astuple
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.hashing import in_sample
from tablesync.functions.times import Period
from tablesync.model.storage_service import ALL_TABLES, CORE, UPLOAD
from tablesync.operators.relations import closed_subset
from tablesync.operators.reports import list_rows, row_key
from tablesync.plans.dumps import dump_collections, ingest_dumps
from tablesync.plans.ledger import read_ledger
from tablesync.plans.recovery import archive_window, rebuild_from_archives
from tablesync.queries.setting import (
    DECEMBER_1,
    NOVEMBER,
    NOVEMBER_1,
    OCTOBER_1,
    STORED_TABLES,
    create_empty_target,
    read_stored,
)
from tablesync.runtime.frames import literal_rows, union_with_labels
from tablesync.runtime.scratch import create_scratch_folder
from tablesync.runtime.threads import for_each_table
from tablesync.sources.archive import address_dump
from tablesync.sources.csv_dumps import dump_of, write_dump
from tablesync.sources.documents import Source


def dump_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all nine collections as of 1 December as CSV dumps; report written and rejected row counts."""
    return dump_collections(
        Source(spark, data_dir),
        ALL_TABLES,
        DECEMBER_1,
        create_scratch_folder(spark, "dump").path,
    )


def ingest_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables to CSV and load them into a new target; return the loaded uploads."""
    dump_folder = create_scratch_folder(spark, "dump")
    target = create_empty_target(spark)
    for_each_table(
        spark,
        STORED_TABLES,
        lambda table: write_dump(
            read_stored(spark, data_dir, table), dump_of(dump_folder, table).path
        ),
    )
    ingest_dumps(dump_folder.path, target, STORED_TABLES)
    return target.read(UPLOAD.name)


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive November's changes without e-mail addresses and secrets; return the verified manifest."""
    archive_root = create_scratch_folder(spark, "archives")
    archive = archive_window(
        Source(spark, data_dir),
        CORE,
        NOVEMBER,
        archive_root,
        create_empty_target(spark),
    )
    manifest_df = literal_rows(
        spark,
        map(astuple, archive.tables),
        "table_name string, column_names string, row_count bigint, fingerprint string, verified boolean",
    )
    return manifest_df.select(
        "table_name",
        F.lit(archive.name).alias("archive_name"),
        *manifest_df.columns[1:],
    )


def archive_content_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive November's run; return the CIDs of the dump folder (recorded in the ledger) and of each table's dump."""
    archive_root = create_scratch_folder(spark, "archives")
    archive = archive_window(
        Source(spark, data_dir),
        CORE,
        NOVEMBER,
        archive_root,
        create_empty_target(spark),
    )
    addresses = address_dump(archive_root / archive.name / archive.dump)
    rows = [
        (f"{archive.name}/{name}".rstrip("/"), *address, archive.archive_id)
        for name, address in addresses.items()
    ]
    return literal_rows(
        spark,
        rows,
        "path string, cid string, bytes bigint, dag_size bigint, archive_id string",
    )


def restore_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive three windows and rebuild the core tables from those alone; report which archive last wrote each row."""
    archive_root = create_scratch_folder(spark, "archives")
    ledger_warehouse = create_empty_target(spark)
    target = create_empty_target(spark)
    for window in pairwise([None, OCTOBER_1, NOVEMBER_1, DECEMBER_1]):
        archive_window(
            Source(spark, data_dir),
            CORE,
            Period(*window),
            archive_root,
            ledger_warehouse,
        )
    restored_tables = rebuild_from_archives(
        read_ledger(ledger_warehouse.tables(), CORE), archive_root, target, CORE
    )
    value_columns = (
        "name",
        "status",
        "dag_size",
        "content_cid",
        "upload_id",
        "inserted_at",
        "updated_at",
        "deleted_at",
    )
    return list_rows(
        CORE.tables,
        lambda table: restored_tables.read(table.name),
        ["archive_name", *value_columns],
    )


def rehearsal_subset(
    spark: SparkSession, data_dir: str, fraction: float = 0.25
) -> DataFrame:
    """Copy the uploads, backups and content of a deterministic sample of users for a dry run."""
    stored_dfs = {
        table.name: read_stored(spark, data_dir, table) for table in STORED_TABLES
    }
    target = create_empty_target(spark)
    target.publish(
        closed_subset(
            stored_dfs, STORED_TABLES, UPLOAD, in_sample(F.col("user_id"), fraction)
        )
    )
    subset = target.tables()
    return union_with_labels(
        {
            t.name: subset.read(t.name).select(row_key(t), "inserted_at")
            for t in STORED_TABLES
        }
    )
