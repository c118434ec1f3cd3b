"""Repair queries for the stored tables. Each runs against its own target and leaves the stored files unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_if_legacy
from tablesync.functions.times import at
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import (
    AUTH_KEY,
    BACKUP,
    CONTENT,
    CORE,
    UPLOAD,
    USER,
)
from tablesync.operators.relations import with_child_count
from tablesync.operators.reports import list_rows
from tablesync.plans import drift, repair
from tablesync.queries.setting import (
    NOVEMBER,
    NOVEMBER_1,
    OCTOBER_1,
    STORED_TABLES,
    create_seeded_target,
)
from tablesync.runtime.frames import union_with_labels
from tablesync.sources.documents import Source

log = logging.getLogger(__name__)

# Ids have 18 digits, so this width buckets them by their first seven digits.
RESYNC_WIDTH = 10**11


def normalize_content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite legacy content keys to canonical form, merging collisions and cascading the new keys to uploads."""
    target = create_seeded_target(spark, data_dir, CONTENT, UPLOAD)
    rekeyed = repair.rekey(
        target, CONTENT, [UPLOAD], canonical_if_legacy, on_collision="merge"
    )
    contents = rekeyed.select(
        "cid",
        F.col("old_key").alias("old_cid"),
        *CONTENT.column_names[1:],
        "merged_rows",
    )
    return with_child_count(
        contents, "cid", target.read(UPLOAD.name), "content_cid", "uploads"
    )


def rebuild_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild uploads and backups, enforcing unique and foreign keys; return the uploads with backup counts."""
    source = Source(spark, data_dir)
    target = create_seeded_target(spark, data_dir, *STORED_TABLES)
    external_parent_keys = {
        table.name: source.document_ids(table) for table in (USER, AUTH_KEY)
    }
    uploads = repair.rebuild_tables(target, [UPLOAD, BACKUP], external_parent_keys)[
        UPLOAD.name
    ]
    by_upload = target.read(BACKUP.name).groupBy(F.col("upload_id").alias("id"))
    backup_stats = by_upload.agg(
        F.count("*").alias("backups"), F.min("id").alias("first_backup_id")
    )
    return uploads.join(backup_stats, "id", "left").fillna({"backups": 0})


def remap_late_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads, then remap November's backups to the retained uploads using the stored id mapping."""
    target = create_seeded_target(spark, data_dir, UPLOAD)
    repair.collapse_table(target, UPLOAD)
    backups = repair.repoint_batch(
        target, BACKUP, "upload_id", Source(spark, data_dir).flat(BACKUP, NOVEMBER)
    )
    return backups.select(
        "id",
        "url",
        F.col("received").alias("received_upload_id"),
        "upload_id",
        "outcome",
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge uploads soft-deleted before October, cascading to their backups; return the remaining rows."""
    target = create_seeded_target(spark, data_dir, UPLOAD, BACKUP)
    deleted_counts = repair.delete_cascading(
        target, [UPLOAD, BACKUP], UPLOAD, F.col("deleted_at") < at(OCTOBER_1)
    )
    log.info("deleted rows: %s", deleted_counts)
    tables = target.tables()
    remaining = union_with_labels({name: tables.read(name) for name in deleted_counts})
    return remaining.select("table_name", "id", "upload_id", "deleted_at")


def backfill_missed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill upload changes from the gaps between catch-up runs and return the resulting target rows."""
    target = create_seeded_target(spark, data_dir, UPLOAD)
    load_result = repair.backfill_missed(
        Source(spark, data_dir), target, CORE, UPLOAD, NOVEMBER_1
    )
    return load_result.effects().select(
        *UPLOAD.column_names, F.col("changed_at").alias("missed_at"), "action"
    )


def propagate_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply source hard deletes to the stored tables, cascading to dependent rows; return each row's outcome."""
    target = create_seeded_target(spark, data_dir, *CORE.tables)
    purge_result = drift.purge_hard_deleted_rows(
        Source(spark, data_dir), target, CORE.tables
    )
    log.info("removed rows: %s", purge_result.removed)
    tables = target.tables()

    def build_outcome_report(table: TableSpec) -> DataFrame:
        remaining = tables.read(table.name).withColumn("present", F.lit(True))
        return (
            purge_result.outcomes[table.name]
            .join(remaining, table.primary_key, "left")
            .fillna({"present": False})
        )

    return list_rows(
        CORE.tables, build_outcome_report, ["outcome", "present", "auth_key_id"]
    )


def resync_differing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the id ranges where the stored tables differ from the source as of 1 November, then compare again."""
    tables = [table for table in CORE.tables if table.columns[0].is_document_id]
    target = create_seeded_target(spark, data_dir, *tables)
    return drift.resync_ranges(
        Source(spark, data_dir), target, tables, NOVEMBER_1, RESYNC_WIDTH
    )
