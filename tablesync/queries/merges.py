"""Queries that merge a window of changes into a single table using its conflict resolution rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_cid
from tablesync.functions.times import Period, before
from tablesync.model.spec import TableSpec, highest, lowest
from tablesync.model.storage_service import (
    AUTH_KEY,
    BACKUP,
    CONTENT,
    PIN,
    PIN_LOCATION,
    UPLOAD,
    USER,
)
from tablesync.operators.dedupe import deduplicate_by_key
from tablesync.operators.merge import soft_delete_action
from tablesync.plans.loading import merge_into
from tablesync.plans.repair import rekey
from tablesync.queries.setting import (
    DECEMBER_1,
    NOVEMBER,
    OVERLAPPING_PERIOD,
    create_empty_target,
    read_stored,
    create_seeded_target,
)
from tablesync.sources.documents import Source
from tablesync.sources.warehouse import Warehouse


def distinct_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored uploads by user and source CID, returning the latest row and the row count per key."""
    latest_first = [highest("updated_at"), highest("id")]
    return deduplicate_by_key(
        read_stored(spark, data_dir, UPLOAD),
        UPLOAD.merge.key,
        latest_first,
        F.count("*").alias("copies"),
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert November's users, overwriting profile columns while preserving identity and creation time."""
    return _load_and_merge_period(spark, data_dir, USER, NOVEMBER).select(
        *USER.column_names, "action"
    )


def upsert_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one day's changes into the pin table (the largest), rewriting only the affected id ranges."""
    return _load_and_merge_period(
        spark, data_dir, PIN, Period(DECEMBER_1, "2021-12-02")
    ).select(*PIN.column_names, "action")


def refresh_pin_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full pin location collection, which has no change index, and flag rows whose values changed."""
    return _load_and_merge_period(spark, data_dir, PIN_LOCATION, NOVEMBER).select(
        *PIN_LOCATION.column_names, "action", "changed"
    )


def merge_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge November's auth keys, applying soft deletes and restores without removing rows."""
    merged = _load_and_merge_period(spark, data_dir, AUTH_KEY, NOVEMBER)
    return merged.select(*AUTH_KEY.column_names, soft_delete_action().alias("action"))


def upsert_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the stored contents to canonical CIDs, then upsert November's changes by that key."""
    target = create_seeded_target(spark, data_dir, CONTENT)
    rekey(target, CONTENT, [], canonical_cid, on_collision="merge")
    merged = _merge_period(Source(spark, data_dir), target, CONTENT, NOVEMBER)
    return merged.select(
        *CONTENT.column_names,
        "action",
        F.col("previous.dag_size").alias("previous_size"),
    )


def upsert_uploads_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an overlapping window of uploads by user and CID. Late or replayed rows never overwrite newer ones."""
    return _merge_overlapping_period(spark, data_dir, UPLOAD)


def insert_backups_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert backups from an overlapping window, skipping URLs that already exist in the target."""
    return _merge_overlapping_period(spark, data_dir, BACKUP)


def _load_and_merge_period(
    spark: SparkSession, data_dir: str, table: TableSpec, period: Period
) -> DataFrame:
    """Load a table as of the period's start, then merge the period's changes."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    merge_into(target, table, source.flat(table, before(period.start)))
    return _merge_period(source, target, table, period)


def _merge_overlapping_period(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Deduplicate the stored table, then merge the overlapping period's changes.

    The merge requires a unique key, so only the stored row with the lowest id per key is kept.
    """
    target = create_empty_target(spark)
    target.publish(
        {
            table.name: deduplicate_by_key(
                read_stored(spark, data_dir, table), table.merge.key, [lowest("id")]
            )
        }
    )
    return _merge_period(
        Source(spark, data_dir), target, table, OVERLAPPING_PERIOD
    ).select(*table.column_names, "action")


def _merge_period(
    source: Source, target: Warehouse, table: TableSpec, period: Period
) -> DataFrame:
    load_result = merge_into(target, table, source.flat(table, period))
    return load_result.table_with_actions(target.tables())
