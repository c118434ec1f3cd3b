"""Read-only data quality checks for issues that would block a load or a new constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_cid
from tablesync.functions.text import ascii_lower
from tablesync.functions.times import ALL_TIME
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import (
    ALL_TABLES,
    BACKUP,
    CONTENT,
    CORE,
    PIN_REQUEST,
    REQUESTS,
    UPLOAD,
    USER,
)
from tablesync.operators.constraints import find_orphans, find_duplicate_keys
from tablesync.operators.profiling import json_field_usage, profile_columns
from tablesync.operators.relations import with_child_count
from tablesync.operators.versions import select_version_columns, distinct_versions
from tablesync.plans import audits
from tablesync.queries.setting import (
    DECEMBER_1,
    STORED_TABLES,
    UNTIL_DECEMBER,
    read_stored,
)
from tablesync.runtime.frames import union_all, union_with_labels
from tablesync.runtime.threads import for_each_table
from tablesync.sources.documents import Extraction, Source


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that would violate a NOT NULL constraint, and list the affected columns."""
    return audits.missing_values(Source(spark, data_dir), ALL_TABLES, DECEMBER_1)


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that do not match their column's data type or allowed enum values."""
    return audits.malformed_values(Source(spark, data_dir), ALL_TABLES, DECEMBER_1)


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate upload keys and backup URLs in the stored tables."""

    def summarize_duplicates(table: TableSpec) -> DataFrame:
        id_bounds = [F.min("id").alias("lowest_id"), F.max("id").alias("highest_id")]
        duplicates_df = find_duplicate_keys(
            read_stored(spark, data_dir, table), table.merge.key, *id_bounds
        )
        key_text = F.concat_ws(":", *table.merge.key).alias("key_text")
        return duplicates_df.select(key_text, "row_count", "lowest_id", "highest_id")

    return union_with_labels(
        {
            "upload_user_cid": summarize_duplicates(UPLOAD),
            "backup_url": summarize_duplicates(BACKUP),
        },
        "rule",
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored uploads and backups with orphaned foreign keys. Users and auth keys are looked up in the source."""

    def read_parent_keys(parent: TableSpec) -> DataFrame:
        if parent in STORED_TABLES:
            return read_stored(spark, data_dir, parent).select(parent.primary_key)
        return Source(spark, data_dir).document_ids(parent)

    return union_all(
        find_orphans(
            read_stored(spark, data_dir, table),
            fk.column,
            read_parent_keys(fk.parent),
            spread_by=["id"],
        ).select(
            F.lit(table.name).alias("table_name"),
            "id",
            F.lit(fk.column).alias("column_name"),
            F.col(fk.column).cast("string").alias("missing_key"),
        )
        for table in STORED_TABLES
        for fk in table.foreign_keys
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, malformed, resolved, early and dangling references for each source reference field."""
    return audits.audit_references(Source(spark, data_dir), ALL_TABLES, DECEMBER_1)


def cid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored content rows that would collide after CID canonicalization, and count the affected uploads."""
    uploads_df = read_stored(spark, data_dir, UPLOAD)
    contents_df = with_child_count(
        read_stored(spark, data_dir, CONTENT),
        "cid",
        uploads_df,
        "content_cid",
        "uploads",
    )
    known_size = F.when(F.col("dag_size") > 0, F.col("dag_size"))
    # Stored keys are unique and a CID has at most three encodings, so collect_list stays small.
    collisions_df = find_duplicate_keys(
        contents_df.withColumn("canonical_cid", canonical_cid(F.col("cid"))),
        ["canonical_cid"],
        F.array_join(F.sort_array(F.collect_list("cid")), ",").alias("spellings"),
        (~F.min(known_size).eqNullSafe(F.max(known_size))).alias("sizes_conflict"),
        F.sum("uploads").alias("uploads"),
    )
    return collisions_df.select(
        "canonical_cid", "spellings", "row_count", "sizes_conflict", "uploads"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and string lengths of every core column to see which constraints the data meets."""
    snapshot = Extraction(Source(spark, data_dir), CORE.tables, UNTIL_DECEMBER)
    return profile_columns(
        for_each_table(
            spark,
            CORE.tables,
            lambda table: snapshot.flat(table).select(table.column_names),
        )
    )


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in request documents, and whether the migration maps them."""
    versions_df = select_version_columns(
        Source(spark, data_dir).dataset(PIN_REQUEST.collection),
        "collection_name",
        "body",
    )
    is_mapped = F.lit(False)
    for table in REQUESTS.tables:
        is_declared = F.col("field").isin(
            [field.name for field in table.collection.fields]
        )
        is_mapped |= (F.col("collection_name") == table.collection.name) & is_declared
    return json_field_usage(
        distinct_versions(versions_df, "collection_name")
    ).withColumn("mapped", is_mapped)


def rank_blocking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid documents with their dependent document counts, to prioritize repairs."""
    return audits.find_blocking_documents(
        Source(spark, data_dir), ALL_TABLES, DECEMBER_1
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared issuer, GitHub handle or email address."""
    accounts_df = Source(spark, data_dir).snapshot(
        USER, ALL_TIME, "data.issuer", "data.github", "data.email"
    )
    identifiers = {
        "issuer": F.col("issuer"),
        "github": F.col("github"),
        "email": ascii_lower(F.trim("email")),
    }
    return audits.cluster_by_identifiers(
        accounts_df.withColumnRenamed("doc_id", "id"), "id", identifiers
    )


def independent_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users so that no content spans groups and each group can be cut over or rolled back independently."""
    uploads_df = read_stored(spark, data_dir, UPLOAD)
    groups_df = audits.group_owners_by_shared_items(
        uploads_df, "user_id", canonical_cid(F.col("content_cid"))
    )
    return groups_df.withColumnsRenamed(
        {"owners": "group_users", "rows": "group_uploads", "items": "group_contents"}
    )
