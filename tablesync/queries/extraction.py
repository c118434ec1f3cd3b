"""Source extraction queries: snapshots, incremental scans and document flattening."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_cid
from tablesync.functions.times import ALL_TIME, iso_text, millis_between, utc_day
from tablesync.model.spec import ColumnSpec
from tablesync.model.storage_service import (
    ALL_TABLES,
    CONTENT,
    PIN,
    PIN_REQUEST,
    PIN_SYNC_REQUEST,
    UPLOAD,
    USER,
)
from tablesync.operators.fields import parse_json_bodies, read_field
from tablesync.operators.versions import (
    select_version_columns,
    get_changed_documents,
    distinct_versions,
    latest_versions,
)
from tablesync.queries.setting import NOVEMBER, UNTIL_DECEMBER, UNTIL_NOVEMBER
from tablesync.runtime.frames import union_with_labels
from tablesync.runtime.scratch import create_scratch_folder
from tablesync.sources.documents import Source
from tablesync.sources.json_history import JsonHistory


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pin as of 1 November, with its raw status, raw references and version count."""
    fields = {"status": "status", "content_ref": "content", "location_ref": "location"}
    raw_columns = [
        read_field(PIN.collection, field).text.alias(name)
        for name, field in fields.items()
    ]
    versions = Source(spark, data_dir).versions(PIN, UNTIL_NOVEMBER, *raw_columns)
    return latest_versions(
        versions, F.count_distinct("changed_at").alias("versions")
    ).withColumnRenamed("doc_id", "id")


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in each collection that changed in November, flagging the new ones."""
    source = Source(spark, data_dir)
    versions = union_with_labels(
        {table.name: source.versions(table) for table in ALL_TABLES}
    )
    changes = union_with_labels(
        {
            table.name: select_version_columns(source.changes(table, NOVEMBER))
            for table in ALL_TABLES
        }
    )
    return get_changed_documents(
        versions, changes, NOVEMBER, "table_name"
    ).withColumnRenamed("doc_id", "id")


def land_json_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upload history as JSON partitioned by day, re-export November, and aggregate the output by day."""
    documents = Source(spark, data_dir).dataset(UPLOAD.collection)
    history = JsonHistory(
        spark, create_scratch_folder(spark, "history").path, UPLOAD.collection
    )
    history.write(documents)
    history.write(documents, NOVEMBER)
    by_day = history.read().groupBy(utc_day(F.col("_ts")).alias("change_date"))
    return by_day.agg(
        F.count("*").alias("versions"),
        F.count_distinct("id").alias("documents"),
        F.count("data.name").alias("named"),
        F.coalesce(F.sum(F.char_length("data.name")), F.lit(0)).alias("name_chars"),
        F.max("_ts").alias("last_change"),
    )


def map_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 1 December user snapshot to the target schema, with a validity flag on each row."""
    return (
        Source(spark, data_dir)
        .flat(USER, UNTIL_DECEMBER)
        .select(*USER.column_names, "sound")
    )


def map_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 1 December pin snapshot to the target schema, with canonical content CIDs."""
    return (
        Source(spark, data_dir)
        .flat(PIN, UNTIL_DECEMBER)
        .select(*PIN.column_names, "sound")
    )


def map_changed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map November's upload changes to the target schema, with both source and canonical content CIDs."""
    return (
        Source(spark, data_dir)
        .flat(UPLOAD, NOVEMBER)
        .select(*UPLOAD.column_names, "sound")
    )


def extract_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed fields from each raw JSON request version. A malformed value affects only its own column."""
    request = PIN_REQUEST.collection
    sync_request = PIN_SYNC_REQUEST.collection
    bodies = select_version_columns(
        Source(spark, data_dir).dataset(request), "collection_name", "body"
    )
    return parse_json_bodies(
        distinct_versions(bodies, "collection_name"),
        request.fields + sync_request.fields,
    ).select(
        "collection_name",
        F.col("doc_id").alias("id"),
        "changed_at",
        F.col("data").isNotNull().alias("readable"),
        read_field(request, "cid").value.alias("cid"),
        read_field(request, "attempts").value.alias("attempts"),
        read_field(sync_request, "pin").value.alias("pin_id"),
        read_field(request, "created").value.alias("created"),
        read_field(request, "updated").value.alias("updated"),
    )


def normalize_cids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and canonical CID of each content version."""
    versions = distinct_versions(
        Source(spark, data_dir).versions(CONTENT, ALL_TIME, "data.cid")
    )
    normalized = versions.withColumnRenamed("doc_id", "id").withColumn(
        "canonical_cid", canonical_cid(F.col("cid"))
    )
    return normalized.withColumn(
        "rewritten", ~F.col("cid").eqNullSafe(F.col("canonical_cid"))
    )


def convert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each upload version's update time to a timestamp, epoch milliseconds and a normalized ISO string."""
    parsed_field = read_field(UPLOAD.collection, "updated")
    versions = Source(spark, data_dir).versions(
        UPLOAD,
        ALL_TIME,
        parsed_field.absent.alias("absent"),
        parsed_field.value.alias("updated"),
    )
    updated = F.col("updated")
    return distinct_versions(versions).select(
        F.col("doc_id").alias("id"),
        "changed_at",
        F.when(F.col("absent"), "absent")
        .when(updated.isNull(), "malformed")
        .otherwise("valid")
        .alias("state"),
        updated,
        F.unix_millis(updated).alias("epoch_ms"),
        iso_text(updated).alias("iso_text"),
        millis_between(updated, F.col("changed_at")).alias("lag_ms"),
    )


def name_or_placeholder(document: Column) -> Column:
    placeholder = F.concat(F.lit("upload-"), document["id"].cast("string"))
    return F.coalesce(F.nullif(document["data"]["name"], F.lit("")), placeholder)


def file_extension(document: Column) -> Column:
    extension = F.regexp_extract(document["data"]["name"], r"\.([A-Za-z0-9]{1,5})\z", 1)
    return F.nullif(F.lower(extension), F.lit(""))


def login_kind(document: Column) -> Column:
    return F.when(document["data"]["authToken"]["value"]["id"] != "", "key").otherwise(
        "session"
    )


UPLOAD_RULES = {
    "name": name_or_placeholder,
    "extension": file_extension,
    "login": login_kind,
}


def custom_transform(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Callable[[Column], Column]] = UPLOAD_RULES,
) -> DataFrame:
    """Transform uploads with caller-supplied rules, each of which overrides a standard column or adds a new one."""
    table = UPLOAD.with_columns(
        *(ColumnSpec(name, rule=rule) for name, rule in rules.items())
    ).only("id", *rules)
    return (
        Source(spark, data_dir).flat(table, UNTIL_DECEMBER).select(table.column_names)
    )
