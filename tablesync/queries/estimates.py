"""Approximate statistics for when an exact comparison is too expensive, and models for cutover planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.times import utc_day
from tablesync.model.storage_service import (
    BACKUP,
    CONTENT,
    INDEXED_CORE_TABLES,
    PIN,
    UPLOAD,
)
from tablesync.operators import sketches
from tablesync.operators.fields import read_field
from tablesync.operators.key_filters import KeyFilter
from tablesync.operators.reconcile import SIDES, stack_sides
from tablesync.plans import cutover
from tablesync.plans.reconciliation import audit_sample
from tablesync.queries.setting import (
    DECEMBER_1,
    UNTIL_DECEMBER,
    UNTIL_NOVEMBER,
    create_empty_target,
    read_stored,
    read_stored_ledger,
)
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import create_scratch_folder
from tablesync.sources.documents import Source

UPLOAD_MEASURES = {
    "ids": ["id"],
    "users": ["user_id"],
    "cids": ["source_cid"],
    "upload_keys": UPLOAD.merge.key,
}
SIZE_PERCENTS = (10, 25, 50, 75, 90, 99)
HOT_SHARE = 0.015


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate distinct counts of upload ids, users, CIDs and merge keys between source and target."""

    def estimate_distinct_counts(uploads: DataFrame) -> DataFrame:
        estimates = [
            sketches.distinct_estimate(*key).alias(name)
            for name, key in UPLOAD_MEASURES.items()
        ]
        return uploads.agg(*estimates).unpivot(
            [], list(UPLOAD_MEASURES), "measure", "estimate"
        )

    expected = Source(spark, data_dir).sound_rows(UPLOAD, UNTIL_NOVEMBER)
    stacked = stack_sides(
        estimate_distinct_counts(expected),
        estimate_distinct_counts(read_stored(spark, data_dir, UPLOAD)),
    )
    pivoted = stacked.groupBy("measure").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("estimate"))).alias(
                f"{side}_estimate"
            )
            for side in SIDES
        )
    )
    return pivoted.withColumn(
        "difference", F.col("source_estimate") - F.col("target_estimate")
    )


def approx_window_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pins changed in trailing 1-, 7- and 30-day windows, using stored daily sketches."""
    versions = Source(spark, data_dir).versions(PIN)
    sketch_store = create_empty_target(spark)
    sketch_store.publish(
        {
            "pins_by_day": sketches.daily_sketches(
                versions, utc_day(F.col("changed_at")), "doc_id"
            )
        }
    )
    sizes = sketches.trailing_distinct(
        sketch_store.read("pins_by_day"), {"docs_1d": 1, "docs_7d": 7, "docs_30d": 30}
    )
    return sizes.withColumnRenamed("day", "change_date")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate content size percentiles in source and target to reveal cleared or corrupted sizes."""

    def compute_percentiles(contents: DataFrame) -> DataFrame:
        sizes = contents.agg(
            F.percentile_approx("dag_size", [p / 100 for p in SIZE_PERCENTS]).alias(
                "sizes"
            )
        )
        exploded = sizes.select(
            "sizes",
            F.posexplode(F.lit(list(SIZE_PERCENTS))).alias("position", "percent"),
        )
        return exploded.select("percent", F.get("sizes", "position").alias("dag_size"))

    expected = Source(spark, data_dir).sound_rows(CONTENT, UNTIL_NOVEMBER)
    return stack_sides(
        compute_percentiles(expected),
        compute_percentiles(read_stored(spark, data_dir, CONTENT)),
    )


def approx_missing_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backup URLs missing from the target, using a stored probabilistic filter of two bytes per URL.

    False positives in the filter can leave a few missing URLs unreported.
    """
    filter_store = create_empty_target(spark)
    filter_store.publish(
        {
            "urls": KeyFilter.build(
                read_stored(spark, data_dir, BACKUP).select("url")
            ).to_table()
        }
    )
    backups = Source(spark, data_dir).sound_rows(BACKUP, UNTIL_DECEMBER)
    urls = backups.groupBy("url").agg(F.min("id").alias("first_id"))
    return KeyFilter.from_table(filter_store.read("urls")).certainly_absent(
        urls, ["url"]
    )


def approx_hot_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot foreign key values (heavy hitters) in pin and upload changes, in one pass per table."""
    source, hot_key_dfs = Source(spark, data_dir), []
    for table, fields in (
        (PIN, ("content", "location")),
        (UPLOAD, ("user", "content")),
    ):
        id_columns = [
            read_field(table.collection, field).value.alias(f"{table.name}.{field}")
            for field in fields
        ]
        references = source.documents(table.collection).select(id_columns)
        hot_key_dfs.append(
            sketches.frequent_values(references, references.columns, HOT_SHARE)
        )
    return union_all(hot_key_dfs).toDF("reference", "parent_id", "estimated_rows")


def sampled_upload_audit(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the rate of missing or mismatched uploads in the target from a deterministic sample."""
    expected = (
        Source(spark, data_dir)
        .sound_rows(UPLOAD, UNTIL_NOVEMBER)
        .select("id", *UPLOAD.merge.update)
    )
    return audit_sample(expected, read_stored(spark, data_dir, UPLOAD), "id", fraction)


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the catch-up runs before 24 October and predict the duration of later runs."""
    changes = Source(spark, data_dir).change_log(INDEXED_CORE_TABLES)
    ledger = read_stored_ledger(spark, data_dir)
    return cutover.predict_durations(
        ledger, changes, "2021-10-24", create_scratch_folder(spark, "durations").path
    )


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily change volumes for contents, uploads and pins for 1-14 December."""
    folder = create_scratch_folder(spark, "forecast")
    return cutover.forecast_volume(
        Source(spark, data_dir), (CONTENT, UPLOAD, PIN), DECEMBER_1, 14, folder.path
    )


def flag_unusual_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each table's daily batches for anomalies in volume, nulls, deletions or rejects relative to earlier days."""
    return cutover.flag_anomalies(
        cutover.compute_daily_batch_metrics(
            Source(spark, data_dir), INDEXED_CORE_TABLES
        )
    )
