"""Version history queries that recover information a merged table does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_cid
from tablesync.functions.times import ALL_TIME
from tablesync.model.storage_service import CONTENT, PIN, UPLOAD
from tablesync.operators.history import (
    find_lost_values,
    find_non_increasing_versions,
    validity_periods,
)
from tablesync.operators.versions import every_row
from tablesync.queries.setting import UNTIL_DECEMBER, create_empty_target
from tablesync.sources.documents import Source


def recover_lost_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known size of each content document whose size was cleared by a later version."""
    versions = Source(spark, data_dir).versions(
        CONTENT, UNTIL_DECEMBER, "data.cid", "data.dagSize"
    )
    lost_sizes = find_lost_values(versions, "dagSize", is_known=lambda size: size > 0)
    return lost_sizes.filter(F.coalesce("dagSize", F.lit(0)) == 0).select(
        F.col("doc_id").alias("id"),
        canonical_cid(F.col("cid")).alias("cid"),
        F.col("last_known").alias("recovered_size"),
        "known_at",
        "lost_at",
    )


def stale_upload_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload versions that an update-if-newer merge would skip because ``updated_at`` did not increase."""
    versions = Source(spark, data_dir).flat(
        UPLOAD.only("id", "updated_at"), ALL_TIME, keep=every_row
    )
    return find_non_increasing_versions(versions, "updated_at").select(
        F.col("doc_id").alias("id"),
        "changed_at",
        "updated_at",
        F.col("blocking").alias("blocking_updated_at"),
        F.when(F.col("updated_at") == F.col("blocking"), "tie")
        .otherwise("older")
        .alias("kind"),
    )


def pin_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an SCD Type 2 table of pin statuses, preserving the values that upserts overwrite."""
    versions = Source(spark, data_dir).versions(PIN, ALL_TIME, "data.status")
    target = create_empty_target(spark)
    target.publish(
        {
            "pin_status_history": validity_periods(
                versions, "status"
            ).withColumnRenamed("doc_id", "id")
        }
    )
    return target.read("pin_status_history")
