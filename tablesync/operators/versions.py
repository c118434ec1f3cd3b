"""Build deduplicated versions and snapshots from a document change log.

A version is identified by ``doc_id`` and ``changed_at``; rows that match on both are duplicates. These
operators use aggregations, so frequently updated documents are reduced map-side before the shuffle. Each
column is aggregated separately, which lets Spark push column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import Instant, Period, before
from tablesync.runtime.scratch import materialize

VERSION = ("doc_id", "changed_at")


def select_version_columns(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the version key and the given columns from exported documents."""
    return documents.select(
        F.col("id").alias("doc_id"), F.col("_ts").alias("changed_at"), *columns
    )


def every_row(versions: DataFrame) -> DataFrame:
    """Return all versions unchanged, for callers that handle deduplication themselves."""
    return versions


def distinct_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Deduplicate to one row per version. ``within`` lists additional columns of the document key."""
    return versions.dropDuplicates([*within, *VERSION])


def latest_versions(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each document, with any additional ``aggregates`` over all its rows."""
    latest_values = [
        F.max_by(name, "changed_at").alias(name)
        for name in versions.columns
        if name not in VERSION
    ]
    return versions.groupBy("doc_id").agg(
        F.max("changed_at").alias("changed_at"), *aggregates, *latest_values
    )


def get_changed_documents(
    versions: DataFrame, changes: DataFrame, period: Period, *within: str
) -> DataFrame:
    """Return ``doc_id``, the latest ``changed_at`` and ``is_new`` (first seen in ``period``) per changed document.

    ``changes`` is aggregated first. Only ids are read from earlier ``versions``, to check whether those documents
    already existed. ``within`` lists additional columns of the document key.
    """
    doc_key = [*within, "doc_id"]
    changed_df = materialize(
        changes.groupBy(doc_key).agg(F.max("changed_at").alias("changed_at"))
    )
    history_df = versions.filter(
        before(period.start).contains(F.col("changed_at"))
        & F.lit(period.start is not None)
    )
    existing_df = (
        history_df.select(doc_key)
        .distinct()
        .join(changed_df, "doc_id", "left_semi")
        .withColumn("is_new", F.lit(False))
    )
    return changed_df.join(existing_df, doc_key, "left").fillna({"is_new": True})


def get_current_and_previous_versions(
    documents: DataFrame, cutoff: Instant
) -> DataFrame:
    """Return each document's ``id``, latest version (``now``) and last version before ``cutoff`` (``then``), if any."""
    version = F.struct(*(name for name in documents.columns if name != "id"))
    changed_at = F.col("_ts")
    previous_version = F.max_by(
        version, F.when(before(cutoff).contains(changed_at), changed_at)
    )
    return documents.groupBy("id").agg(
        previous_version.alias("then"), F.max_by(version, changed_at).alias("now")
    )
