"""Source-to-target reconciliation: row counts, column values and the causes of mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cid import canonical_cid
from tablesync.functions.times import Period, at, instant
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import (
    AUTH_KEY,
    BACKUP,
    CONTENT,
    COUNTERS,
    COUNTING_SINCE,
    INDEXED_CORE_TABLES,
    PIN,
    PIN_LOCATION,
    UPLOAD,
    USER,
)
from tablesync.operators.reconcile import EQUAL, compare_rows, differing_ranges
from tablesync.operators.relations import with_child_count
from tablesync.operators.reports import row_key
from tablesync.plans import reconciliation, validation
from tablesync.plans.ledger import get_ledger_coverage
from tablesync.queries.setting import (
    DECEMBER_1,
    NOVEMBER,
    NOVEMBER_1,
    OCTOBER_1,
    STORED_TABLES,
    UNTIL_NOVEMBER,
    create_empty_target,
    read_stored,
    read_stored_ledger,
)
from tablesync.runtime.frames import literal_rows, union_with_labels
from tablesync.sources.documents import Source

REFRESH_TIMES = (OCTOBER_1, DECEMBER_1, "2022-01-01", "2022-02-01")
TOTAL_CUTOFFS = ("2021-06-01", "2021-08-01", OCTOBER_1, NOVEMBER_1)
# Ids have 18 digits, so these widths bucket them by prefixes of two to seven digits.
ID_RANGE_WIDTHS = tuple(10**exponent for exponent in range(16, 10, -1))


def validate_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source counters, target row counts and their difference as of 1 November.

    For users and pins, the valid source rows are used as a proxy for the target.
    """
    source = Source(spark, data_dir)
    target_dfs = {
        table.name: read_stored(spark, data_dir, table) for table in (CONTENT, UPLOAD)
    }
    target_dfs |= {
        table.name: source.sound_rows(table, UNTIL_NOVEMBER) for table in (USER, PIN)
    }
    dfs_by_counter = {counter: target_dfs[counter.table.name] for counter in COUNTERS}
    return validation.validate(
        source,
        dfs_by_counter,
        read_stored_ledger(spark, data_dir),
        create_empty_target(spark),
        NOVEMBER_1,
    )


def update_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored source counters four times and return each refresh's delta and resulting value."""
    source = Source(spark, data_dir)
    state = create_empty_target(spark)
    rows = [
        (instant(refresh_time), counter.key, *result)
        for refresh_time in REFRESH_TIMES
        for counter, result in validation.refresh_counters(
            source, state, refresh_time, COUNTERS
        ).items()
    ]
    return literal_rows(
        spark,
        rows,
        "refreshed_at timestamp, metric_key string, delta bigint, value bigint, updated timestamp",
    )


def collection_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user, content, upload and pin documents created in November."""
    counts_df = validation.count_created(
        Source(spark, data_dir), dict.fromkeys(COUNTERS, NOVEMBER)
    )
    return counts_df.withColumn("updated", at(NOVEMBER.end))


def target_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored content count, upload count and total bytes as of four cutoffs."""
    target_dfs = {
        "cids": read_stored(spark, data_dir, CONTENT),
        "uploads": read_stored(spark, data_dir, UPLOAD),
    }
    return validation.totals_at(
        target_dfs, {"content_bytes": "dag_size"}, TOTAL_CUTOFFS
    )


def reconcile_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are missing, extra or different in the target compared with the source."""
    expected_df = Source(spark, data_dir).sound_rows(UPLOAD, UNTIL_NOVEMBER)
    comparison_df = compare_rows(
        expected_df,
        _read_stored_with_canonical_cids(spark, data_dir, UPLOAD, "content_cid"),
        "id",
    )
    return comparison_df.filter(F.col("status") != EQUAL).select(
        "id",
        "status",
        "differing_columns",
        F.col("source.updated_at").alias("source_updated_at"),
        F.col("target.updated_at").alias("target_updated_at"),
    )


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts by creation date to show when they diverged."""
    source = Source(spark, data_dir)
    return reconciliation.compute_daily_count_drift(
        {
            table.name: (
                source.flat(table.only("inserted_at"), UNTIL_NOVEMBER),
                read_stored(spark, data_dir, table),
            )
            for table in STORED_TABLES
        }
    )


def explain_upload_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the validation report's upload count difference into its six causes."""
    causes_df = reconciliation.explain_count_gap(
        Source(spark, data_dir).flat(UPLOAD, UNTIL_NOVEMBER),
        read_stored(spark, data_dir, UPLOAD),
        get_ledger_coverage(read_stored_ledger(spark, data_dir)),
        Period(COUNTING_SINCE, NOVEMBER_1),
    )
    return causes_df.withColumnRenamed("ids", "uploads")


def detect_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that were hard-deleted in the source, with child row counts. Merges never remove them."""
    source = Source(spark, data_dir)
    contents_df, uploads_df, backups_df = (
        read_stored(spark, data_dir, table) for table in STORED_TABLES
    )
    canonical_col = canonical_cid(F.col("cid")).alias("canonical")
    source_cids_df = (
        source.documents(CONTENT.collection)
        .select("data.cid")
        .distinct()
        .select(canonical_col)
    )

    deleted_contents_df = contents_df.select("*", canonical_col).join(
        source_cids_df, "canonical", "left_anti"
    )
    deleted_uploads_df = uploads_df.join(source.document_ids(UPLOAD), "id", "left_anti")
    deleted_backups_df = backups_df.join(source.document_ids(BACKUP), "id", "left_anti")
    deleted_dfs = {
        CONTENT: with_child_count(
            deleted_contents_df, "cid", uploads_df, "content_cid", "dependants"
        ),
        UPLOAD: with_child_count(
            deleted_uploads_df, "id", backups_df, "upload_id", "dependants"
        ),
        BACKUP: deleted_backups_df.withColumn("dependants", F.lit(0).cast("bigint")),
    }
    return union_with_labels(
        {
            t.name: df.select(row_key(t), "inserted_at", "dependants")
            for t, df in deleted_dfs.items()
        }
    )


def reconcile_user_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's content count and total bytes between source and target."""
    source = Source(spark, data_dir)
    return reconciliation.compare_storage_by_user(
        (
            source.sound_rows(UPLOAD, UNTIL_NOVEMBER),
            source.sound_rows(CONTENT, UNTIL_NOVEMBER),
        ),
        (
            _read_stored_with_canonical_cids(spark, data_dir, UPLOAD, "content_cid"),
            _read_stored_with_canonical_cids(spark, data_dir, CONTENT, "cid"),
        ),
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run November's incremental merge, counting values per column that would be changed, nulled or filled."""
    tables = (USER, AUTH_KEY, PIN, PIN_LOCATION)
    return reconciliation.preview_merge(
        Source(spark, data_dir), tables, NOVEMBER_1, DECEMBER_1
    )


def uncarried_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find November's changes that merges never apply, which make an incremental load differ from a full load."""
    return reconciliation.find_unmerged_changes(
        Source(spark, data_dir), INDEXED_CORE_TABLES, NOVEMBER_1, DECEMBER_1
    )


def locate_differing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successively narrower backup id ranges where source and target differ, so only those need reloading."""
    expected_df = Source(spark, data_dir).sound_rows(BACKUP, UNTIL_NOVEMBER)
    return differing_ranges(
        expected_df, read_stored(spark, data_dir, BACKUP), "id", ID_RANGE_WIDTHS
    )


def _read_stored_with_canonical_cids(
    spark: SparkSession, data_dir: str, table: TableSpec, cid_column: str
) -> DataFrame:
    """Read a stored table and canonicalize ``cid_column``, since early loads did not."""
    return read_stored(spark, data_dir, table).withColumn(
        cid_column, canonical_cid(F.col(cid_column))
    )
