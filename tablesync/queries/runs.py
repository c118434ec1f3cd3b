"""Reports on past incremental runs, based on the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.model.storage_service import (
    CONTENT,
    INDEXED_CORE_TABLES,
    PIN,
    UPLOAD,
    USER,
)
from tablesync.plans.ledger import describe_runs
from tablesync.plans.run_reports import (
    count_changes_by_run,
    count_changes_in_gaps,
    compute_daily_lag,
)
from tablesync.queries.setting import read_stored_ledger
from tablesync.sources.documents import Source


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's window and timing, flagging the checkpoint that the next run resumes from."""
    return describe_runs(read_stored_ledger(spark, data_dir))


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges not covered by any run, with per-table change counts for each gap."""
    tables = (USER, CONTENT, UPLOAD, PIN)
    changes = Source(spark, data_dir).change_log(tables)
    return count_changes_in_gaps(
        read_stored_ledger(spark, data_dir), changes, [table.name for table in tables]
    )


def changes_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per run and table, including how many were also covered by another run."""
    changes = Source(spark, data_dir).change_log(INDEXED_CORE_TABLES)
    return count_changes_by_run(
        read_stored_ledger(spark, data_dir),
        changes,
        [table.name for table in INDEXED_CORE_TABLES],
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the lag between a pin change and the first ledger entry covering it."""
    return compute_daily_lag(
        read_stored_ledger(spark, data_dir), Source(spark, data_dir).change_log([PIN])
    )
