"""End-to-end migrations: full loads, incremental merges and catch-up runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.times import EPOCH, at
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import (
    CONTENT,
    CORE,
    PIN,
    PIN_LOCATION,
    REQUESTS,
    UPLOAD,
)
from tablesync.operators.merge import INSERTED, UPDATED
from tablesync.operators.reports import row_key, time_or_null
from tablesync.operators.versions import VERSION
from tablesync.plans.catch_up import CatchUp, catch_up_table
from tablesync.plans.ledger import last_run, read_last_run, read_ledger
from tablesync.plans.migration import (
    full_migration,
    partial_migration,
    retry_quarantined,
)
from tablesync.plans.strict_load import run_strict_load
from tablesync.queries.setting import (
    DECEMBER_1,
    NOVEMBER_1,
    create_empty_target,
    create_seeded_target,
)
from tablesync.runtime.frames import union_with_labels
from tablesync.runtime.threads import for_each_table
from tablesync.sources.archive import archive_name
from tablesync.sources.documents import Source
from tablesync.sources.warehouse import Warehouse

MONTH_ENDS = (
    "2021-07-01",
    "2021-08-01",
    "2021-09-01",
    "2021-10-01",
    "2021-11-01",
    "2021-12-01",
    "2022-01-01",
)

_REQUEST_PARENTS = replace(CORE, tables=(CONTENT, PIN_LOCATION, PIN))
_REQUEST_COLUMNS = ("content_cid", "attempts", "pin_id", "inserted_at", "updated_at")


def full_migration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the seven core collections as of 1 December and return each document's outcome."""
    migration = full_migration(
        Source(spark, data_dir), create_empty_target(spark), CORE, DECEMBER_1
    )

    def select_outcomes(table: TableSpec) -> DataFrame:
        return migration.outcomes(table).select(
            "doc_id", "outcome", row_key(table), time_or_null(table, "inserted_at")
        )

    return union_with_labels(for_each_table(spark, CORE.tables, select_outcomes))


def full_migration_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the two request queues from raw JSON in a separate run, after their parent tables."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    full_migration(source, target, _REQUEST_PARENTS, DECEMBER_1)
    migration = full_migration(source, target, REQUESTS, DECEMBER_1)
    outcomes = union_with_labels(
        {table.name: migration.outcomes(table) for table in REQUESTS.tables}
    )
    return outcomes.select(
        "table_name", F.col("doc_id").alias("id"), "outcome", *_REQUEST_COLUMNS
    )


def partial_migration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core tables as of 1 November, merge November's changes, and return each row's merge action."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    full_migration(source, target, CORE, NOVEMBER_1)
    migration = partial_migration(source, target, CORE, NOVEMBER_1, DECEMBER_1)

    def select_actions(table: TableSpec) -> DataFrame:
        return migration.actions(table).select(
            row_key(table), "action", time_or_null(table, "updated_at")
        )

    return union_with_labels(for_each_table(spark, CORE.tables, select_actions))


def partial_migration_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge November's changes into the request tables after a full reload of their parent tables."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    full_migration(source, target, _REQUEST_PARENTS, NOVEMBER_1)
    full_migration(source, target, REQUESTS, NOVEMBER_1)
    full_migration(source, target, _REQUEST_PARENTS, DECEMBER_1, reload=True)
    migration = partial_migration(source, target, REQUESTS, NOVEMBER_1, DECEMBER_1)
    actions = union_with_labels(
        {
            table.name: migration.actions(table).drop("previous")
            for table in REQUESTS.tables
        }
    )
    return actions.select("table_name", "id", "action", *_REQUEST_COLUMNS)


def readmit_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined documents after the November merge; return those inserted or updated, with their action."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    full_migration(source, target, CORE, NOVEMBER_1)
    partial_migration(source, target, CORE, NOVEMBER_1, DECEMBER_1)
    loads = retry_quarantined(source, target, CORE, DECEMBER_1).loads
    retried = union_with_labels(
        {
            name: load.effects().select(*VERSION, "action")
            for name, load in loads.items()
        }
    )
    return retried.filter(F.col("action").isin(INSERTED, UPDATED))


def catch_up_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up from the ledger checkpoint to 1 December; return the new ledger entry with per-table counts."""
    source = Source(spark, data_dir)
    target = _build_target_at_resume_point(spark, data_dir)
    migration = CatchUp(source, target, CORE, DECEMBER_1).run()
    run = read_last_run(target.tables(), CORE)
    return migration.summary().select(
        "table_name",
        F.lit(run.run_id).cast("bigint").alias("run_id"),
        at(run.start).alias("dump_started_at"),
        at(run.end).alias("dump_ended_at"),
        F.lit(archive_name(run.end)).alias("archive_name"),
        "extracted_docs",
        "inserted_rows",
        "updated_rows",
        "target_rows",
    )


def catch_up_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort one catch-up after staging and another after merging, then complete a third.

    Returns the uploads, which match those of a single uninterrupted run, with the ledger's row count and checkpoint.
    """
    source = Source(spark, data_dir)
    target = _build_target_at_resume_point(spark, data_dir)
    CatchUp(source, target, CORE, DECEMBER_1).stage()
    second_attempt = CatchUp(source, target, CORE, DECEMBER_1)
    second_attempt.merge(second_attempt.stage())
    CatchUp(source, target, CORE, DECEMBER_1).run()

    ledger = read_ledger(target.tables(), CORE)
    progress_columns = {
        "ledger_rows": F.lit(ledger.count()).cast("bigint"),
        "checkpoint": at(last_run(ledger).end),
    }
    return target.read(UPLOAD.name).withColumns(progress_columns)


def repeated_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the upload table from scratch in seven monthly runs, each resuming from the ledger checkpoint."""
    source = Source(spark, data_dir)
    target = create_empty_target(spark)
    for end in MONTH_ENDS:
        catch_up_table(source, target, UPLOAD, end)
    return target.read(UPLOAD.name)


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the core load as of 1 December without quarantine; report each table as loaded, failed or blocked."""
    return run_strict_load(
        Source(spark, data_dir), create_empty_target(spark), CORE, DECEMBER_1
    )


def _build_target_at_resume_point(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a target seeded with the stored ledger and load all core tables up to that ledger's checkpoint."""
    target = create_seeded_target(spark, data_dir)
    resume_from = read_last_run(target.tables(), CORE).end or EPOCH
    full_migration(
        Source(spark, data_dir),
        target,
        replace(CORE, ledger="initial_load_tracker"),
        resume_from,
    )
    return target
