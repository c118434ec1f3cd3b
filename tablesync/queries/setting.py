"""Dates, input readers and temporary targets shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.times import Period, before
from tablesync.model.spec import TableSpec
from tablesync.model.storage_service import BACKUP, CONTENT, CORE, UPLOAD
from tablesync.plans.ledger import LEDGER_SCHEMA
from tablesync.runtime.scratch import create_scratch_folder
from tablesync.sources.warehouse import Warehouse

OCTOBER_1 = "2021-10-01"
# The stored tables are a snapshot of the target as of this date.
NOVEMBER_1 = "2021-11-01"
DECEMBER_1 = "2021-12-01"

UNTIL_NOVEMBER = before(NOVEMBER_1)
UNTIL_DECEMBER = before(DECEMBER_1)
NOVEMBER = Period(NOVEMBER_1, DECEMBER_1)
# A window that overlaps data already loaded into the stored tables.
OVERLAPPING_PERIOD = Period("2021-10-15", DECEMBER_1)

# The stored tables used by most reports. The other core tables are stored too.
STORED_TABLES = (CONTENT, UPLOAD, BACKUP)


def read_stored(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return spark.read.schema(table.schema).parquet(_stored_path(data_dir, table))


def read_stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_path(data_dir))


def create_empty_target(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "target").path)


def create_seeded_target(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    """Create a target seeded with the stored ledger and the given stored tables, without copying data."""
    target = create_empty_target(spark)
    with target.transaction() as transaction:
        transaction.adopt(CORE.ledger, _ledger_path(data_dir), LEDGER_SCHEMA)
        for table in tables:
            transaction.adopt(table.name, _stored_path(data_dir, table), table.schema)
    return target


def _stored_path(data_dir: str, table: TableSpec) -> str:
    return f"{data_dir}/stored_{table.name}.parquet"


def _ledger_path(data_dir: str) -> str:
    return f"{data_dir}/{CORE.ledger}.parquet"
