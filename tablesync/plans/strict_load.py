"""A full load that enforces constraints like a database, without quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablesync.functions.times import Instant, before
from tablesync.model.spec import TableGroup, TableSpec
from tablesync.operators.constraints import ConstraintError
from tablesync.plans.loading import verify_written_rows
from tablesync.runtime.frames import literal_rows
from tablesync.runtime.threads import for_each_table
from tablesync.sources.documents import Source
from tablesync.sources.warehouse import Warehouse

LOADED = "loaded"
FAILED = "failed"
BLOCKED = "blocked"
_REPORT_SCHEMA = "table_name string, source_rows bigint, unsound_rows bigint, surplus_rows bigint, status string, target_rows bigint"


def run_strict_load(
    source: Source, target: Warehouse, group: TableGroup, cutoff: Instant
) -> DataFrame:
    """Load each table of the snapshot atomically, reporting constraint violations instead of raising.

    Any invalid row, duplicate key or orphan fails the table and blocks all downstream tables.
    Each table commits separately. Quality counts are computed first to avoid writing a table known to fail.
    """
    period = before(cutoff)
    quality_counts = for_each_table(
        source.spark,
        group.tables,
        lambda table: _compute_quality_counts(source.flat(table, period), table),
    )
    status: dict[str, str] = {}
    for table in sorted(group.tables, key=lambda table: table.depth):
        if any(
            status.get(fk.parent.name, LOADED) != LOADED for fk in table.foreign_keys
        ):
            status[table.name] = BLOCKED
        elif (
            quality_counts[table.name].unsound_rows
            or quality_counts[table.name].surplus_rows
        ):
            status[table.name] = FAILED
        else:
            status[table.name] = _commit_table(
                target, table, source.sound_rows(table, period)
            )
    report_rows = [
        (
            name,
            *counts,
            status[name],
            target.read(name).count() if status[name] == LOADED else 0,
        )
        for name, counts in quality_counts.items()
    ]
    return literal_rows(source.spark, report_rows, _REPORT_SCHEMA)


def _compute_quality_counts(flat_df: DataFrame, table: TableSpec) -> Row:
    is_valid = F.col("sound")
    keyed_by_document = table.columns[0].is_document_id and not table.has_natural_key
    distinct_key_count = (
        F.count_if(is_valid)
        if keyed_by_document
        else F.count_distinct(F.when(is_valid, F.struct(*table.merge.key)))
    )
    return flat_df.agg(
        F.count("*").alias("source_rows"),
        F.count_if(~is_valid).alias("unsound_rows"),
        (F.count_if(is_valid) - distinct_key_count).alias("surplus_rows"),
    ).first()


def _commit_table(target: Warehouse, table: TableSpec, df: DataFrame) -> str:
    try:
        with target.transaction() as txn:
            written = txn.write(table.name, df)
            txn.append(table.name, written)
            verify_written_rows(txn, table, written)
    except ConstraintError:
        return FAILED
    return LOADED
