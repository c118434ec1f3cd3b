"""Run ledger: one row per completed run, used as the checkpoint from which the next run resumes."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import (
    Period,
    epoch_micros,
    from_epoch_micros,
    millis_between,
)
from tablesync.model.spec import Collection, ColumnSpec, TableGroup, TableSpec
from tablesync.operators.coverage import Coverage
from tablesync.operators.ordering import GREATEST, in_ranges, with_preceding_aggregate
from tablesync.runtime.frames import literal_rows
from tablesync.sources.archive import Archive
from tablesync.sources.warehouse import WarehouseSnapshot, Transaction

_COLUMNS = (
    ColumnSpec("id", "bigint", required=True),
    ColumnSpec("cid"),
    ColumnSpec("duration", "bigint"),
    ColumnSpec("dump_started_at", "timestamp"),
    ColumnSpec("dump_ended_at", "timestamp", required=True),
    ColumnSpec("inserted_at", "timestamp"),
)


def build_ledger_spec(name: str) -> TableSpec:
    """Build the spec of a database ledger table. ``cid`` is the run's archive id, derived only from its rows."""
    return TableSpec(name, Collection("Run", name, ()), _COLUMNS)


# The warehouse ledger also records the address of the archive's files in a content-addressed store.
LEDGER_SCHEMA = f"{build_ledger_spec('ledger').schema}, dump_cid string"


class Run(NamedTuple):
    """A recorded run's id and window."""

    run_id: int
    start: datetime | None
    end: datetime | None


NO_RUN = Run(0, None, None)


def read_ledger(snapshot: WarehouseSnapshot, group: TableGroup) -> DataFrame:
    return snapshot.read(group.ledger, LEDGER_SCHEMA)


def last_run(ledger: DataFrame) -> Run:
    """Return the run to resume from, or run 0 with no window if the ledger is empty.

    The run is chosen by highest id rather than latest end time, so a deliberate replay rewinds the checkpoint.
    """
    runs = ledger.select(
        "id", F.unix_micros("dump_started_at"), F.unix_micros("dump_ended_at")
    )
    run_id, *window = runs.orderBy(F.desc("id")).first() or NO_RUN
    return Run(
        run_id,
        *(None if micros is None else from_epoch_micros(micros) for micros in window),
    )


def read_last_run(snapshot: WarehouseSnapshot, group: TableGroup) -> Run:
    return (
        last_run(read_ledger(snapshot, group))
        if snapshot.has_files(group.ledger)
        else NO_RUN
    )


def record_run(
    txn: Transaction,
    group: TableGroup,
    run_id: int,
    period: Period,
    recorded_at: datetime,
    *,
    archive: Archive | None = None,
    duration_ms: int | None = None,
) -> None:
    archive_id, dump_cid = (
        (archive.archive_id, archive.dump_cid) if archive else (None, None)
    )
    row = (
        run_id,
        archive_id,
        duration_ms,
        period.start,
        period.end,
        recorded_at,
        dump_cid,
    )
    txn.append(group.ledger, literal_rows(txn.spark, [row], LEDGER_SCHEMA))


def get_high_watermark(
    snapshot: WarehouseSnapshot, table: TableSpec
) -> datetime | None:
    """Return the latest end time of any window merged into a table, whether or not a ledger records it."""
    micros = (
        snapshot.marks.get(f"{table.name}_loaded_until")
        if table.name in snapshot.names()
        else None
    )
    return None if micros is None else from_epoch_micros(micros)


def advance_high_watermark(txn: Transaction, table: TableSpec, end: datetime) -> None:
    txn.marks[f"{table.name}_loaded_until"] = epoch_micros(
        max(end, get_high_watermark(txn, table) or end)
    )


def get_ledger_coverage(ledger: DataFrame) -> Coverage:
    """Return the windows covered by the ledger's runs, each with its ``run_id`` and ``recorded_at``."""
    return Coverage(
        ledger.select(
            F.col("id").alias("run_id"),
            F.col("dump_started_at").alias("start"),
            F.col("dump_ended_at").alias("end"),
            F.col("inserted_at").alias("recorded_at"),
        )
    )


def describe_runs(ledger: DataFrame) -> DataFrame:
    """Report each run's window length, recording lag and offset from the previous run, and flag the checkpoint."""
    start = F.col("dump_started_at")
    end = F.col("dump_ended_at")
    runs = with_preceding_aggregate(
        in_ranges(ledger, ["id"]),
        "previous",
        GREATEST,
        F.struct("id", end),
        order=["id"],
    )
    return runs.select(
        "id",
        start,
        end,
        "duration",
        millis_between(start, end).alias("window_ms"),
        millis_between(end, F.col("inserted_at")).alias("record_lag_ms"),
        millis_between(F.col("previous.dump_ended_at"), start).alias(
            "resume_offset_ms"
        ),
        (F.col("id") == last_run(ledger).run_id).alias("is_checkpoint"),
    )
