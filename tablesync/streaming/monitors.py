"""Running metrics over change streams, deduplicated using Spark's state store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import at, instant, utc_hour
from tablesync.model.spec import Counter
from tablesync.operators.fields import read_field
from tablesync.operators.versions import VERSION, select_version_columns
from tablesync.plans.ledger import get_ledger_coverage
from tablesync.plans.validation import COUNTER_SCHEMA
from tablesync.runtime.frames import (
    literal_rows,
    union_with_labels,
    with_expensive_columns,
)
from tablesync.sources.warehouse import WarehouseSnapshot, Transaction, Warehouse
from tablesync.streaming.runner import (
    StreamJob,
    aggregate_arrivals,
    flag_first_arrivals,
)

RUNNING_COUNTERS = "running_metrics"
HOURLY_BACKLOG = "hourly_backlog"
HOURLY_BACKLOG_SCHEMA = "table_name string, hour_start timestamp, versions bigint, backlog bigint, last_change timestamp"


def count_documents(
    streams: Mapping[Counter, DataFrame], target: Warehouse
) -> StreamJob:
    """Track, per counter, the number of distinct documents created since its start and the latest creation time."""

    def select_qualifying_versions(counter: Counter) -> DataFrame:
        created = read_field(counter.table.collection, counter.field).value
        versions = with_expensive_columns(
            streams[counter], {"created": created}
        ).select("id", "created")
        return versions.filter(F.col("created") >= at(counter.since))

    qualifying = union_with_labels(
        {counter.key: select_qualifying_versions(counter) for counter in streams},
        "metric_key",
    )
    dedup_key = ["metric_key", "id"]
    documents = aggregate_arrivals(
        qualifying, dedup_key, F.max("created").alias("updated")
    )

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        increments = flag_first_arrivals(batch, dedup_key).select(
            "metric_key", F.col("is_first").cast("bigint"), "updated"
        )
        txn.replace(
            RUNNING_COUNTERS,
            _aggregate_counts(
                txn.read(RUNNING_COUNTERS, COUNTER_SCHEMA).union(increments)
            ),
        )

    return StreamJob("count_documents", documents, target, process_batch)


def read_running_counters(
    snapshot: WarehouseSnapshot, counters: Sequence[Counter]
) -> DataFrame:
    """Read the counters maintained by ``count_documents``. A counter with no data defaults to 0 at its start time."""
    defaults = literal_rows(
        snapshot.spark, [(c.key, 0, instant(c.since)) for c in counters], COUNTER_SCHEMA
    )
    return _aggregate_counts(
        defaults.union(snapshot.read(RUNNING_COUNTERS, COUNTER_SCHEMA))
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("metric_key").agg(
        F.sum("value").alias("value"), F.max("updated").alias("updated")
    )


def monitor_backlog(
    streams: Mapping[str, DataFrame], ledger: DataFrame, target: Warehouse
) -> StreamJob:
    """Track, per table and UTC hour, the version count and the backlog of versions not covered by a ``ledger`` run."""
    coverage = get_ledger_coverage(ledger)
    segments = coverage.segments()
    dedup_key = ["table_name", *VERSION]
    versions = union_with_labels(
        {name: select_version_columns(stream) for name, stream in streams.items()}
    )

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        increments = coverage.annotate_with(
            flag_first_arrivals(batch, dedup_key).filter("is_first"), segments
        ).select(
            "table_name",
            utc_hour(F.col("changed_at")),
            F.lit(1).cast("bigint"),
            (F.col("windows") == 0).cast("bigint"),
            "changed_at",
        )
        hourly_groups = (
            txn.read(HOURLY_BACKLOG, HOURLY_BACKLOG_SCHEMA)
            .union(increments)
            .groupBy("table_name", "hour_start")
        )
        totals = [F.sum(name).alias(name) for name in ("versions", "backlog")]
        txn.replace(
            HOURLY_BACKLOG,
            hourly_groups.agg(*totals, F.max("last_change").alias("last_change")),
        )

    return StreamJob(
        "monitor_backlog",
        aggregate_arrivals(versions, dedup_key),
        target,
        process_batch,
    )
