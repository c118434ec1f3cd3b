"""Apply a stream to a warehouse with one transaction per micro-batch and exactly-once semantics."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import scratch_scope
from tablesync.runtime.session import STREAM_SETTINGS
from tablesync.sources.warehouse import Transaction, Warehouse

# Starting a stream temporarily modifies the shared session config.
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each of its micro-batches to the target."""

    name: str
    stream: DataFrame
    target: Warehouse
    apply: Callable[[Transaction, DataFrame, int], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query from the job's checkpoint. Without a trigger interval, process available data and stop."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.apply_once
        )
        writer = writer.option(
            "checkpointLocation", (self.target.root / "streams" / self.name).path
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _stream_start_lock, _stream_settings(self.stream.sparkSession):
            return writer.start()

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes atomically with its id, skipping ids that are already committed.

        Spark replays a batch if the query stopped between our commit and its own checkpoint.
        """
        marker_key = self._mark()
        if self.target.tables().marks.get(marker_key, -1) >= batch_id:
            # A replayed batch must still be computed, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.target.transaction() as txn:
            self.apply(txn, batch, batch_id)
            txn.marks[marker_key] = batch_id

    def _mark(self) -> str:
        """Get or create the commit marker key. It is stored in the checkpoint because batch ids reset without it."""
        marker_file = self.target.root / "streams" / self.name / "mark"
        if not marker_file.exists():
            marker_file.create_text(f"{self.name}-{uuid.uuid4().hex}")
        return marker_file.read_text()


def aggregate_arrivals(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit the running count and ``aggregates`` of each key in a batch, plus -1 per row, for ``flag_first_arrivals``.

    Unlike ``dropDuplicates``, this is an aggregation, so duplicates of a hot key are combined before the
    shuffle. There is no watermark, because arbitrarily late rows must still be counted.
    """
    totals = stream.groupBy(*key).agg(F.count("*").alias("_tally"), *aggregates)
    return union_all([totals, stream.select(*key, F.lit(-1).alias("_tally"))])


def flag_first_arrivals(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in a micro-batch, with ``is_first`` true if no earlier batch contained the key."""
    aggregates = (
        F.max(name).alias(name)
        for name in counts.columns
        if name not in (*key, "_tally")
    )
    return counts.groupBy(*key).agg(
        (F.sum("_tally") == 0).alias("is_first"), *aggregates
    )


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STREAM_SETTINGS`` to streams started in this block, without overriding existing session config."""
    unset_keys = [
        name for name in STREAM_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, STREAM_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
