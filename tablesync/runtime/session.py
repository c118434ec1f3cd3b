"""Spark session setup with settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# With artifact isolation, every session (and so every stream start) recompiles code and starts its own Python workers.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# These settings affect speed and memory use, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Every AQE update renders the full plan for the event log, which is slow in the verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load writes a few output partitions at once; this many concurrent writers avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # A migration runs hundreds of distinct stages; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let stages with identical generated code, such as scans of different collections, share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_SHARED_WORKER_SETTINGS,
}

STREAM_SETTINGS = {
    # The state store holds one row per document seen, so it must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **_SHARED_WORKER_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tablesync").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
