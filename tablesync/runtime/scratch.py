"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablesync.runtime.folders import Location, ManagedFolder
from tablesync.runtime.sizes import reads_little

# IDs, digests and timestamps are strings with small alphabets and little repetition, which Snappy compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}
SCRATCH_OPTIONS = {
    **COMPRESSION_OPTIONS,
    # Disabling dictionary encoding speeds up writes and keeps the file size closer to the in-memory size.
    "parquet.enable.dictionary": "false",
    # No _SUCCESS marker is needed: only the run that wrote a folder reads it, and it knows when the write is complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, path or f"file:{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    folder = get_shared_root(spark).new_folder(f"tablesync-{purpose}")
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in streaming jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, which it can only estimate for a plan with joins or explodes.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, "rows") / "data").path
    rows.write.options(**SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(
    rows: DataFrame, join_dfs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Materialize ``rows`` unless they and the DataFrames they will be joined to are all small.

    A large join scans them more than once: to detect hot keys and to find the affected ranges of the table.
    """
    return rows if all(map(reads_little, (rows, *join_dfs))) else materialize(rows)
