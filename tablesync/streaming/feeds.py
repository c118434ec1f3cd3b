"""Read change streams from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.model.spec import TableSpec
from tablesync.runtime.folders import Location


class ChangeFeed:
    """Streams document versions from Parquet files discovered recursively under ``<path>/<dataset>/``."""

    def __init__(
        self, spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
    ):
        self.landing = Location(spark, path)
        self._limits = (
            {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
        )

    def stream(self, table: TableSpec) -> DataFrame:
        """Return a streaming DataFrame for the table's dataset, using its declared schema."""
        folder = self.landing / table.collection.dataset
        folder.make()
        reader = self.landing.spark.readStream.schema(table.collection.schema)
        return reader.options(recursiveFileLookup=True, **self._limits).parquet(
            folder.path
        )
