"""Store a collection's change history as JSON Lines, partitioned by UTC day."""

from __future__ import annotations

import json
from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.times import ALL_TIME, Period, instant, utc_day
from tablesync.model.spec import Collection
from tablesync.runtime.folders import Location
from tablesync.runtime.frames import literal_rows

_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class JsonHistory:
    """Change history stored as daily partitions, with an index mapping each day to its current partition.

    Each export writes new partitions and then a new index, so overwrites are atomic and lose no data on failure.
    """

    def __init__(self, spark: SparkSession, path: str, collection: Collection):
        self.root = Location(spark, path)
        self.collection = collection

    def write(self, documents: DataFrame, period: Period = ALL_TIME) -> None:
        """Overwrite the whole days in ``period`` with their deduplicated versions from ``documents``."""
        if any(
            bound and bound.time() != time() for bound in (period.start, period.end)
        ):
            raise ValueError(
                "history is replaced by whole days; give a period from midnight to midnight"
            )
        dedup_keys = [
            name
            for name in ("collection_name", "id", "_ts")
            if name in documents.columns
        ]
        versions = documents.filter(period.contains(F.col("_ts"))).dropDuplicates(
            dedup_keys
        )
        dated_df = versions.withColumn("change_date", utc_day(F.col("_ts")))

        export = self.root.new_folder("export") / "days"
        # Rebalance so that small partitions produce one file and skewed ones are split across tasks.
        dated_df.hint("rebalance", "change_date").write.partitionBy(
            "change_date"
        ).options(**_OPTIONS).json(export.path)

        relative_path = export.path.removeprefix((self.root / "").path)
        written = {
            name.partition("=")[2]: f"{relative_path}/{name}"
            for name in export.names("change_date=*")
        }
        version, index = self._index()
        retained = {
            day: folder for day, folder in index.items() if not _overlaps(day, period)
        }
        (self.root / f"index-{version + 1:010d}.json").create_text(
            json.dumps(retained | written, sort_keys=True, indent=1)
        )

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the versions in ``period``, listing and scanning only the partitions that overlap it."""
        spark = self.root.spark
        paths = [
            (self.root / folder).path
            for day, folder in self._index()[1].items()
            if _overlaps(day, period)
        ]
        if not paths:
            return literal_rows(spark, [], self.collection.schema)
        versions = (
            spark.read.schema(self.collection.schema)
            .options(**_OPTIONS, mode="FAILFAST")
            .json(paths)
        )
        return versions.filter(period.contains(F.col("_ts")))

    def _index(self) -> tuple[int, dict[str, str]]:
        name = max(self.root.names("index-*.json"), default=None)
        if name is None:
            return 0, {}
        return int(name.removeprefix("index-").removesuffix(".json")), json.loads(
            (self.root / name).read_text()
        )


def _overlaps(day: str, period: Period) -> bool:
    day_start = instant(day)
    starts_before_end = period.end is None or day_start < period.end
    return starts_before_end and (
        period.start is None or period.start < day_start + timedelta(days=1)
    )
