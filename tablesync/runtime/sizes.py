"""Input size check used to skip large-data safeguards for small inputs. It does not trigger a Spark job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tablesync.runtime.folders import total_size

# Inputs with more files than this are treated as large without checking each file's size.
_MAX_SMALL_FILES = 256


def reads_little(rows: DataFrame) -> bool:
    """Whether ``rows`` come from files that together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    return 0 < len(files) <= _MAX_SMALL_FILES and total_size(
        spark, files
    ) <= _get_size_threshold_bytes(spark)


def _get_size_threshold_bytes(spark: SparkSession) -> int:
    number, unit = re.match(
        r"(-?\d+)(\w?)", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
