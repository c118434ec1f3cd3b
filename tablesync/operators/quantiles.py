"""Exact percentiles of integers per group, without sorting or collecting a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.numbers import floor_div

BUCKET_BITS = 16


def exact_percentiles(
    histogram_df: DataFrame, key: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key, with a column per percentile containing the value at rank ceil(n * percent / 100).

    ``histogram_df`` must contain the key columns, ``value`` and ``count``. Cumulative counts locate the bucket
    containing each rank, so only that bucket (at most 2 ** ``BUCKET_BITS`` distinct values) is sorted.
    """
    values_df = histogram_df.filter(F.col("value").isNotNull()).withColumn(
        "bucket", F.shiftright("value", BUCKET_BITS)
    )
    bucket_counts_df = values_df.groupBy(*key, "bucket").agg(
        F.sum("count").alias("count")
    )
    cumulative_df = bucket_counts_df.withColumns(
        {
            "below": _count_before(key, "bucket"),
            "total": F.sum("count").over(Window.partitionBy(*key)),
        }
    )
    target_buckets_df = (
        cumulative_df.withColumn(
            "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn(
            "rank",
            floor_div(F.col("total") * F.col("percent") + 99, 100) - F.col("below"),
        )
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*key, "bucket", "percent", "rank")
    )
    candidates_df = values_df.join(target_buckets_df, [*key, "bucket"])
    ranked_df = candidates_df.withColumn(
        "below", _count_before([*key, "bucket", "percent"], "value")
    )
    aggregates = [
        F.max(F.when(F.col("percent") == p, F.col("value"))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        ranked_df.filter(F.col("below") < F.col("rank")).groupBy(*key).agg(*aggregates)
    )


def _count_before(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("count").over(window) - F.col("count")
