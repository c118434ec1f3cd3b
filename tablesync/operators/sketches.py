"""Compact, mergeable sketches for approximate reconciliation without shuffling the input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8% in 8 KB.
HLL_PRECISION = 14
# A frequent-items sketch of this size has a maximum error of 3.5 / 4096 of the row count.
TRACKED_ITEMS = 4096


def distinct_estimate(*columns: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct combinations of ``columns``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), HLL_PRECISION))


def daily_sketches(df: DataFrame, day: Column, item_column: str) -> DataFrame:
    """Return one HyperLogLog ``sketch`` of ``item_column`` per ``day``, mergeable over any date range."""
    return df.groupBy(day.alias("day")).agg(
        F.hll_sketch_agg(item_column, HLL_PRECISION).alias("sketch")
    )


def trailing_distinct(sketches_df: DataFrame, window_days: dict[str, int]) -> DataFrame:
    """Estimate distinct counts over trailing windows ending on each day in the ``daily_sketches`` output."""
    exploded_df = sketches_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")), True)
        ).alias(name)
        for name, days in window_days.items()
    ]
    rolling_df = exploded_df.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.min("age").alias("age"), *estimates
    )
    return rolling_df.filter(F.col("age") == 0).drop("age")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values whose estimated fraction of a column's non-null rows is at least ``min_support``.

    Returns ``column``, ``value`` and ``estimated_rows``.
    """
    k = math.ceil(2 / min_support)
    summaries = [
        F.struct(
            F.lit(name).alias("column"),
            F.count(f"`{name}`").alias("total"),
            F.expr(
                f"approx_top_k(`{name}`, {k}, {TRACKED_ITEMS}) FILTER (WHERE `{name}` IS NOT NULL)"
            ).alias("top"),
        )
        for name in columns
    ]
    top_k_df = df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    items_df = top_k_df.select("column", "total", F.inline("top")).filter(
        F.col("count") >= F.col("total") * min_support
    )
    return items_df.select(
        "column", F.col("item").alias("value"), F.col("count").alias("estimated_rows")
    )
