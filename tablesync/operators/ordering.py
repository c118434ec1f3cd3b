"""Running totals, previous values and row numbers over datasets too large for a single task.

Rows are range-partitioned into partitions of roughly equal size. A window runs within each partition,
and the contribution of preceding partitions is computed from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.runtime.frames import literal_rows
from tablesync.runtime.scratch import materialize

RANGE_COLUMN = "_range"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


GREATEST = MergeableAggregate(F.max, F.greatest)
LEAST = MergeableAggregate(F.min, F.least)
TOTAL = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
)


def in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by the unique sort key ``order`` and add each row's partition id.

    The result is materialized because the range boundaries come from a sample.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE_COLUMN, F.spark_partition_id())
    )


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    aggregator: MergeableAggregate,
    value: Column,
    *,
    key: Sequence[str] = (),
    order: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Add column ``name``, aggregating ``value`` over rows with the same key that come strictly earlier in ``order``.

    Input from ``in_ranges`` supports groups of any size and needs no key. Other input uses one window per key.
    """
    direction = F.desc if backwards else F.asc

    def aggregate_preceding(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return aggregator.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if RANGE_COLUMN not in rows.columns:
        if not key:
            raise ValueError("rows without a key must come from in_ranges")
        return rows.withColumn(name, aggregate_preceding(value, key, order))

    range_key = [*key, RANGE_COLUMN]
    summary_df = rows.groupBy(*range_key).agg(
        aggregator.aggregate(value).alias("_summary")
    )
    prefix_df = summary_df.select(
        *range_key,
        aggregate_preceding(F.col("_summary"), key, [RANGE_COLUMN]).alias("_carried"),
    )
    combined = aggregator.combine(
        F.col("_carried"), aggregate_preceding(value, range_key, order)
    )
    return rows.join(prefix_df, range_key).select(*rows.columns, combined.alias(name))


def number_rows(
    rows: DataFrame, name: str, order: Sequence[str], first: int = 1
) -> DataFrame:
    """Number rows consecutively from ``first`` in ascending ``order``, with one shuffle.

    A tiebreaker is added first so that rows with the same sort key can span partitions, avoiding skew.
    """
    tiebreak_df = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()))
    sorted_df = tiebreak_df.repartitionByRange(*order, "_tie").sortWithinPartitions(
        *order, "_tie"
    )
    indexed_df = materialize(
        sorted_df.select(
            *rows.columns,
            F.spark_partition_id().alias(RANGE_COLUMN),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        indexed_df.groupBy(RANGE_COLUMN).agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=first
    )
    offsets = [
        (range_id, start - min_serial)
        for (range_id, min_serial, _), start in zip(partition_stats, starts)
    ]
    offsets_df = literal_rows(
        rows.sparkSession, offsets, f"{RANGE_COLUMN} int, _shift bigint"
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), RANGE_COLUMN)
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias(name), *rows.columns
    )


def assign_ids(
    target_df: DataFrame,
    batch_df: DataFrame,
    order: Sequence[str],
    id_column: str = "id",
) -> DataFrame:
    """Assign sequential ids to a batch, starting after the target's maximum id, like a serial column."""
    max_id = target_df.agg(F.max(id_column)).first()[0]
    return number_rows(batch_df, id_column, order, first=(max_id or 0) + 1)
