"""Range partitioning of 64-bit integers with roughly equal row counts, regardless of skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ACCURACY = 10_000


def compute_split_points(df: DataFrame, value: Column, num_ranges: int) -> list[int]:
    """Return sorted, distinct split points that divide ``df`` into at most ``num_ranges`` roughly equal-sized ranges."""
    if num_ranges < 2:
        return []
    quantiles = array_literal([i / num_ranges for i in range(1, num_ranges)], "double")
    return sorted(
        set(
            df.agg(
                F.percentile_approx(
                    value, quantiles, max(4 * num_ranges, _MIN_ACCURACY)
                )
            ).first()[0]
            or []
        )
    )


def range_index(value: Column, split_points: Sequence[int]) -> Column:
    """Count the ascending ``split_points`` that are <= ``value`` using binary search. Return 0 for null."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(array_literal(split_points), index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(split_points).bit_length()))]
    return F.aggregate(array_literal(steps, "int"), F.lit(0), search_step)


def array_literal(values: Sequence[float], sql_type: str = "bigint") -> Column:
    """Build a constant array from a single literal, regardless of the number of values."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{sql_type}>"
    )
