"""Exact integer expressions. Ids have 18 digits, so doubles are avoided to prevent precision loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(38,0)"


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a BIGINT, returning null for invalid or out-of-range input."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse ASCII digits with an optional minus sign as ``sql_type``, returning null if invalid or out of range."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(sql_type))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def wide_sum(column: Column) -> Column:
    """Sum BIGINT values as decimals to avoid overflow."""
    return F.sum(column.cast(WIDE_DECIMAL))
