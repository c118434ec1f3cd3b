"""DataFrame utilities for literal rows, unions and expensive column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of report or control rows, embedded in the plan to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        ]
        return spark.range(0).select(null_columns).where(F.lit(False))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, tagging each row with its DataFrame's name in a leading ``label_column``."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each once per row, or not at all if it is unused.

    Predicate pushdown through a projection inlines a column's expression at every reference. Spark skips
    this for nondeterministic expressions, so each one is wrapped in an always-true partition ID check.
    """
    always_true = F.spark_partition_id() >= 0
    return (
        df.withColumns(
            {name: F.when(always_true, expr) for name, expr in columns.items()}
        )
        if columns
        else df
    )
