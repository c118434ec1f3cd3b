"""Constraint checks and column defaults that relational databases provide but Parquet does not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import join_matching_names
from tablesync.functions.times import Instant, at
from tablesync.model.spec import Collection, RuntimeTimestamp, TableSpec
from tablesync.operators.fields import read_field
from tablesync.operators.skew import lookup_join


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


def find_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in a required column, adding ``null_columns`` and ``null_count``."""
    flagged_df = df.withColumn(
        "null_columns",
        join_matching_names({name: F.col(name).isNull() for name in required}),
    )
    return flagged_df.filter(F.col("null_columns") != "").withColumn(
        "null_count", F.size(F.split("null_columns", ","))
    )


def malformed_fields(collection: Collection) -> Column:
    """Return an array with one entry per checked field: a (``field``, ``raw_text``) struct if malformed, else null."""
    parsed_fields = {
        field.name: read_field(collection, field.name)
        for field in collection.checked_fields
    }
    violations = [
        F.when(
            parsed.malformed,
            F.struct(F.lit(name).alias("field"), parsed.text.alias("raw_text")),
        )
        for name, parsed in parsed_fields.items()
    ]
    return F.array(*violations).cast("array<struct<field: string, raw_text: string>>")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. As in SQL, keys containing a null are never duplicates."""
    counts_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return counts_df.filter(F.col("row_count") > 1)


def find_orphans(
    child_df: DataFrame,
    fk_col: str,
    parent_keys_df: DataFrame,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return child rows whose non-null ``fk_col`` is missing from a single-column DataFrame of distinct parent keys."""
    non_null_df = child_df.filter(F.col(fk_col).isNotNull())
    return lookup_join(
        non_null_df,
        parent_keys_df.toDF(fk_col),
        [fk_col],
        spread_by=spread_by,
        how="left_anti",
    )


def enforce_not_null(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add lazy NOT NULL checks to the table's required columns. A null fails the job when it is evaluated."""
    errors = {
        name: F.raise_error(f"null in required column {table.name}.{name}")
        for name in table.required
    }
    return df.withColumns(
        {name: F.coalesce(name, error) for name, error in errors.items()}
    )


def with_defaults(df: DataFrame, table: TableSpec, run_time: Instant) -> DataFrame:
    """Add columns missing from the batch using the table's defaults. Explicit nulls are preserved."""
    missing_cols = [column for column in table.columns if column.name not in df.columns]
    if missing_required := [
        column.name
        for column in missing_cols
        if column.required and column.default is None
    ]:
        raise ConstraintError(
            f"the batch omits {missing_required}, which {table.name} requires and has no default for"
        )
    defaults = {
        column.name: (
            at(run_time)
            if column.default is RuntimeTimestamp.RUN_TIME
            else F.lit(column.default)
        ).cast(column.sql_type)
        for column in missing_cols
    }
    extra_cols = [name for name in df.columns if name not in table.column_names]
    return df.withColumns(defaults).select(*table.column_names, *extra_cols)
