"""Helpers shared by the tests."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import skew
from tablesync.sources.warehouse import RANGE_BYTES_SETTING


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    return _to_tuples(duck(folder).cursor().sql(query).to_arrow_table())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    return sort_rows(_to_tuples(df.toArrow()))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value if value is not None else 0) for value in row
        ],
    )


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that ``df`` and the DuckDB query have the same column names, types and rows, including duplicates."""
    actual = df.toArrow()
    expected = duck(folder).cursor().sql(query).to_arrow_table()
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:3]}; {len(missing)} lacking {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession, broadcast_limit: str = "-1") -> Iterator[None]:
    """Force large-table plans on small inputs: split tables into several ranges and set the hot key threshold to 8 rows."""
    with (
        settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
                RANGE_BYTES_SETTING: "16000",
            },
        ),
        mock.patch.multiple(
            skew, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=8, HOT_TASK_SHARE=0
        ),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_optimized_plan(df: DataFrame) -> str:
    """Return the optimized logical plan, which, unlike the physical plan, shows every expression in full."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
