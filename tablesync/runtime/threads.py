"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tablesync.model.spec import TableSpec

Extracted = TypeVar("Extracted")
Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run tasks concurrently and return their results in order. Errors are raised only after all tasks finish."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [_submit(pool, spark, task) for task in tasks]
    return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    work: Callable[[TableSpec], Result],
) -> dict[str, Result]:
    """Run ``work`` on all tables concurrently and return the results keyed by table name."""
    results = run_in_parallel(spark, *(partial(work, table) for table in tables))
    return {table.name: result for table, result in zip(tables, results)}


def run_in_dependency_order(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    extract: Callable[[TableSpec], Extracted],
    process: Callable[[TableSpec, Extracted], Result],
    on_success: Callable[[TableSpec, Result], None] | None = None,
) -> dict[str, Result]:
    """Run ``extract`` on all tables concurrently, then ``process`` each table after its foreign key parents.

    A table is not processed if one of its parents failed. The ``on_success`` callback does not block other tables.
    """

    def run_table(table: TableSpec, parent_futures: list[Future]) -> Result:
        extracted = extract(table)
        for future in parent_futures:
            future.result()
        return process(table, extracted)

    def await_result(table: TableSpec) -> Result:
        result = futures[table.name].result()
        if on_success:
            on_success(table, result)
        return result

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        for table in sorted(tables, key=lambda table: table.depth):
            parent_futures = [
                futures[fk.parent.name]
                for fk in table.foreign_keys
                if fk.parent.name in futures
            ]
            futures[table.name] = _submit(
                pool, spark, partial(run_table, table, parent_futures)
            )
        return for_each_table(spark, tables, await_result)


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, task: Callable[[], Result]
) -> Future:
    """Submit a task that inherits the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
