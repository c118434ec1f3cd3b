"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablesync.queries import (
    checks,
    comparisons,
    estimates,
    extraction,
    histories,
    merges,
    migrations,
    relational,
    repairs,
    runs,
    transfers,
)

_PIPELINE_MODULES = (extraction, transfers, merges, migrations, relational, repairs)
_REPORTING_MODULES = (checks, comparisons, histories, runs, estimates)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (*_PIPELINE_MODULES, *_REPORTING_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
