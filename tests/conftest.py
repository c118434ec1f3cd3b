from __future__ import annotations

import pytest

from tablesync.runtime.session import build_session
from tablesync.sources.documents import Source
from tablesync.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a ``Source`` from rows keyed by dataset name."""
    return lambda **tables: Source(
        spark, write_tables(tmp_path_factory.mktemp("source"), tables)
    )


@pytest.fixture
def large(spark):
    with as_if_large(spark):
        yield
