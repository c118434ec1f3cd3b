from __future__ import annotations

import pytest

from tablesync.llm.queries import read_table
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import data_dir


@pytest.fixture
def docs_of(spark):
    return lambda rows: literal_rows(spark, rows, "doc_id bigint, text string")


@pytest.fixture
def odd_docs(docs_of):
    return docs_of(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def sample(spark):
    """Return a function that reads a sample corpus table by name."""
    return lambda name: read_table(spark, data_dir("sf0.01"), name)
