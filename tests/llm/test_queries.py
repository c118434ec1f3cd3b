"""Test the built-in queries against their reference SQL, with fixtures for sample, edge-case and empty tables."""

from __future__ import annotations

import re

import pytest

from tablesync.llm import queries, queries_sql
from tablesync.runtime.frames import literal_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_matches_sql, data_dir

SQL_REFERENCE_QUERIES = ["warc_round_trip", "benchmark_overlap"]
NATIVE_QUERIES = ["benchmark_overlap", "mixing_rates", "secret_spans"]
OTHER_QUERIES = "warc_round_trip token_counts document_languages document_shards quality_verdicts simhash_groups".split()
ROWS = [
    (doc_id, text and text[:20_000], ["en", None][i % 2])
    for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
]
TABLES = {
    "documents": ("doc_id bigint, text string, lang string", ROWS),
    "labels": (
        "doc_id bigint, quality int",
        [(None, 1), (3, None), (4, 0), (4, 1), (10, 1)],
    ),
    "benchmark": (
        "item_id bigint, text string",
        [(1, None), (2, "One"), (10, "one two"), (None, generate_text(3, 15))],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(doc_id, None, "x" * 1000) for doc_id, *_ in ROWS],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    temp_dirs = {kind: str(tmp_path_factory.mktemp(kind)) for kind in ("odd", "empty")}
    for kind, folder in temp_dirs.items():
        for name, (schema, rows) in TABLES.items():
            literal_rows(spark, rows if kind == "odd" else [], schema).write.parquet(
                f"{folder}/{name}.parquet"
            )
    return temp_dirs | {"sample": data_dir("sf0.01")}


@pytest.mark.parametrize("kind", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_query_matches_reference_sql(spark, folders, name, kind):
    assert_matches_sql(
        getattr(queries, name)(spark, folders[kind]),
        folders[kind],
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize("kind", ["sample", "odd"])
def test_rule_statistics_match_reference_sql(spark, folders, kind):
    quality_df = queries.quality_verdicts(spark, folders[kind])
    assert_matches_sql(
        quality_df.drop("kept", "anomaly_score"),
        folders[kind],
        queries_sql.RULE_STATISTICS,
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
