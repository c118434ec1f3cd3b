"""Check that stored rows are prefiltered to candidate matches before a batch is joined. All URLs are synthetic."""

from __future__ import annotations

import pytest

from tablesync.functions.times import instant
from tablesync.model.storage_service import BACKUP
from tablesync.operators import key_filters
from tablesync.plans.loading import read_merge_candidates
from tablesync.runtime.frames import literal_rows
from tablesync.runtime.scratch import materialize
from tests.support import collect_rows

NOON = instant("2021-10-01T12:00")


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(3_000).selectExpr("id", "if(id = 7, null, concat('n', id)) AS name")
    )


def test_merge_candidates_include_all_key_matches_with_few_false_positives(
    spark, target, large
):
    target.publish(
        {
            "backup": literal_rows(
                spark, [(n, 1, f"u{n}", NOON) for n in range(3_000)], BACKUP.schema
            )
        }
    )
    batch_df = literal_rows(
        spark, [(5, 1, "new", NOON), (9_000, 1, "u8", NOON)], BACKUP.schema
    )
    candidate_ids = {
        row[0]
        for row in collect_rows(
            read_merge_candidates(target.tables(), BACKUP, batch_df)
        )
    }
    assert {5, 8} <= candidate_ids and len(candidate_ids) < 30


def test_split_assigns_each_row_once_and_keeps_null_keys_as_candidates(
    spark, rows, large
):
    candidates_df, excluded_df = key_filters.JoinPrefilter(
        literal_rows(spark, [("n1",), ("n1",), (None,)], "name string")
    ).split(rows)
    assert collect_rows(candidates_df) == [(1, "n1"), (7, None)]
    assert collect_rows(candidates_df.union(excluded_df)) == collect_rows(rows)


@pytest.mark.parametrize("limit", ["MAX_SIEVE_BLOCKS", "MAX_SIEVE_KEYS"])
def test_no_false_negatives_when_filter_size_limit_is_exceeded(
    rows, large, monkeypatch, limit
):
    monkeypatch.setattr(key_filters, limit, 2)
    prefilter = key_filters.JoinPrefilter(rows.filter("id % 10 = 0").select("id"))
    assert prefilter.passing(rows).filter("id % 10 = 0").count() == 300


def test_prefilter_keeps_all_rows_on_key_type_mismatch(spark, rows, large):
    assert (
        key_filters.JoinPrefilter(literal_rows(spark, [(1,)], "id int"))
        .passing(rows)
        .count()
        == 3_000
    )
