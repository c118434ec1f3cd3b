"""Check that validating a large batch shuffles only its keys and the rows that may be invalid."""

from __future__ import annotations

from unittest import mock

import pytest

from tablesync.model.spec import MergeRule, lowest
from tablesync.operators import screening
from tablesync.runtime.scratch import materialize
from tests.support import get_physical_plan, collect_rows, settings


@pytest.fixture(scope="module")
def batch(spark):
    parent_expr = "CASE WHEN id IN (3, 4) THEN 'lost' WHEN id NOT IN (5, 6) THEN md5(string(id)) END AS parent"
    return materialize(
        screening.accept_all(spark.range(3_000).selectExpr("id", parent_expr))
    )


def collect_rejected_rows(validated_df) -> list[tuple]:
    assert validated_df.count() == 3_000
    return collect_rows(
        validated_df.filter("outcome != 'accepted'").select("id", "reason")
    )


def test_orphan_check_against_large_parent_does_not_shuffle_rows(spark, batch):
    parents = {
        "parent": materialize(spark.range(5_000).selectExpr("md5(string(id)) AS key"))
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        validated_df = screening.reject_orphans(batch, parents)
        assert "Exchange hashpartitioning" not in get_physical_plan(validated_df)
        assert collect_rejected_rows(validated_df) == [
            (3, "no parent: parent"),
            (4, "no parent: parent"),
        ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows(screening.reject_orphans(batch, parents)) == collect_rows(
            validated_df
        )


def test_only_duplicate_candidates_are_grouped(batch, large):
    with mock.patch.object(
        screening, "with_group_values", wraps=screening.with_group_values
    ) as grouping_spy:
        validated_df = screening.reject_duplicates(
            batch, MergeRule(key=("parent",), prefer=(lowest("id"),))
        )
    assert grouping_spy.call_args.args[0].count() < 30
    assert collect_rejected_rows(validated_df) == [
        (4, "same parent as 3"),
        (6, "same parent as 5"),
    ]
