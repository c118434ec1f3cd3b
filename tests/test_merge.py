from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tablesync.model.spec import MergeRule, highest, lowest
from tablesync.operators.dedupe import (
    merge_duplicates,
    build_id_map,
    deduplicate_by_key,
)
from tablesync.operators.merge import merge, merge_effects, soft_delete_action
from tablesync.queries import merges
from tablesync.runtime.frames import literal_rows
from tests import support
from tests.support import sort_rows, collect_rows

SCHEMA = "key string, id bigint, name string, version int"
LATEST_FIRST = (highest("version"), highest("id"))
UPSERT = MergeRule(("key",), ("name", "version"), prefer=LATEST_FIRST)
UPSERT_IF_NEWER = MergeRule(
    ("key",), ("name", "version"), if_newer=("version",), prefer=LATEST_FIRST
)
INSERT_IF_ABSENT = MergeRule(("key",), prefer=(lowest("id"),))

TARGET = [
    ("alone", 1, "a", 2),
    ("newer", 2, "a", 2),
    ("equal", 3, "a", 2),
    ("older", 4, "a", 2),
    ("null", 5, "a", 2),
]
BATCH = [
    ("new", 11, "b", 1),
    ("newer", 12, "b", 3),
    ("equal", 13, "b", 2),
    ("older", 14, "b", 1),
    ("null", 15, None, 3),
]


def run_merge(spark, target, batch, rule, primary_key="id") -> list[tuple]:
    return collect_rows(
        merge(
            literal_rows(spark, target, SCHEMA),
            literal_rows(spark, batch, SCHEMA),
            rule,
            primary_key,
        )
    )


def test_upsert_overwrites_only_listed_columns_even_with_null_or_older_values(spark):
    assert run_merge(spark, TARGET, BATCH, UPSERT) == [
        ("alone", 1, "a", 2, "untouched"),
        ("equal", 3, "b", 2, "updated"),
        ("new", 11, "b", 1, "inserted"),
        ("newer", 2, "b", 3, "updated"),
        ("null", 5, None, 3, "updated"),
        ("older", 4, "b", 1, "updated"),
    ]


def test_upsert_if_newer_skips_equal_and_older_rows(spark):
    assert run_merge(spark, TARGET, BATCH, UPSERT_IF_NEWER) == [
        ("alone", 1, "a", 2, "untouched"),
        ("equal", 3, "a", 2, "skipped"),
        ("new", 11, "b", 1, "inserted"),
        ("newer", 2, "b", 3, "updated"),
        ("null", 5, None, 3, "updated"),
        ("older", 4, "a", 2, "skipped"),
    ]


def test_insert_if_absent_skips_existing_keys_and_prefers_lowest_id(spark):
    batch = [("u", 2, "b", 9), ("v", 4, "c", 1), ("v", 3, "d", 1)]
    assert run_merge(spark, [("u", 1, "a", 1)], batch, INSERT_IF_ABSENT) == [
        ("u", 1, "a", 1, "skipped"),
        ("v", 3, "d", 1, "inserted"),
    ]


def test_primary_key_conflict_rejects_insert_without_fallback(spark):
    batch = [("v", 1, "b", 2), ("v", 2, "c", 1)]
    assert run_merge(spark, [("u", 1, "a", 1)], batch, UPSERT_IF_NEWER) == [
        ("u", 1, "a", 1, "untouched")
    ]


def test_duplicate_key_raises_without_tiebreaker(spark):
    batch_df = literal_rows(spark, [("u", 1, "a", 1), ("u", 2, "b", 1)], SCHEMA)
    with pytest.raises(SparkRuntimeException, match="repeated key"):
        deduplicate_by_key(batch_df, ["key"], []).collect()


def test_deduplication_ranks_nulls_last_in_both_directions(spark):
    df = literal_rows(
        spark, [("u", 1, None, None), ("u", 2, "a", -(2**31)), ("u", 3, "b", 7)], SCHEMA
    )
    selected_ids = [
        deduplicate_by_key(df, ["key"], [order]).first().id
        for order in (highest("version"), lowest("name"))
    ]
    assert selected_ids == [3, 2]


def test_distinguishes_soft_deletes_from_restores(spark):
    schema = "id int, deleted_at int"
    rule = MergeRule(update=("deleted_at",))
    target_df = literal_rows(spark, [(1, None), (2, 5), (3, 5), (4, None)], schema)
    batch_df = literal_rows(
        spark, [(1, 6), (2, None), (3, 6), (4, None), (5, 6)], schema
    )
    effects_df = merge_effects(target_df, batch_df, rule).select(
        "id", soft_delete_action().alias("action"), "changed"
    )
    assert collect_rows(effects_df) == [
        (1, "deleted", True),
        (2, "restored", True),
        (3, "updated", True),
        (4, "updated", False),
        (5, "inserted", True),
    ]


def test_merge_duplicates_keeps_lowest_id_with_latest_values(spark):
    df = literal_rows(
        spark,
        [("u", 1, "a", 1), ("u", 2, None, 2), ("u", 3, "c", 2), ("v", 4, "d", 1)],
        SCHEMA,
    )
    assert collect_rows(merge_duplicates(df, UPSERT_IF_NEWER)) == [
        ("u", 1, None, 2, 3),
        ("v", 4, "d", 1, 1),
    ]
    assert collect_rows(build_id_map(df, ["key"])) == [(2, 1), (3, 1)]


row_strategy = st.tuples(
    st.sampled_from("uvwx"),
    st.integers(0, 50),
    st.sampled_from([None, "a", "b"]),
    st.integers(0, 3),
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(row_strategy, unique_by=lambda row: row[0]),
    st.lists(row_strategy, min_size=1, unique_by=lambda row: row[1]),
)
def test_merge_matches_reference_implementation_and_is_idempotent(spark, target, batch):
    expected = {row[0]: row for row in target}
    for key, row_id, name, version in sorted(
        batch, key=lambda row: (row[3], row[1]), reverse=True
    ):
        existing = expected.setdefault(key, (key, row_id, name, version))
        if version > existing[3]:
            expected[key] = (key, existing[1], name, version)
    merged_once = [
        row[:-1] for row in run_merge(spark, target, batch, UPSERT_IF_NEWER, None)
    ]
    merged_twice = [
        row[:-1] for row in run_merge(spark, merged_once, batch, UPSERT_IF_NEWER, None)
    ]
    assert merged_once == merged_twice == sort_rows(expected.values())


def test_large_merge_scans_untouched_ranges_once_without_shuffle(spark):
    with support.as_if_large(spark):
        result_df = merges.upsert_pins(spark, support.data_dir("sf0.01"))
        union = result_df._jdf.queryExecution().executedPlan().initialPlan()
        touched, _, untouched = (union.children().apply(index) for index in range(3))
    assert "Exchange" in touched.toString()
    assert (
        "Exchange" not in untouched.toString()
        and untouched.toString().count("FileScan") == 1
    )
    touched_files, untouched_files = (
        set(plan.collectLeaves().head().relation().inputFiles())
        for plan in (touched, untouched)
    )
    assert untouched_files and not touched_files & untouched_files
