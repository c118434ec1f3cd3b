"""Test the per-row merge actions that a load reports for its target table."""

from __future__ import annotations

from unittest import mock

from tablesync.functions.times import Period, before
from tablesync.model.storage_service import USER
from tablesync.plans import loading
from tests.documents import user
from tests.support import collect_rows

JULY, AUGUST = "2021-07-01", "2021-08-01"


def test_reports_untouched_rows_without_joining_them_to_batch(source_of, target, large):
    changed_docs = [user(n, AUGUST, name="new") for n in (5, 500, 900, 2_000)]
    source = source_of(
        user_docs=[*(user(n, JULY) for n in range(1_000)), *changed_docs]
    )
    loading.merge_into(target, USER, source.flat(USER, before(AUGUST)))
    load_result = loading.merge_into(target, USER, source.flat(USER, Period(AUGUST)))
    with mock.patch.object(
        loading, "with_actions", wraps=loading.with_actions
    ) as with_actions_spy:
        actions_df = load_result.table_with_actions(target.tables())
    assert with_actions_spy.call_args.args[0].count() < 30
    assert collect_rows(actions_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("untouched", 997),
        ("updated", 3),
    ]
